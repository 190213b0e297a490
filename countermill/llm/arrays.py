"""Helpers for ragged NumPy arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row, returning 0 for empty rows."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert values and row offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize_pairs(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit codes as collision-free, zero-based ids."""
    return (
        pa.array(left_codes.astype(np.int64) << 32 | right_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of hashes, indexed by window start."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        combined ^= combined >> np.uint64(29)
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return combined


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start indices of all sliding windows that fit within a single row."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
