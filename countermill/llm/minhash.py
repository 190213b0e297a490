"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

import math
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from countermill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    window_hashes,
    window_starts,
)
from countermill.llm.words import Words

_VALUES_PER_STEP = 32
_LOW_32_BITS_MASK = 0xFFFFFFFF


def hash_shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``shingle_size``-word shingles and the per-text offsets.

    A shorter text yields one shingle, and a text with no words yields none.
    """
    lengths = np.where(words.counts > 0, np.maximum(words.counts, shingle_size), 0)
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = window_hashes(padded, shingle_size)[window_starts(offsets, shingle_size)]
    return shingles, lengths_to_offsets(np.maximum(lengths - shingle_size + 1, 0))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_values: int
) -> np.ndarray:
    """Compute each text's MinHash signature over ``n_values`` permutations, at 16 bits each."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, n_values), np.uint16)
    starts = offsets[non_empty_rows]
    permuted = np.empty_like(hashes)
    for perm_index in range(n_values):
        np.multiply(
            hashes, np.uint32(xxh32_intdigest(b"", seed=perm_index) | 1), out=permuted
        )
        signatures[non_empty_rows, perm_index] = np.minimum.reduceat(permuted, starts)
    return signatures


@cache
def min_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matches out of ``n_compared`` values needed to keep a pair.

    A pair is kept if its similarity exceeds ``threshold`` with probability at least ``tolerance``.
    Under a uniform prior, m matches give the posterior Beta(m + 1, n - m + 1). Its mass above the
    threshold t equals the probability of at most m successes in n + 1 trials with success rate t.
    """
    trials = n_compared + 1
    posteriors = accumulate(
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, prob in enumerate(posteriors) if prob >= tolerance), n_compared
    )


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in chunks, pruning pairs once they are unlikely to reach ``threshold``."""
    matches = np.zeros(len(left), np.int64)
    for start in range(0, signatures.shape[1], _VALUES_PER_STEP):
        chunk = signatures[:, start : start + _VALUES_PER_STEP]
        matches += np.count_nonzero(
            chunk.take(left, axis=0) == chunk.take(right, axis=0), axis=1
        )
        is_candidate = matches >= min_matches(
            start + chunk.shape[1], threshold, tolerance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def exact_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair's shingle sets. ``left`` must be sorted.

    The symmetric difference of two sets is unchanged when both are XORed with a third set. Using
    the shingles found in most texts as that set leaves only small deltas for near duplicates.
    """
    text_ids = np.arange(len(offsets) - 1)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    packed_keys = (
        pa.array(offsets_to_row_indices(offsets) << 32 | shingle_ids)
        .unique()
        .to_numpy()
    )
    set_sizes = np.bincount(packed_keys >> 32, minlength=len(text_ids))
    majority_ids = np.flatnonzero(
        2 * np.bincount(packed_keys & _LOW_32_BITS_MASK) > len(text_ids)
    )
    packed_keys = np.setxor1d(
        packed_keys,
        (text_ids[:, None] << 32 | majority_ids).ravel(),
        assume_unique=True,
    )
    deltas = packed_keys & _LOW_32_BITS_MASK
    lengths = np.bincount(packed_keys >> 32, minlength=len(text_ids))
    starts = lengths_to_offsets(lengths)

    n_different = lengths[left] + lengths[right]
    in_left_delta = np.zeros(len(shingles), bool)
    for left_id, first, n_pairs in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_delta = deltas[starts[left_id] : starts[left_id + 1]]
        right_ids = right[first : first + n_pairs]
        in_left_delta[left_delta] = True
        hits = in_left_delta[
            deltas[concat_ranges(starts[right_ids], lengths[right_ids])]
        ]
        n_different[first : first + n_pairs] -= 2 * row_sums(
            hits, lengths_to_offsets(lengths[right_ids])
        )
        in_left_delta[left_delta] = False
    total_sizes = set_sizes[left] + set_sizes[right]
    return (total_sizes - n_different) / (total_sizes + n_different)
