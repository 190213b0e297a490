"""Split a text column into words without allocating a Python object per word.

An *alphabet* is a lookup table that maps every code point to a small character class id. A word is
a maximal run of characters with the same nonzero class.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

N_CODE_POINTS = sys.maxunicode + 1


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text i is ``ids[offsets[i]:offsets[i + 1]]``.

    ``ids`` index the distinct words in ``vocabulary``, and ``gaps`` holds the number of bytes
    between each word and the previous one.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    gaps: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry, merging any resulting duplicates into one id."""
        encoded = replacements.dictionary_encode()
        ids = encoded.indices.to_numpy()[self.ids]
        return replace(self, vocabulary=encoded.dictionary, ids=ids)

    def places_in(self, value_set: pa.Array) -> np.ndarray:
        """Return the index of each word in ``value_set``, or -1 if it is not found."""
        return lookup_indices(self.vocabulary, value_set)[self.ids]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array, alphabet: np.ndarray) -> Words:
    """Split non-null texts into words."""
    data, text_offsets = utf8_bytes(texts)
    classes = classify_bytes(data, alphabet)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    all_runs = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = all_runs.take(word_runs).dictionary_encode()
    return Words(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts - np.append(0, ends)[:-1],
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters, marks and digits."""
    words = split_words(texts, category_alphabet("L M N"))
    return words.respelled(pc.utf8_lower(words.vocabulary))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_bytes(data: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Map each byte to the class of its character. The input must be valid UTF-8."""
    classes = np.frombuffer(
        bytearray(data).translate(alphabet[:256].tobytes()), np.uint8
    )
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    lead_offsets = non_ascii_offsets[data[non_ascii_offsets] >= 0xC0]
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = data[lead_offsets] & (0x7F >> widths)
    for i in (1, 2, 3):
        pending = np.flatnonzero(widths > i)
        code_points[pending] = (
            code_points[pending] << 6 | data[lead_offsets[pending] + i] & 0x3F
        )
    classes[non_ascii_offsets] = np.repeat(alphabet[code_points], widths)
    return classes


@cache
def category_alphabet(*classes: str) -> np.ndarray:
    """Build an alphabet that maps the Unicode categories in the n-th argument to class n."""
    class_ids = {
        name: n for n, names in enumerate(classes, 1) for name in names.split()
    }
    get_class_id = cache(
        lambda category: class_ids.get(category, class_ids.get(category[0], 0))
    )
    categories = map(unicodedata.category, map(chr, range(N_CODE_POINTS)))
    return np.fromiter(map(get_class_id, categories), np.uint8, N_CODE_POINTS)


@cache
def alphabet_without(separators: str) -> np.ndarray:
    """Build an alphabet that treats everything except ``separators`` as a word character."""
    alphabet = np.ones(N_CODE_POINTS, np.uint8)
    alphabet[list(map(ord, separators))] = 0
    return alphabet


def lookup_indices(strings: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each string in ``value_set``, or -1 if it is not found."""
    return pc.index_in(strings, value_set=value_set).fill_null(-1).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))
