"""Encode text to BPE token ids and decode it, using a Hugging Face ``tokenizers`` JSON file.

Each task collects the distinct words in a batch of texts and encodes the uncached ones with a
single trie. No text is shuffled. Normalisation and pre-tokenization are delegated to the
``tokenizers`` library because they depend on its Unicode tables; its BPE model is not used.
"""

import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countermill.llm.arrays import to_list_array, lengths_to_offsets
from countermill.llm.bpe_trie import TrieEncoder
from countermill.llm.tasks import (
    SLICE_SIZE,
    Columns,
    get_passthrough_columns,
    doc_id,
    map_slices,
    sanitize_text,
)
from countermill.llm.words import (
    alphabet_without,
    hash_strings,
    split_words,
    utf8_bytes,
)

_WHITE_SPACE = " \t\n\r"
_MEMO_BYTES = 20 * 1024 * 1024
_PIECES_PER_CALL = 64


def encode_texts(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id`` and the ``token_ids`` of its full text.

    If ``decode`` is set, the same task also decodes the ids into a ``decoded`` column. Special
    tokens are not added, but any that appear in the text are mapped to their ids. The tokenizer
    file only needs to exist on the driver. Null or empty text yields no tokens. Rows with null ids
    and duplicate rows are encoded as usual, and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = codec_of(definition.value)
        ids = codec.encode(batch["text"])
        return {
            **get_passthrough_columns(batch),
            "token_ids": ids,
            "decoded": codec.decode(ids) if decode else None,
        }

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return map_slices(docs.select(doc_id(), sanitize_text()), encode_batch, schema)


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text, including special tokens.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        decoded = codec_of(definition.value).decode(batch["token_ids"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": batch["token_ids"],
            "decoded": decoded,
        }

    return map_slices(
        encoded.select(doc_id(), F.col("token_ids").cast("array<int>")),
        decode_batch,
        "doc_id long, token_ids array<int>, decoded string",
        sized_by="token_ids",
        slice_size=SLICE_SIZE // 4,
    )


class _EncodingCache:
    """Memoizes a function that maps distinct texts to packed ids. The cache is cleared when full.

    Hash-indexed arrays use a quarter of the memory of a dictionary.
    """

    def __init__(self, encode_fn: Callable[[list[str]], pa.Array]):
        self._function = encode_fn
        self._clear()

    def __call__(self, texts: pa.Array) -> pa.Array:
        hashes = hash_strings(texts)
        indices = self._places[np.searchsorted(self._hashes, hashes)]
        misses = np.flatnonzero(pc.not_equal(self._texts.take(indices), texts))
        misses = misses[np.argsort(hashes[misses])]
        indices[misses] = len(self._texts) + np.arange(len(misses))
        insert_at = np.searchsorted(self._hashes, hashes[misses])
        new_texts = texts.take(misses)
        new_ids = self._function(new_texts.to_numpy(zero_copy_only=False).tolist())
        self._hashes = np.insert(self._hashes, insert_at, hashes[misses])
        self._places = np.insert(self._places, insert_at, indices[misses])
        self._texts = pa.concat_arrays([self._texts, new_texts])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        packed_ids = self._ids.take(indices)
        if self._texts.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._clear()
        return packed_ids

    def _clear(self) -> None:
        """Reset to an empty-string sentinel with the maximum hash, so lookups stay in bounds."""
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._texts, self._ids = pa.array([""]), pa.array([b""])


class TokenizerCodec:
    """Encodes and decodes Arrow columns using a tokenizer definition."""

    def __init__(self, definition: bytes):
        self._definition = definition
        settings = json.loads(definition)
        _check_supported(settings)
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            i: text for text, i in (settings["model"]["vocab"] | self._special).items()
        }
        self._texts = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.string()
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(settings | empty_model))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        # If whitespace is only a delimiter, split on it so repeated pieces are pre-tokenized once.
        drops_whitespace = self._words(f"a{_WHITE_SPACE}b ! ?") == ["a", "b", "!", "?"]
        self._separators = _WHITE_SPACE if drops_whitespace else ""
        self._piece_ids, self._word_ids = _EncodingCache(
            self._encode_pieces
        ), _EncodingCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        pieces = split_words(texts, alphabet_without(self._separators))
        packed = self._piece_ids(pieces.vocabulary).cast(pa.large_binary())
        data, offsets = utf8_bytes(packed.take(pieces.ids))
        return to_list_array(data.view(np.int32), offsets[pieces.offsets] // 4)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. If no decoder is configured, join the tokens with spaces."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._texts.take(np.minimum(ids.view(np.uint32), len(self._texts) - 1))
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = to_list_array(tokens.drop_null(), valid_offsets[offsets])
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    @cached_property
    def _encoder(self) -> TrieEncoder:
        model = json.loads(self._definition)["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        encodings = self._encoder.encode(words)
        return pa.array(
            [array("i", encodings[word]).tobytes() for word in words], pa.binary()
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Split pieces into words and special tokens, then concatenate their ids per piece."""
        parts, piece_indices = [], []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            for index, part in self._split_together(
                pieces[start : start + _PIECES_PER_CALL]
            ):
                parts.append(part)
                piece_indices.append(start + index)
        words = pa.array(
            [part if isinstance(part, str) else None for part in parts], pa.string()
        )
        words = words.dictionary_encode()
        special_ids = [
            array("i", [part]).tobytes() for part in parts if isinstance(part, int)
        ]
        packed = self._word_ids(words.dictionary).take(words.indices)
        packed = pc.replace_with_mask(
            packed, words.is_null(), pa.array(special_ids, pa.binary())
        )
        offsets = np.searchsorted(piece_indices, np.arange(len(pieces) + 1))
        return pc.binary_join(to_list_array(packed, offsets), b"")

    def _split_together(self, pieces: list[str]) -> list[tuple[int, str | int]]:
        """Return (piece index, part) pairs, in one pre-tokenizer call if spaces delimit pieces."""
        if not self._separators or self._at_special.search(" ".join(pieces)):
            return [
                (i, part)
                for i, piece in enumerate(pieces)
                for part in self._split(piece)
            ]
        normalised = list(map(self._normalise, pieces))
        end_offsets = list(accumulate(len(text) + 1 for text in normalised))
        words = self._splitter.pre_tokenize_str(" ".join(normalised))
        return [(bisect_right(end_offsets, start), word) for word, (start, _) in words]

    def _split(self, piece: str) -> list[str | int]:
        parts: list[str | int] = []
        for part in self._at_special.split(piece):
            parts += (
                [self._special[part]] if part in self._special else self._words(part)
            )
        return parts

    def _words(self, text: str) -> list[str]:
        return [
            word for word, _ in self._splitter.pre_tokenize_str(self._normalise(text))
        ]


@lru_cache(maxsize=1)
def codec_of(definition: bytes) -> TokenizerCodec:
    """Return the codec for a tokenizer definition, cached across tasks in each worker process."""
    return TokenizerCodec(definition)


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    if model["type"] != "BPE" or not settings["pre_tokenizer"]:
        raise ValueError("expected a BPE tokenizer that splits texts into words")
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
