"""Test token counts and BPE against the SentencePiece and Hugging Face tokenizers libraries."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from countermill.llm import bpe, plans, token_counts
from countermill.llm.bpe_trie import TrieEncoder
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
PIECES = TOKENIZER_DIR / plans.PIECE_MODEL
WORDS = TOKENIZER_DIR / plans.WORD_TOKENIZER
TEXT_FRAGMENTS = [
    *"aab  e\n\t\r=-.'st0▁é漢🧬\x00Σİ́\xa0\x1c\x85",
    "<|endoftext|>",
    "<s>",
    "the",
    "</w>",
]
EDGE_CASE_TEXTS = [
    "a" * 3001,
    f"x{' ' * 5000}y",
    f"b{'=' * 999}",
    "ab" * 700,
    "ΟΔΟΣ <|ENDOFTEXT|>",
]

texts = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    min_size=1,
)
deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=str(PIECES))


@pytest.mark.parametrize("chunk_bytes", [3, 256])
def test_token_counts_match_sentencepiece_across_chunk_sizes(
    pieces, chunk_bytes, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_KEPT_STATES", 500)
    model = PIECES.read_bytes()

    def check(batch: list[str]) -> None:
        counts = token_counts.count_texts(pa.array(batch), model, chunk_bytes)[
            "n_tokens"
        ]
        assert counts.tolist() == list(map(len, pieces.encode(batch)))

    check(EDGE_CASE_TEXTS)
    deterministic_settings(given(texts)(check))()


def test_prefix_scan_matches_sequential_state_transitions():
    exit_states, counts = np.random.default_rng(1).integers(4, size=(2, 37, 4))
    states, totals = np.arange(4), np.zeros(4, int)
    for chunk, scanned_totals in enumerate(
        token_counts.scan_state_maps(exit_states, counts)
    ):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert scanned_totals.tolist() == totals.tolist()


@pytest.mark.parametrize(
    "path", [WORDS, TOKENIZER_DIR / "byte_bpe_50k.json"], ids=lambda path: path.stem
)
def test_encode_and_decode_match_reference_tokenizer(path, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 5000)
    codec = bpe.TokenizerCodec(path.read_bytes())
    tokenizer = Tokenizer.from_file(str(path))

    def check(batch: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        ids = codec.encode(pa.array(batch))
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)

    check(EDGE_CASE_TEXTS)
    check(
        [
            "".join(random.Random(n).choices("abcdeilnorst", k=n % 40))
            for n in range(3000)
        ]
    )
    deterministic_settings(given(texts)(check))()


def test_shared_prefix_is_encoded_once(monkeypatch):
    tokens = ["a", "b", "c", "bc", "ab", "abc", "aa"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a")]
    encoder = TrieEncoder({token: n for n, token in enumerate(tokens)}, merges)
    calls = []
    original_extend = encoder._extend
    monkeypatch.setattr(
        encoder, "_extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    assert encoder.encode(["aaab", "aaabc", "aaa", "aaa"]) == {
        "aaa": [6, 0],
        "aaab": [6, 4],
        "aaabc": [6, 0, 3],
    }
    assert len(calls) == 5


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], []])
def test_tokenizer_plans_end_to_end(spark, tmp_path, pieces, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(str(WORDS))
    expected_counts = []
    expected_digests = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        n_tokens = len(pieces.encode(text))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 4096))
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    assert_same_rows(
        collect_sorted_rows(plans.token_counts(spark, str(tmp_path))), expected_counts
    )
    assert_same_rows(
        collect_sorted_rows(plans.bpe_round_trip(spark, str(tmp_path))),
        expected_digests,
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [(1, [320, None, -1, 10**6, 49407]), (2, None), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded_rows = collect_sorted_rows(
        bpe.decode_tokens(encoded_df, str(WORDS)), "doc_id", "decoded"
    )
    assert decoded_rows == [(1, "a</w> <|endoftext|>"), (2, ""), (3, "")]
