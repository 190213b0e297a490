"""Test that line deduplication verifies few candidate pairs, even when many lines share n-grams."""

import random

import pytest

from countermill import storage
from countermill.llm import line_dedup
from tests.llm.support import create_documents_df, replace_random_words, generate_text
from tests.llm.test_line_dedup import keep_first_occurrences, find_similar_pairs
from tests.support import collect_sorted_rows


@pytest.fixture
def n_verified(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each edit-distance verification pass."""
    counts, original_verify = [], line_dedup._verify

    def count_and_verify(pairs, *args):
        counts.append(pairs.select("form", "other").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", count_and_verify)
    return counts


def run_line_dedup(spark, lines: list[str]) -> list[tuple]:
    result = line_dedup.dedup_lines(create_documents_df(spark, list(enumerate(lines))))
    return collect_sorted_rows(result, "doc_id", "text")


def test_shared_passage_avoids_all_pairs_comparison(spark, n_verified):
    lines = [f"a{n} b{n} c{n} d{n} and so the story goes on" for n in range(300)]
    assert run_line_dedup(spark, lines) == list(enumerate(lines))
    assert sum(n_verified) < 10 * len(lines)


def test_copies_similar_only_to_original_avoid_all_pairs_comparison(spark, n_verified):
    lines = [replace_random_words(generate_text(1, 40), 8, n) for n in range(400)] + [
        generate_text(1, 40)
    ]
    assert run_line_dedup(spark, lines) == keep_first_occurrences(
        lines, [(n, 400) for n in range(400)]
    )
    assert sum(n_verified) < 10 * len(lines)


def test_finds_all_duplicates_among_truncated_and_repetitive_lines(spark):
    originals = [generate_text(1, 50), " ".join([generate_text(2, 5)] * 10)]
    copies = (
        replace_random_words(originals[n % 2], 3 + n % 9, n).split() for n in range(90)
    )
    lines = [" ".join(words[: 50 - n % 13]) for n, words in enumerate(copies)]
    assert run_line_dedup(spark, lines) == keep_first_occurrences(
        lines, find_similar_pairs(lines)
    )


def test_near_misses_in_hot_bucket_produce_no_candidate_pairs(spark, n_verified):
    # Parities ignore word order, and each line's unique words limit it to the shared passage's buckets.
    template = (
        generate_text(1, 25)
        + " {own}"
        + "".join(f" {{}} {{}} {{own}}x{n}" for n in range(7))
    )
    permutations = (
        random.Random(n).sample(generate_text(2, 14).split(), 14) for n in range(200)
    )
    lines = [
        template.format(*words, own=f"own{n}") for n, words in enumerate(permutations)
    ]
    assert run_line_dedup(spark, lines) == list(enumerate(lines))
    assert n_verified[-1] == 0


def test_word_hashes_of_unmatched_lines_are_deleted_before_verification(
    spark, tmp_path, monkeypatch
):
    scratch_sizes = []
    original_verify = line_dedup._verify

    def measure_and_verify(*args):
        scratch_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        return original_verify(*args)

    scratch_root = storage.SharedPath(spark, str(tmp_path))
    monkeypatch.setattr(
        storage, "scratch_folder", lambda *_: scratch_root / storage.unique_name()
    )
    monkeypatch.setattr(line_dedup, "_verify", measure_and_verify)
    lines = [generate_text(n, 1000) for n in range(200)] + [
        replace_random_words(generate_text(0, 1000), 5, 1)
    ]
    assert run_line_dedup(spark, lines) == keep_first_occurrences(lines, [(0, 200)])
    # Each word hash takes four bytes.
    assert 0 < max(scratch_sizes) < 200 * 1000


def test_pairs_sharing_many_hot_buckets_are_not_compared_per_bucket(spark, monkeypatch):
    comparison_counts = []
    original_verify = line_dedup._verify

    def verify_cross_group_only(pairs, *args):
        if "min_buckets" not in pairs.columns:
            return original_verify(pairs.limit(0), *args)
        comparison_counts.extend(row["count"] for row in pairs.collect())
        return original_verify(pairs, *args)

    # Force every similar pair to be found through the hot buckets.
    monkeypatch.setattr(line_dedup, "_verify", verify_cross_group_only)
    monkeypatch.setattr(line_dedup, "_CROWD", 1)
    lines = [
        replace_random_words(generate_text(n % 20, 50), 2 + n % 7, n) for n in range(80)
    ]
    similar_pairs = find_similar_pairs(lines)
    assert run_line_dedup(spark, lines) == keep_first_occurrences(lines, similar_pairs)
    assert len(comparison_counts) == len(similar_pairs) > 50
    assert sum(comparison_counts) < 1.2 * len(similar_pairs)
