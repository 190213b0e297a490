"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import hashlib
from itertools import combinations

import numpy as np
import pytest

from countermill.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from countermill.llm.minhash import min_matches, prune_pairs, compute_signatures
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_BLOCK_SETTINGS = JaccardSettings(block_texts=7)


def generate_corpus() -> list[tuple]:
    words = generate_text(3, 400).split()
    rows = [
        (n, replace_random_words(generate_text(1, 150), n % 4, n)) for n in range(60)
    ]
    rows += [(100 + n, " ".join(words[8 * n : 8 * n + 100])) for n in range(25)]
    rows += [
        (200 + n, f"{generate_text(4, 100)} {generate_text(200 + n, 25)}")
        for n in range(20)
    ]
    rows += [
        (300, generate_text(5, 104)),
        (301, generate_text(5, 84)),
        (302, generate_text(6, 104)),
        (303, generate_text(6, 83)),
    ]
    return [
        *rows,
        (400, "Two words"),
        (401, "two, WORDS!"),
        (402, f"{LONG_TEXT} end"),
        *EDGE_CASE_ROWS,
    ]


def shingles(text: str | None) -> frozenset:
    words = plain_words(text)
    ngrams = (
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return frozenset(ngrams if words else [text or ""])


@pytest.fixture(scope="module")
def truth() -> tuple[list[tuple], dict]:
    """The rows in deduplication priority order, and the similarity of each near-duplicate pair."""
    rows = sorted(
        generate_corpus(),
        key=lambda r: (
            r[0] is None,
            r[0],
            hashlib.sha256((r[1] or "").encode()).digest(),
        ),
    )
    shingle_sets = list(enumerate(shingles(text) for _, text in rows))
    similarities = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a & b
    }
    return rows, {pair: value for pair, value in similarities.items() if value >= 0.8}


def test_clusters_and_edge_counts_match_brute_force_with_small_blocks(spark, truth):
    rows, edges = truth
    representatives = find_connected_components(list(range(len(rows))), list(edges))
    expected = [
        (
            row[0],
            rows[representatives[n]][0],
            sum(n in pair for pair in edges),
            row == rows[representatives[n]],
        )
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(
            cluster_near_duplicates(
                create_documents_df(spark, rows), SMALL_BLOCK_SETTINGS
            )
        ),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, truth):
    rows, edges = truth
    first_indices = {
        text or "": n for n, (_, text) in reversed(list(enumerate(rows)))
    }.values()
    expected = [
        (rows[i][0], rows[j][0], v)
        for (i, j), v in edges.items()
        if {i, j} <= {*first_indices}
    ]
    assert (300, 301, 0.8) in expected
    assert_same_rows(
        collect_sorted_rows(find_similar_pairs(create_documents_df(spark, rows))),
        expected,
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (2, generate_text(1, 99)),
            (1, generate_text(1, 100)),
            (1, generate_text(1, 100)),
            (3, None),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id != 2").distinct()
    )
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_min_matches_is_smallest_count_where_posterior_reaches_tolerance():
    grid = (np.arange(200_000) + 0.5) / 200_000

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    cutoff = min_matches(64, 0.8, 1e-4)
    assert posterior(cutoff - 1) < 1e-4 <= posterior(cutoff)


@pytest.mark.parametrize(("n_shared", "n_left"), [(80, 300), (50, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(n_shared, n_left):
    hash_sets = np.random.default_rng(1).integers(
        2**64, size=(300, 2, 90), dtype=np.uint64
    )
    hash_sets[:, 1, :n_shared] = hash_sets[:, 0, :n_shared]
    signatures = compute_signatures(hash_sets.ravel(), np.arange(601) * 90, 192)
    left_indices = np.arange(0, 600, 2)
    assert (
        len(prune_pairs(signatures, left_indices, left_indices + 1, 0.8, 1e-6)[0])
        == n_left
    )
