"""Test line deduplication against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from countermill.llm import line_dedup
from countermill.llm.line_dedup import (
    LineSimilarity,
    dedup_lines,
    get_normalized_lines,
    drop_duplicate_lines,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def edit_distance(left: list[str], right: list[str]) -> int:
    costs = list(range(len(right) + 1))
    for left_word in left:
        diagonal, costs[0] = costs[0], costs[0] + 1
        for n, right_word in enumerate(right, 1):
            min_cost = min(
                costs[n] + 1, costs[n - 1] + 1, diagonal + (left_word != right_word)
            )
            diagonal, costs[n] = costs[n], min_cost
    return costs[-1]


def find_similar_pairs(lines: list[str], min_similarity: str = "0.8") -> list[tuple]:
    """Return the index pairs of similar lines, using only word-level edit distance."""
    max_edit_ratio = 1 - Fraction(min_similarity)
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(map(plain_words, lines)), 2)
        if edit_distance(left, right) <= max_edit_ratio * max(len(left), len(right))
    ]


def keep_first_occurrences(lines: list[str], similar_pairs: list[tuple]) -> list[tuple]:
    first_indices = set(
        find_connected_components(list(range(len(lines))), similar_pairs).values()
    )
    return [(n, line if n in first_indices else "") for n, line in enumerate(lines)]


def test_duplicate_groups_match_brute_force(spark):
    # Lines with the same words in a different order are not near-duplicates.
    shuffled_lines = [
        " ".join(random.Random(n).sample(generate_text(1, 40).split(), 40))
        for n in range(6)
    ]
    lines = [
        replace_random_words(shuffled_lines[n % 3], 1 + n % 2, n) for n in range(180)
    ] + shuffled_lines
    lines += [
        replace_random_words(generate_text(2 + n % 10, 60), n % 5, n) for n in range(50)
    ]
    docs = create_documents_df(spark, list(enumerate(lines)))
    similar_pairs = find_similar_pairs(lines)
    assert len(similar_pairs) > 500
    assert collect_sorted_rows(
        dedup_lines(docs), "doc_id", "text"
    ) == keep_first_occurrences(lines, similar_pairs)


def test_removes_lines_at_edit_threshold_but_not_above(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_GRAMS_PER_PASS", 1000, raising=False)
    lines, similar_pairs = [], []
    for n_words in range(4, 60):
        for step, edit_template in [(5, "new"), (5, ""), (4, "{} new")]:
            for exceeds_threshold in (False, True):
                words = generate_text(len(lines), n_words).split()
                lines.append(" ".join(words))
                # Spreading out the edits leaves the fewest n-grams intact.
                positions = [2 + step * n for n in range(n_words // step)] + [
                    0
                ] * exceeds_threshold
                for position in positions:
                    words[position] = edit_template.format(words[position])
                lines.append(" ".join(words))
                similar_pairs += (
                    [] if exceeds_threshold else [(len(lines) - 2, len(lines) - 1)]
                )
    docs = create_documents_df(spark, list(enumerate(lines)))
    assert collect_sorted_rows(
        dedup_lines(docs), "doc_id", "text"
    ) == keep_first_occurrences(lines, similar_pairs)


@pytest.mark.parametrize(
    "min_similarity, vocabulary", [("0.8", 3), ("0.6", 9), ("0.5", 20)]
)
def test_deduplicates_short_lines_with_small_vocabulary(
    spark, min_similarity, vocabulary
):
    rng = random.Random(1)
    words = generate_text(1, vocabulary).split()
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(250)]
    similar_pairs = find_similar_pairs(lines, min_similarity)
    docs = create_documents_df(spark, list(enumerate(lines)))
    result = dedup_lines(docs, LineSimilarity(float(min_similarity)))
    assert collect_sorted_rows(result, "doc_id", "text") == keep_first_occurrences(
        lines, similar_pairs
    )


def test_deduplicates_long_lines_with_scattered_edits(spark):
    lines = [generate_text(n, 10_000) for n in range(3)]
    lines += [
        replace_random_words(line, n_edits, 1)
        for line, n_edits in zip(lines, (100, 2000, 2001))
    ]
    docs = create_documents_df(spark, list(enumerate(lines)))
    assert collect_sorted_rows(dedup_lines(docs).where("n_removed > 0"), "doc_id") == [
        (3,),
        (4,),
    ]


def test_preserves_first_occurrences_and_lines_without_words(spark, capsys):
    long_line = generate_text(7, 5000)
    rows = [
        (2, "Home | About\n\nown\r\n---\nOWN"),
        (1, f"home, about\n{long_line}"),
        (3, f"{long_line} a\n"),
    ]
    docs = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    result = dedup_lines(docs)
    unchanged = [
        (n, text, (text or "").count("\n") + 1, 0)
        for n, text in [rows[1], *EDGE_CASE_ROWS]
    ]
    assert_same_rows(
        collect_sorted_rows(result),
        [(2, "\nown\r\n---", 5, 2), (3, "", 2, 1), *unchanged],
    )
    for df in (result, get_normalized_lines(docs)):
        df.explain()
        assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    docs = create_documents_df(spark, [(1, "a line"), (2, "A line."), (3, None)])
    assert collect_sorted_rows(drop_duplicate_lines(docs)) == collect_sorted_rows(
        docs.where("doc_id != 2")
    )
    assert dedup_lines(create_documents_df(spark, [])).count() == 0
