"""Test Stupid Backoff scoring against a recursive, in-memory reference implementation."""

import math
import random
from collections import Counter

import pytest

from countermill.llm.backoff import (
    BackoffSettings,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def generate_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the"] * 15 + generate_text(1, 30).split() + generate_text(seed, 3).split()
    return [(n, " ".join(rng.choices(words, k=n))) for n in range(60)] + EDGE_CASE_ROWS


def count_text_ngrams(text: str | None, order: int) -> Counter:
    words = plain_words(text)
    ngrams_by_order = (
        zip(*(words[start:] for start in range(n))) for n in range(1, order + 1)
    )
    return Counter(ngram for ngrams in ngrams_by_order for ngram in ngrams) + Counter(
        {(): len(words)}
    )


def backoff_score(ngram: tuple, counts: Counter) -> float:
    if not ngram:
        return 1 / (counts[()] + 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * backoff_score(ngram[1:], counts)
    )


def expected_row(doc_id, text, counts: Counter, order: int) -> tuple:
    words = plain_words(text)
    ngrams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    log_score = math.fsum(math.log10(backoff_score(ngram, counts)) for ngram in ngrams)
    n_unknown = sum(not counts[(word,)] for word in words)
    return (
        doc_id,
        len(words),
        n_unknown,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def count_corpus_ngrams(rows: list[tuple], order: int) -> Counter:
    counts = Counter()
    for _, text in rows:
        counts.update(count_text_ngrams(text, order))
    return counts


@pytest.mark.parametrize(
    "settings", [BackoffSettings(), BackoffSettings(4, 0.4, 900, 1000, 1)]
)
def test_leave_one_out_scores_match_recursive_definition(spark, settings):
    rows, expected = generate_corpus(2), []
    counts = count_corpus_ngrams(rows, settings.order)
    for doc_id, text in rows:
        counts.subtract(doc_counts := count_text_ngrams(text, settings.order))
        expected.append(expected_row(doc_id, text, counts, settings.order))
        counts.update(doc_counts)
    assert_same_rows(
        collect_sorted_rows(
            score_leave_one_out(create_documents_df(spark, rows), settings)
        ),
        expected,
    )


@pytest.mark.parametrize("reference", [generate_corpus(3)[:50], []])
def test_scores_documents_against_reference_corpus(spark, reference):
    model = count_ngrams(create_documents_df(spark, reference))
    counts = count_corpus_ngrams(reference, 3)
    assert collect_sorted_rows(model.table, "n") == sorted(
        (n,) for ngram, n in counts.items() if ngram
    )
    scores = collect_sorted_rows(
        score_documents(create_documents_df(spark, generate_corpus(4)), model)
    )
    assert_same_rows(
        scores, [expected_row(*row, counts, 3) for row in generate_corpus(4)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_rows(
        score_leave_one_out(create_documents_df(spark, rows))
    ) == [(1, 0, 0, 0.0, None)] * len(rows)
