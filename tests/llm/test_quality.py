"""Test quality metrics against a Python reference, and verdicts against the sample labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from countermill.llm import plans
from countermill.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def expected_quality_metrics(doc_id, text) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def generate_sentences(seed: int, stopwords: str) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(stopwords.split())} {word}"
        for word in generate_text(seed, 150).split()
    )


def test_metrics_without_language_references(spark):
    rng, fragments = random.Random(1), [*"aab  \n\n\t\r\v#é🧬", "\xa0", "a b c "]
    rows = [
        (n, "".join(rng.choices(fragments, k=3 * n))) for n in range(150)
    ] + EDGE_CASE_ROWS
    rows += [
        (
            200 + n,
            f"{generate_text(1, 15)} {generate_text(2, 29 + n)} {generate_text(1, 15)}",
        )
        for n in range(2)
    ]
    expected = [
        (*row, not row[-1], None, None, None)
        for row in (expected_quality_metrics(*row) for row in rows)
    ]
    assert_same_rows(
        collect_sorted_rows(evaluate_quality(create_documents_df(spark, rows), [])),
        expected,
    )


def test_jensen_shannon_distance():
    counts = np.array([[2, 2, 0], [0, 0, 9], [4, 0, 0]])
    reference_probs = np.array([0.5, 0.5, 0])
    assert jensen_shannon_distance(counts, reference_probs) == pytest.approx(
        [0, 1, 0.557923], abs=1e-6
    )


def test_rejects_junk_even_when_it_dominates_the_corpus(spark):
    # The junk documents are synthetic.
    clean_rows = [
        (n, generate_sentences(n, ("the of and", "le de et")[n % 2])) for n in range(40)
    ]
    junk_texts = [
        generate_text(1, 300),
        clean_rows[0][1].upper(),
        clean_rows[0][1].replace(" ", "### "),
    ]
    rows = [
        *clean_rows,
        *((100 + 2 * n, junk_texts[n % 3]) for n in range(90)),
        (None, None),
    ]
    lang = F.expr("CASE WHEN doc_id > 1 THEN array('en', 'fr')[doc_id % 2] END")
    docs = create_documents_df(spark, rows).withColumn("lang", lang)
    filtered_df = evaluate_quality(docs, build_language_references(docs)).filter("kept")
    assert collect_sorted_rows(filtered_df, "doc_id", "reference_lang") == list(
        enumerate(["en", "fr"] * 20)
    )
    assert (
        evaluate_quality(
            docs.limit(0), build_language_references(docs.limit(0))
        ).count()
        == 0
    )


def test_language_references_ignore_duplicate_texts(spark):
    texts = [generate_text(n, 5) for n in range(1200)]
    expected, actual = (
        build_language_references(
            create_documents_df(spark, list(enumerate(corpus))).withColumn(
                "lang", F.lit("en")
            )
        )
        for corpus in (texts, texts * 3)
    )
    assert actual[0].common_words == expected[0].common_words
    assert np.array_equal(actual[0].word_shares, expected[0].word_shares)
    assert np.array_equal(actual[0].char_shares, expected[0].char_shares)


def test_verdicts_match_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = plans.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(
        plans.read_table(spark, data_dir, "labels"), "doc_id"
    )
    labels, predictions = np.array(
        collect_sorted_rows(labelled_df, "quality", "kept")
    ).T
    assert (
        predictions[labels == 1].mean() > 0.98
        and predictions[labels == 0].mean() < 0.15
    )
