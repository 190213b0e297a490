"""Test license detection against a brute-force scan of every block with no prefiltering."""

import random
import re
import string

import pytest

from countermill.llm import plans
from countermill.llm.__main__ import main
from countermill.llm.license_templates import PHRASES, TEMPLATES
from countermill.llm.licenses import block_stride, match_templates, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def expected_matches(doc_id, text, threshold) -> list[tuple]:
    words, matches = tokenize(text), []
    bigrams = list(zip(words, words[1:]))
    for template_id, (_, template) in enumerate(TEMPLATES):
        template_words = tokenize(template)
        template_bigrams = set(zip(template_words, template_words[1:]))
        stride = block_stride(len(template_words))
        for start in range(0, len(bigrams), stride):
            containment = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            ) / len(template_bigrams)
            if containment >= threshold:
                matches.append((doc_id, start, template_id, containment))
    return matches


def expected_phrase_row(doc_id, text) -> tuple:
    words = tokenize(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), starts[0], starts[-1], labels


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_prefilters_have_no_false_negatives(spark, threshold):
    rng, rows = random.Random(1), list(EDGE_CASE_ROWS)
    for doc_id, (_, template) in enumerate(TEMPLATES * 3):
        notice = replace_random_words(template, rng.randrange(3), doc_id)
        prefix = generate_text(doc_id, rng.randrange(90))
        suffix = generate_text(0, doc_id % 4)
        rows.append((doc_id, f"{prefix}\n{notice} {suffix}"))
    matches_df = match_templates(create_documents_df(spark, rows), threshold=threshold)
    expected = [match for row in rows for match in expected_matches(*row, threshold)]
    assert len(expected) > 40
    assert_same_rows(
        collect_sorted_rows(
            matches_df, "doc_id", "block_start", "template", "containment"
        ),
        expected,
    )


def test_assigns_labels_from_phrases_and_templates(spark):
    wrapped_notice = dict(TEMPLATES)["mit"].replace(
        "any person", "any\n * natural person"
    )
    rows = [
        (1, "Under the MIT license; CC BY-NC, cc_by_nc. All rights reserved"),
        (2, f"{generate_text(1, 60)} {wrapped_notice}"),
        (3, "the license of the mit is under cc by"),
        (4, "nc"),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(create_documents_df(spark, rows))
    actual = collect_sorted_rows(result)
    assert_same_rows(
        [(*r[:5], ",".join(r[5])) for r in actual],
        [expected_phrase_row(*r) for r in rows],
    )
    labelled = {row[0]: row[6:] for row in actual if row[6] or row[7]}
    assert labelled == {
        1: (["all-rights-reserved", "cc-by-nc", "mit"], 1.0),
        2: (["mit"], pytest.approx(26 / 27)),
    }
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_cli_scans_sample_corpus(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    docs = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    main(["license_scan", data_dir, str(tmp_path / "scan")])
    actual = collect_sorted_rows(spark.read.parquet(str(tmp_path / "scan")))
    assert [row[:6] for row in actual] == [expected_phrase_row(*row) for row in docs]
