"""Test benchmark decontamination using synthetic questions."""

import pytest

from countermill.llm import decontamination, plans
from countermill.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    plain_words,
    generate_text,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and {3} walks {4} {2} to the library. After lunch {5} walks home"
    " again along the same road. How much farther than {3} did {0} walk in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 3, "km", "Sara", 2, "Tom")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Which river is longer than the Nile?"),
    (3, generate_text(3, 60)),
    (4, generate_text(3, 60)),
    (None, generate_text(4, 20)),
    (5, "Yes or no"),
    (6, None),
    (7, ""),
]


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_flags_copies_and_consistent_variants(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "12.5", "miles", "Li", "seven", "Mary Ann"
    )
    rows = [
        (1, f"{generate_text(1, 30)} {ORIGINAL_QUESTION} {generate_text(2, 30)}"),
        (2, f"{LONG_TEXT} Exercise: {variant}"),
        (3, ORIGINAL_QUESTION.upper().replace(" ", "\n")),
        (4, "Quiz. Which river is longer than the Amazon? Guess!"),
        (5, generate_text(3, 13)),
        (6, generate_text(4, 20)),
        (7, generate_text(3, 12)),
        (8, "Tom walks 3 km to work. Yes or no"),
        *EDGE_CASE_ROWS,
    ]
    flags = flag_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
    )
    flags = collect_sorted_rows(flags.drop("matched_words"))
    assert len(flags) == len(rows)
    assert [row for row in flags if row[1]] == [
        (1, True, 1, 1, 1.0, False),
        (2, True, 1, 1, 1.0, True),
        (3, True, 1, 1, 1.0, False),
        (4, True, 1, 2, 1.0, True),
        (5, True, 2, 3, 13 / 60, False),
        (6, True, 1, None, 1.0, False),
    ]


def test_variant_match_requires_consistent_substitutions(spark):
    template = (
        "{0} gives {1} {2} of rice to {3}, and {4} gives {5} {6} back to {7} today."
    )
    item = template.format("Tom", 5, "kg", "Sara", "Sara", 2, "kg", "Tom")
    substitutions = [
        ("Ana", 9, "pounds", "Bo", "Bo", 9, "pounds", "Ana"),
        ("Ana", 9, "pounds", "Bo", "Cy", 4, "pounds", "Ana"),
        ("Ana", 9, "pounds", "Ana", "Ana", 4, "pounds", "Ana"),
        ("Ana", 9, "pounds", "Bo", "Bo", 4, "liters", "Ana"),
    ]
    docs = create_documents_df(
        spark, [(n, template.format(*values)) for n, values in enumerate(substitutions)]
    )
    clean_docs = drop_contaminated(
        docs, create_documents_df(spark, [(1, item)], "item_id")
    )
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.filter("doc_id > 0")
    )


def test_handles_empty_inputs(spark):
    docs = create_documents_df(spark, [(1, ORIGINAL_QUESTION)])
    empty_benchmark = create_documents_df(spark, [], "item_id")
    assert collect_sorted_rows(
        flag_contamination(docs, empty_benchmark), "contaminated"
    ) == [(False,)]
    assert (
        flag_contamination(
            create_documents_df(spark, []),
            create_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
        ).count()
        == 0
    )


def test_sample_corpus_flags_match_brute_force_13gram_search(spark, data_root):
    def extract_ngrams(text: str) -> set[tuple]:
        words = plain_words(text)
        return set(zip(*(words[start:] for start in range(13))))

    data_dir = str(data_root / "sf0.01")
    items = collect_sorted_rows(plans.read_table(spark, data_dir, "benchmark"), "text")
    benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in items))
    docs = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    flags = collect_sorted_rows(
        plans.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
    )
    assert flags == [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    assert any(flag for _, flag in flags)
