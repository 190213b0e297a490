"""Test the corpus pipeline on a synthetic corpus with documents for each stage to remove."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from countermill.storage import materialize
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

# A made-up placeholder for a toxic word.
TOXIC_WORD = "grumblwort"


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": docs,
        "labels": docs.select(
            "doc_id", F.col("text").contains(TOXIC_WORD).cast("int").alias("toxic")
        ),
        "benchmark": create_documents_df(
            spark, [(1, generate_text(777, 20))], "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rewrapped = generate_text(0, 100).replace(" ", "\n", 60)
    rows = [
        (n, f"{generate_text(n, 100)} {TOXIC_WORD * (n % 2)}") for n in range(60)
    ] + EDGE_CASE_ROWS
    rows += [
        (100, generate_text(2, 100)),
        (101, f"{generate_text(4, 100)}\nits own line"),
        (102, rewrapped),
    ]
    rows += [(103, f"{generate_text(500, 50)} {generate_text(777, 20)}")]
    data_dir = write_tables(spark, tmp_path, rows)
    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids[name] = [
            n
            for (n,) in collect_sorted_rows(
                docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
            )
        ]
        docs = filtered_df
    assert removed_ids == {
        "toxicity": list(range(1, 60, 2)),
        "line_dedup": [100],
        "jaccard_join": [102, 902, 906, None],
        "decontamination": [103],
    }
    assert collect_sorted_rows(docs.filter("doc_id = 101"), "text", "n_chars") == [
        ("its own line", 12)
    ]
    encoded_df = corpus_pipeline.encode(spark, docs, data_dir)
    assert collect_sorted_rows(encoded_df.filter("doc_id = 101"), "decoded") == [
        ("its</w> own</w> line</w>",)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "a")]])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert collect_sorted_rows(result) == [(1, 1, [320], "a</w>")][: len(rows)]
