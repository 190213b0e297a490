"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the ``documents`` schema. Edge cases are handled by the operators in
``countermill.llm``: none raises an error, null text is treated as empty, extra columns pass through
unchanged, and duplicate rows are reduced to one in the final output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.llm.bpe import encode_texts
from countermill.llm.decontamination import drop_contaminated
from countermill.llm.jaccard_join import drop_near_duplicates
from countermill.llm.line_dedup import drop_duplicate_lines
from countermill.llm.plans import (
    WORD_TOKENIZER,
    read_table,
    tokenizer_path,
    build_toxicity_model,
)
from countermill.llm.toxicity import drop_toxic
from countermill.storage import ScratchSpace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(
        docs, build_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first. Drop documents that lose all their words."""
    deduplicated_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with numbers and names changed."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token count, token ids and decoded text."""
    return encode_texts(docs, tokenizer_path(WORD_TOKENIZER), decode=True).selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace() as scratch:
        for stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
