"""Run each corpus operator on an archive's full tables with its production settings."""

import os

from pyspark.sql import DataFrame, SparkSession

from countermill.llm.backoff import score_leave_one_out
from countermill.llm.bpe import encode_texts
from countermill.llm.decontamination import flag_contamination
from countermill.llm.jaccard_join import cluster_near_duplicates
from countermill.llm.licenses import scan_licenses
from countermill.llm.line_dedup import dedup_lines
from countermill.llm.quality import evaluate_quality, build_language_references
from countermill.llm.token_counts import count_tokens
from countermill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from countermill.llm.wacz_reader import read_index, read_records, resolve_revisits
from countermill.llm.wacz_writer import write_packages
from countermill.storage import materialize, scratch_folder

CONTEXT_TOKENS = 4096
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from an archive."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the archive's labels, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return train_toxicity(docs, labels.filter(f"NOT ({_HOLDOUT_CONDITION})"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses by exact phrase and template matching."""
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_phrases AS n_base",
        "first_word",
        "last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the item."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WACZ (ZIP) packages, read them back and return each record's metadata."""
    pages = read_table(spark, folder, "pages")
    packages = write_packages(pages, scratch_folder(spark, "packages").uri)
    metadata_cols = ("page_id", "payload_bytes", "payload_digest", "record_type")
    records = read_records(read_index(packages)).select(
        *metadata_cols, "record_id", "refers_to_record"
    )
    return resolve_revisits(materialize(records)).select(*metadata_cols, "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, build_toxicity_model(docs, folder)).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "worst_word",
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_leave_one_out(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and verdict using references from the same corpus."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, build_language_references(docs))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return counts.withColumn("over_limit", counts.n_tokens > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return encode_texts(docs, tokenizer_path(WORD_TOKENIZER), decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
