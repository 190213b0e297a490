"""KPI table retention: roll up expired partitions into daily summaries per network element."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from countermill.functions.times import parse_date
from countermill.operators.keyed import null_safe_join
from countermill.operators.points import summarize_values
from countermill.schemas import build_schema
from countermill.sinks.batch import Batch
from countermill.sinks.table import Table, collect_partitions, get_or_create_kpi_table

SUMMARY_KEY = ("ne_date", "ne_id", "kpi_id")
# ``sources`` holds the path hashes of the source files included in a summary.
DAILY_SUMMARY_SCHEMA = build_schema("""
    ne_date string, ne_id string, kpi_id bigint, n_rows bigint, n_values bigint, avg_value double,
    min_value double, max_value double
""").add("sources", ArrayType(LongType()))


def get_or_create_summary_table(kpi_table: Table) -> Table:
    """Return the ``<table>_daily`` table, creating it if it does not exist."""
    return Table.create(
        kpi_table.spark, f"{kpi_table.name}_daily", DAILY_SUMMARY_SCHEMA, ["ne_date"]
    )


def age_out_table(spark: SparkSession, table: str, before: date) -> None:
    """Replace KPI partitions older than ``before`` with daily summaries per network element."""
    apply_retention(get_or_create_kpi_table(spark, table), before)


def apply_retention(kpi_table: Table, cutoff: date) -> None:
    """Summarize rows with a valid date before the cutoff, then drop their partitions.

    Summaries track their source files, so retrying an interrupted run does not double-count rows.
    The expired partitions must not be written to concurrently.
    """
    is_expired = parse_date(F.col("ne_date")) < F.lit(cutoff)
    partitions = collect_partitions(kpi_table.partitions().filter(is_expired))
    if not partitions:
        return
    summary_table = get_or_create_summary_table(kpi_table)
    join_keys = [*SUMMARY_KEY, "source"]
    expired_dates = {
        partition[kpi_table.partition_by.index("ne_date")] for partition in partitions
    }
    processed = summary_table.read().filter(F.col("ne_date").isin(expired_dates))
    processed = processed.select(*SUMMARY_KEY, F.explode("sources").alias("source"))
    expired = (
        kpi_table.read()
        .filter(is_expired)
        .withColumn("source", F.xxhash64("_metadata.file_path"))
    )
    unprocessed = null_safe_join(expired, processed, join_keys, "left_anti")
    sources = F.collect_set("source").alias("sources")
    summary_table.append(
        summarize_values(unprocessed, SUMMARY_KEY, sources), Batch("retention")
    )
    kpi_table.drop(partitions)


def read_daily_history(kpi_table: Table) -> DataFrame:
    """Return summaries per date, network element and KPI, labelled with their storage ``tier``."""
    weighted_sum = F.sum(F.col("avg_value") * F.col("n_values"))
    # Re-aggregate, since rows that arrived after their date was rolled up have a separate summary.
    rolled_up = (
        get_or_create_summary_table(kpi_table)
        .read()
        .groupBy(*SUMMARY_KEY, F.lit("summary").alias("tier"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            F.try_divide(weighted_sum, F.sum("n_values")).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    recent = summarize_values(kpi_table.read(), SUMMARY_KEY).withColumn(
        "tier", F.lit("detail")
    )
    return rolled_up.unionByName(recent.select(*rolled_up.columns))
