"""Merge late-arriving readings from the window job's side table into its statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.operators.counters import merge_statistics_aggs, statistics_aggs
from countermill.operators.keyed import null_safe_join
from countermill.sinks.batch import Batch
from countermill.storage import materialize
from countermill.streaming.statistics import STATISTICS_KEY, WRITER, WindowStatistics


def repair_table(spark: SparkSession, table: str, writer: str = WRITER) -> DataFrame:
    """Merge the readings in ``<table>_late`` into a stopped job's window statistics table.

    Each row records the last batch of late readings merged into it, so reruns are idempotent.
    Returns the changed rows with the ``action`` taken, ``n_late`` and ``old_sum``.
    """
    stats = WindowStatistics(spark, table)
    batch = Batch(writer)
    late_readings = stats.late.read(F.col("writer") == writer)
    n_late = F.count("*").alias("n_late")
    late_stats = late_readings.groupBy(*STATISTICS_KEY, "batch").agg(
        *statistics_aggs(), n_late
    )
    existing = materialize(
        stats.windows.matching(late_readings.select(*STATISTICS_KEY), batch)
    )
    unmerged = (
        null_safe_join(
            late_stats,
            existing.select(*STATISTICS_KEY, "repaired_through"),
            STATISTICS_KEY,
            "left",
        )
        .filter("repaired_through IS NULL OR batch > repaired_through")
        .drop("repaired_through")
    )
    flagged = existing.withColumns(
        {"old_sum": F.col("sum_counter_value"), "existed": F.lit(True)}
    )
    repaired = materialize(
        unmerged.unionByName(flagged, allowMissingColumns=True)
        .groupBy(*STATISTICS_KEY)
        .agg(
            F.when(F.max("existed"), "update").otherwise("insert").alias("action"),
            F.sum("n_late").alias("n_late"),
            F.max("old_sum").alias("old_sum"),
            *merge_statistics_aggs(),
            F.max("batch").alias("repaired_through"),
        )
        .filter(F.isnotnull("n_late"))
    )
    stats.windows.upsert(repaired, batch)
    return repaired
