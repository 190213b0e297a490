"""Jobs that maintain cleaned tables from the counter feed. All accept arbitrarily late data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countermill.functions.times import parse_date, filter_valid_event_time
from countermill.operators import counters
from countermill.operators.keyed import max_by_key
from countermill.schemas import (
    COUNTER_FILE_SCHEMA,
    NETWORK_KEY,
    OBJECT_COUNTER_KEY,
    OBJECT_MINUTE_KEY,
)
from countermill.sinks.batch import Batch
from countermill.sinks.lookup import LOG_DATE
from countermill.sinks.table import Table
from countermill.sinks.versions import VersionedTable
from countermill.sources.files import FileSource
from countermill.storage import ScratchSpace
from countermill.streaming.feeds import read_counter_feed
from countermill.streaming.runner import Job, StreamOptions, start_batch_processing


def start_deduplication(
    spark: SparkSession, source: FileSource, table: str, options: StreamOptions
) -> Job:
    """Append new readings to a table, dropping duplicates no matter how late they arrive.

    The table is the deduplication state: each batch is compared with stored rows for its dates.
    """
    feed = read_counter_feed(spark, source, table)

    def transform(readings: DataFrame) -> DataFrame:
        reading_date = parse_date(F.col("ne_date")).alias("reading_date")
        return readings.select(*COUNTER_FILE_SCHEMA.names, reading_date)

    target_table = Table.create(
        spark, table, transform(feed.accepted).schema, ["reading_date"]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        target_table.append_new(
            batch_df.distinct(), batch, target_table.schema.names, near=batch_df
        )

    return start_batch_processing(
        feed, options.named("dedup"), transform, process_batch, [target_table]
    )


def start_minute_values(
    spark: SparkSession, source: FileSource, table: str, options: StreamOptions
) -> Job:
    """Maintain the latest value per object, minute and counter, as used by per-minute formulas.

    The table can replace the raw feed when backfilling new formulas.
    """
    feed = read_counter_feed(spark, source, table)

    def transform(readings: DataFrame) -> DataFrame:
        return counters.select_minute_columns(counters.drop_null_readings(readings))

    key_cols = (*OBJECT_MINUTE_KEY, "counter_id")
    target_table = VersionedTable(
        spark, table, transform(feed.accepted).schema, ["ne_date"], key_cols
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        target_table.merge(
            batch_df, batch, partial(counters.latest_values, side_by_side=True)
        )

    return start_batch_processing(
        feed, options.named("values"), transform, process_batch, [target_table]
    )


def start_last_values(
    spark: SparkSession, source: FileSource, table: str, options: StreamOptions
) -> Job:
    """Maintain a snapshot of each counter's latest and previous values."""
    feed = read_counter_feed(spark, source, table)

    def transform(readings: DataFrame) -> DataFrame:
        return filter_valid_event_time(
            counters.drop_null_readings(readings)
        ).selectExpr(
            *OBJECT_COUNTER_KEY,
            "event_time AS latest_time",
            "counter_value AS latest_value",
            "arrived_at AS latest_arrival",
            "CAST(NULL AS TIMESTAMP) AS previous_time",
            "CAST(NULL AS INT) AS previous_value",
            "CAST(NULL AS TIMESTAMP) AS previous_arrival",
        )

    target_table = VersionedTable(
        spark, table, transform(feed.accepted).schema, NETWORK_KEY, OBJECT_COUNTER_KEY
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        target_table.merge(batch_df, batch, _merge_last_two_values)

    return start_batch_processing(
        feed, options.named("snapshot"), transform, process_batch, [target_table]
    )


def _merge_last_two_values(snapshots: DataFrame) -> DataFrame:
    """Merge each counter's snapshots into one row with the values at its two latest event times."""
    prefixes = ("latest", "previous")
    fields = ("time", "arrival", "value")
    sample_structs = F.array(
        *(F.struct(*(F.col(f"{p}_{f}").alias(f) for f in fields)) for p in prefixes)
    )
    candidates = snapshots.select(*OBJECT_COUNTER_KEY, F.inline(sample_structs)).filter(
        F.isnotnull("time")
    )
    samples = max_by_key(
        candidates, [*OBJECT_COUNTER_KEY, "time"], ["arrival", "value"]
    )
    # Spark limits each task to the top two rows per key before this window's shuffle.
    recency_rank = F.row_number().over(
        Window.partitionBy(*OBJECT_COUNTER_KEY).orderBy(F.desc("time"))
    )
    return (
        samples.withColumn("age", recency_rank)
        .filter(F.col("age") <= len(prefixes))
        .groupBy(*OBJECT_COUNTER_KEY)
        .agg(
            *(
                F.max(F.when(F.col("age") == rank, F.col(field))).alias(
                    f"{prefix}_{field}"
                )
                for rank, prefix in enumerate(prefixes, start=1)
                for field in fields
            )
        )
    )


def start_element_sessions(
    spark: SparkSession,
    source: FileSource,
    table: str,
    options: StreamOptions,
    gap_minutes: int = 90,
) -> Job:
    """Maintain each network element's reporting sessions, split at gaps over ``gap_minutes``.

    Readings are pre-aggregated into one span per element and gap-length time slice. A session
    cannot split within a span, so even the busiest element yields only a few rows per day to merge
    with its stored sessions. Sessions are partitioned by ``next_date``, the start date of the next
    session, so a batch reads only the latest sessions and those near its own dates.
    """
    feed = read_counter_feed(spark, source, table)
    gap_seconds = 60 * gap_minutes

    def transform(readings: DataFrame) -> DataFrame:
        return filter_valid_event_time(
            readings.filter(F.isnotnull("ne_id"))
        ).selectExpr(
            "ne_id",
            "event_time AS first_seen",
            "event_time AS last_seen",
            "1L AS n_readings",
        )

    schema = _sessionize(
        _preaggregate_spans(transform(feed.accepted), gap_seconds), gap_seconds
    ).schema
    target_table = VersionedTable(
        spark, table, schema, ["next_date"], ["ne_id", "next_date"]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with ScratchSpace() as scratch:
            spans = scratch.store(_preaggregate_spans(batch_df, gap_seconds))
            min_batch_date = spans.agg(F.to_date(F.min("first_seen"))).first()[0]
            is_affected = F.isnull(LOG_DATE) | (
                F.col(LOG_DATE) >= F.lit(min_batch_date)
            )
            existing_sessions = scratch.store(
                target_table.matching(spans.select("ne_id"), batch, is_affected)
            )
            sessions = _sessionize(
                spans.unionByName(existing_sessions.drop("next_date")), gap_seconds
            )
            target_table.upsert(
                sessions, batch, groups=existing_sessions.select(*target_table.group)
            )

    return start_batch_processing(
        feed, options.named("sessions"), transform, process_batch, [target_table]
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_readings").alias("n_readings"),
    ]


def _preaggregate_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    time_slice = F.floor(F.unix_seconds("first_seen") / gap_seconds).alias(
        "clock_slice"
    )
    null_gap = F.lit(None).cast("bigint").alias("silence_before_seconds")
    return (
        spans.groupBy("ne_id", time_slice)
        .agg(*_span_aggregates(), null_gap)
        .drop("clock_slice")
    )


def _sessionize(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_seconds`` apart into sessions.

    Each element's first span retains its existing ``silence_before_seconds``.
    """
    element_window = Window.partitionBy("ne_id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        element_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("first_seen") - F.unix_seconds(previous_end)
    preceding_gap = F.coalesce(F.max("outage"), F.max("silence_before_seconds"))
    return (
        spans.withColumn("outage", F.when(idle_seconds > gap_seconds, idle_seconds))
        .withColumn("session_no", F.count("outage").over(element_window))
        .groupBy("ne_id", "session_no")
        .agg(*_span_aggregates(), preceding_gap.alias("silence_before_seconds"))
        .withColumn("next_date", F.to_date(F.lead("first_seen").over(element_window)))
        .drop("session_no")
    )
