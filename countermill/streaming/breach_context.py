"""Join the KPI stream with the counter stream to find the readings preceding each breach.

Either stream may arrive arbitrarily late, so a stream-stream join would need unbounded state.
Both streams are persisted to a table instead, keyed by time slices the length of the lookback
window. A reading is assigned to its own slice, and a breach to both its own and the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.times import filter_valid_event_time
from countermill.operators.counters import drop_null_readings
from countermill.operators.keyed import broadcast_if_small
from countermill.operators.points import filter_valid_records, join_limits
from countermill.schemas import KPI_LIMITS_SCHEMA, build_schema
from countermill.sinks.batch import Batch
from countermill.sinks.history import History
from countermill.sinks.table import Table
from countermill.sources.files import FileSource, read_lookup
from countermill.streaming.feeds import Feed, read_counter_feed, read_kpi_feed
from countermill.streaming.runner import (
    Job,
    StreamOptions,
    start_batch_processing,
    start_quarantine,
)

BREACH_CONTEXT_SCHEMA = build_schema("""
    ne_id string, object_name string, kpi_id bigint, breach_time timestamp, value double,
    counter_id bigint, reading_time timestamp, counter_value int, slice_no bigint, slice_date date
""")

_SLICE_KEY = ["ne_id", "object_name", "slice_date", "slice_no"]


def start_breach_context(
    spark: SparkSession,
    kpi_source: FileSource,
    counter_source: FileSource,
    limits: str,
    table: str,
    options: StreamOptions,
    minutes_before: int = 15,
) -> Job:
    """Start a job that appends each breach joined to its object's readings in the lookback window."""
    options = options.named("context")
    kpi_feed = read_kpi_feed(spark, kpi_source, f"{table}_kpi")
    counter_feed = read_counter_feed(spark, counter_source, f"{table}_counter")
    lookback_seconds = 60 * minutes_before

    kpis_with_limits = join_limits(
        filter_valid_records(kpi_feed.accepted),
        read_lookup(spark, limits, KPI_LIMITS_SCHEMA),
    )
    events = _union_by_time_slice(
        kpis_with_limits.filter("breaches"),
        filter_valid_event_time(drop_null_readings(counter_feed.accepted)),
        lookback_seconds,
    )
    output_table = Table.create(spark, table, BREACH_CONTEXT_SCHEMA, ["slice_date"])
    history = History(
        spark, table, options.writer, _deduplicate_with_counts(events).schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = history.add(batch_df, batch, _deduplicate_with_counts)
        slice_events = history.with_earlier(batch_df, batch, _SLICE_KEY)
        output_table.append_new(
            _join_breaches_to_readings(slice_events, lookback_seconds),
            batch,
            output_table.schema.names,
            near=batch_df,
        )

    job = start_batch_processing(
        Feed(events), options, lambda df: df, process_batch, [output_table]
    )
    quarantine_queries = [
        *start_quarantine(kpi_feed, options, "kpi_quarantine"),
        *start_quarantine(counter_feed, options, "counter_quarantine"),
    ]
    return Job(job.name, [*job.queries, *quarantine_queries])


def _deduplicate_with_counts(sides: DataFrame) -> DataFrame:
    return sides.groupBy(*sides.columns).agg(F.count("*").alias("n_inputs"))


def _union_by_time_slice(
    breaches: DataFrame, readings: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Assign time slices and union both streams; breaches have ``kpi_id``, readings ``counter_id``."""
    common_columns = ("ne_id", "object_name", "event_time")
    event_slice = F.floor(F.unix_seconds("event_time") / lookback_seconds)
    lookback_slices = F.explode(F.array(event_slice - 1, event_slice))
    return (
        breaches.select(
            *common_columns, lookback_slices.alias("slice_no"), "kpi_id", "value"
        )
        .unionByName(
            readings.select(
                *common_columns,
                event_slice.alias("slice_no"),
                "counter_id",
                "counter_value",
            ),
            allowMissingColumns=True,
        )
        .dropna(subset=["ne_id", "object_name"])
        .withColumn(
            "slice_date",
            F.to_date(F.timestamp_seconds(F.col("slice_no") * lookback_seconds)),
        )
    )


def _join_breaches_to_readings(sides: DataFrame, lookback_seconds: int) -> DataFrame:
    """Join each breach to its object's readings in the lookback window.

    Both sides are deduplicated first, keeping the join output close to the final result's size.
    """
    breaches = sides.filter(F.isnotnull("kpi_id")).selectExpr(
        *_SLICE_KEY, "kpi_id", "event_time AS breach_time", "value"
    )
    readings = sides.filter(F.isnotnull("counter_id")).selectExpr(
        *_SLICE_KEY, "counter_id", "event_time AS reading_time", "counter_value"
    )
    breach_keys = breaches.select(*_SLICE_KEY).distinct()
    candidate_readings = readings.join(
        broadcast_if_small(breach_keys), _SLICE_KEY, "left_semi"
    )
    seconds_before_breach = F.unix_seconds("breach_time") - F.unix_seconds(
        "reading_time"
    )
    joined = breaches.distinct().join(candidate_readings.distinct(), _SLICE_KEY)
    return joined.filter(seconds_before_breach.between(0, lookback_seconds))
