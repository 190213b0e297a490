"""Maintain a window statistics table and a log of the late readings excluded from it.

Spark's watermark drops late rows silently. This job applies the same rule itself so that it can
record exactly which rows it excludes. Open windows are stored in the table; there is no other state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.times import filter_valid_event_time
from countermill.operators.counters import merge_statistics_aggs, statistics_aggs
from countermill.operators.windows import (
    QUARTER_HOURS,
    Windowing,
    mark_late,
    with_window,
)
from countermill.schemas import OBJECT_COUNTER_KEY, WINDOW_KEY, build_schema
from countermill.sinks.batch import Batch
from countermill.sinks.log import BatchLog, earlier_batches_filter
from countermill.sinks.versions import VersionedTable
from countermill.sources.files import FileSource
from countermill.storage import cached
from countermill.streaming.feeds import read_counter_feed
from countermill.streaming.runner import Job, StreamOptions, start_batch_processing
from countermill.streaming.windows import with_window_date

WRITER = "statistics"
STATISTICS_KEY = ("window_date", *WINDOW_KEY, *OBJECT_COUNTER_KEY)

# ``repaired_through`` is the last batch whose late readings were merged into a row, if any.
STATISTICS_TABLE_SCHEMA = build_schema("""
    window_start timestamp, window_end timestamp, core_id int, vendor_id int, ne_type_id int,
    ne_id string, object_name string, counter_id bigint, n_values bigint, avg_counter_value double,
    max_counter_value bigint, min_counter_value bigint, sum_counter_value bigint,
    repaired_through bigint, window_date date
""")
TIMED_READINGS_SCHEMA = build_schema("""
    file_id bigint, arrived_at timestamp, core_id int, vendor_id int, ne_type_id int, ne_id string,
    object_name string, counter_id bigint, counter_value int, event_time timestamp
""")
LATE_READINGS_SCHEMA = build_schema(
    TIMED_READINGS_SCHEMA,
    "horizon timestamp, window_start timestamp, window_end timestamp, window_date date",
)


class WindowStatistics:
    """The window statistics table and its log of excluded late readings, ``<table>_late``."""

    def __init__(self, spark: SparkSession, table: str):
        self.windows = VersionedTable(
            spark, table, STATISTICS_TABLE_SCHEMA, ["window_date"], STATISTICS_KEY
        )
        self.late = BatchLog(spark, f"{table}_late", LATE_READINGS_SCHEMA)

    def add(self, readings: DataFrame, batch: Batch, windowing: Windowing) -> None:
        """Aggregate on-time readings into their event-time windows and log the late ones.

        A reading is late if its window ends at or before its watermark (the ``horizon`` column).
        """
        windowed = with_window_date(with_window(readings, windowing))
        is_late = F.coalesce(F.col("window_end") <= F.col("horizon"), F.lit(False))
        self.late.write(windowed.filter(is_late), batch)
        on_time_stats = (
            windowed.filter(~is_late).groupBy(*STATISTICS_KEY).agg(*statistics_aggs())
        )
        self.windows.merge(on_time_stats, batch, _merge_window_statistics)

    def add_daily_deliveries(
        self, readings: DataFrame, windowing: Windowing = QUARTER_HOURS
    ) -> None:
        """Backfill new tables from an archive in one batch, as if the job had run once a day."""
        self.add(mark_late(readings, windowing), Batch(WRITER), windowing)


def start_window_statistics(
    spark: SparkSession,
    source: FileSource,
    table: str,
    options: StreamOptions,
    windowing: Windowing = QUARTER_HOURS,
) -> Job:
    """Update window statistics incrementally. Readings for closed windows go to ``<table>_late``."""
    feed = read_counter_feed(spark, source, table)
    stats = WindowStatistics(spark, table)
    event_time_log = BatchLog(
        spark, f"{table}_clock", build_schema("newest_micros bigint")
    )

    def select_valid_readings(readings: DataFrame) -> DataFrame:
        return filter_valid_event_time(readings).select(*TIMED_READINGS_SCHEMA.names)

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        earlier_batches = event_time_log.read(earlier_batches_filter(batch))
        max_micros, previous_batch = earlier_batches.agg(
            F.max("newest_micros"), F.max("batch")
        ).first()
        max_micros = F.lit(max_micros).cast("bigint")
        watermark = F.timestamp_micros(max_micros) - F.expr(
            f"INTERVAL '{windowing.lateness}'"
        )
        with cached(readings):
            stats.add(readings.withColumn("horizon", watermark), batch, windowing)
            new_max_micros = F.greatest(max_micros, F.max(F.unix_micros("event_time")))
            event_time_log.write(
                readings.agg(new_max_micros.alias("newest_micros")), batch
            )
        if previous_batch is not None:
            event_time_log.drop(
                earlier_batches_filter(Batch(batch.writer, previous_batch))
            )

    return start_batch_processing(
        feed,
        options.named(WRITER),
        select_valid_readings,
        process_batch,
        [stats.windows],
    )


def _merge_window_statistics(windows: DataFrame) -> DataFrame:
    repaired_through = F.max("repaired_through").alias("repaired_through")
    return windows.groupBy(*STATISTICS_KEY).agg(
        *merge_statistics_aggs(), repaired_through
    )
