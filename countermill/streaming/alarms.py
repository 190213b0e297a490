"""Raise and clear alarms as KPI records stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.operators import counters
from countermill.operators.keyed import max_by_key_with_count
from countermill.operators.points import (
    filter_finite_limits,
    filter_valid_records,
    join_limits,
)
from countermill.operators.sequences import find_daily_runs, merge_daily_runs
from countermill.schemas import KPI_LIMITS_SCHEMA, KPI_SERIES_KEY
from countermill.sinks.batch import Batch
from countermill.sinks.history import History
from countermill.sinks.lookup import LOG_DATE
from countermill.sinks.versions import VersionedTable
from countermill.sources.files import FileSource, read_lookup
from countermill.storage import ScratchSpace
from countermill.streaming.feeds import read_kpi_feed
from countermill.streaming.runner import Job, StreamOptions, start_batch_processing

_SERIES_DAY_KEY = (*KPI_SERIES_KEY, "run_date")
_SERIES_CLEARED_DATE_KEY = (*KPI_SERIES_KEY, "cleared_date")


def start_alarms(
    spark: SparkSession,
    source: FileSource,
    limits: str,
    table: str,
    options: StreamOptions,
    min_points: int = 3,
) -> Job:
    """Maintain a table of alarms: runs of at least ``min_points`` points outside a KPI's limits.

    Late and restated records update or retract alarms. Each batch reprocesses only the points on
    affected dates. Breaches are partitioned by cleared date, with open ones stored separately, so
    earlier dates are read only back to the start of the earliest breach the batch can change.
    """
    options = options.named("alarms")
    feed = read_kpi_feed(spark, source, table)
    limits_df = read_lookup(spark, limits, KPI_LIMITS_SCHEMA)

    def transform(records: DataFrame) -> DataFrame:
        return _filter_records_with_limits(records, limits_df)

    deduplicated_df = _deduplicate_records(transform(feed.accepted))
    daily_runs = _find_daily_breach_runs(deduplicated_df, limits_df, min_points)
    history = History(spark, table, options.writer, deduplicated_df.schema)
    table_prefix = f"{table}_{options.writer}"
    runs_table = VersionedTable(
        spark, f"{table_prefix}_runs", daily_runs.schema, ["run_date"], _SERIES_DAY_KEY
    )
    schema = _merge_breach_runs(daily_runs, min_points).schema
    alarms_table, breaches_table = (
        VersionedTable(spark, name, schema, ["cleared_date"], _SERIES_CLEARED_DATE_KEY)
        for name in (table, f"{table_prefix}_breaches")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = history.add(batch_df, batch, _deduplicate_records)
        points = history.with_earlier(batch_df, batch, _SERIES_DAY_KEY)
        runs_table.upsert(
            _find_daily_breach_runs(points, limits_df, min_points),
            batch,
            batch_df.select(*_SERIES_DAY_KEY),
        )

        series_keys = batch_df.select(*KPI_SERIES_KEY)
        min_batch_date = F.lit(batch_df.agg(F.min("run_date")).first()[0]).cast("date")
        is_affected = F.isnull(LOG_DATE) | (F.col(LOG_DATE) >= min_batch_date)
        with ScratchSpace() as scratch:
            existing_breaches = scratch.store(
                breaches_table.matching(series_keys, batch, is_affected)
            )
            start_date = existing_breaches.agg(
                F.least(F.to_date(F.min("started_at")), min_batch_date)
            ).first()[0]
            next_batch = Batch(batch.writer, batch.version + 1)
            merged_runs = _merge_breach_runs(
                runs_table.matching(
                    series_keys, next_batch, F.col(LOG_DATE) >= start_date
                ),
                min_points,
            )
            updated_breaches = scratch.store(
                merged_runs.withColumn(LOG_DATE, merged_runs.cleared_date).filter(
                    is_affected
                )
            )
            group_keys = existing_breaches.select(*_SERIES_CLEARED_DATE_KEY)
            breaches_table.upsert(updated_breaches, batch, group_keys)
            alarms_table.upsert(
                updated_breaches.filter(F.col("n_points") >= min_points),
                batch,
                group_keys,
            )

    return start_batch_processing(
        feed,
        options,
        transform,
        process_batch,
        [alarms_table, breaches_table, runs_table],
    )


def find_alarms(
    records: DataFrame, limits: DataFrame, min_points: int = 3
) -> DataFrame:
    """Compute in one batch the final alarms the streaming job would produce for these records."""
    daily_runs = _find_daily_breach_runs(
        _filter_records_with_limits(records, limits), limits, min_points
    )
    return _merge_breach_runs(daily_runs, min_points).filter(
        F.col("n_points") >= min_points
    )


def _filter_records_with_limits(records: DataFrame, limits: DataFrame) -> DataFrame:
    valid_df = filter_valid_records(
        records.join(filter_finite_limits(limits), "kpi_id", "left_semi")
    )
    run_date = F.to_date("event_time").alias("run_date")
    return valid_df.select(
        *KPI_SERIES_KEY, "event_time", "arrived_at", "value", run_date
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return max_by_key_with_count(
        records, [*_SERIES_DAY_KEY, "event_time"], ["arrived_at", "value"]
    )


def _find_daily_breach_runs(
    records: DataFrame, limits: DataFrame, min_points: int
) -> DataFrame:
    points = counters.get_latest_by_arrival(
        records, [*KPI_SERIES_KEY, "event_time"], "value"
    )
    aggregates = [
        F.slice(F.sort_array(F.collect_list("event_time")), 1, min_points).alias(
            "first_times"
        ),
        F.count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    return find_daily_runs(
        join_limits(points, limits), KPI_SERIES_KEY, "breaches", aggregates
    )


def _merge_breach_runs(daily_runs: DataFrame, min_points: int) -> DataFrame:
    """Merge daily runs into complete breaches, including those too short to raise an alarm."""
    first_times = F.sort_array(F.flatten(F.collect_list("first_times")))
    aggregates = [
        F.get(first_times, min_points - 1).alias("raised_at"),
        F.sum("n_points").alias("n_points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    return (
        merge_daily_runs(daily_runs, KPI_SERIES_KEY, "breaches", aggregates)
        .filter("breaches")
        .selectExpr(
            *KPI_SERIES_KEY,
            "run_start AS started_at",
            "raised_at",
            "run_end AS cleared_at",
            "n_points",
            "min_value",
            "max_value",
            "date(run_end) AS cleared_date",
        )
    )
