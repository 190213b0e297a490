"""Plans for the counter feed: data quality reports, volume reports and cleaned tables."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from countermill.models.forecast import forecast_hourly_means
from countermill.models.profiles import cluster_profiles, build_daily_profiles
from countermill.plans.workspace import Workspace
from countermill.reports import (
    counter_series,
    feed_quality,
    network,
    rollups,
    volumes,
    what_if,
)
from countermill.schemas import OBJECT_COUNTER_KEY, OBJECT_MINUTE_KEY
from countermill.sources.archive import Archive
from countermill.streaming import counter_tables
from countermill.streaming.runner import Job


def counter_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality defects per arrival date and vendor."""
    return feed_quality.count_defects(_read_counter_readings(spark, data_dir))


def counter_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters reported with conflicting values for the same object and minute."""
    return feed_quality.find_value_conflicts(_read_counter_readings(spark, data_dir))


def counter_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a new ID."""
    return feed_quality.find_duplicate_files(_read_counter_readings(spark, data_dir))


def counter_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of readings to help choose the allowed lateness."""
    return feed_quality.compute_arrival_lags(_read_counter_readings(spark, data_dir))


def counter_lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings a windowed job would drop at several allowed-lateness settings."""
    return what_if.compute_lateness_tradeoff(_read_counter_readings(spark, data_dir))


def counter_frozen_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters stuck at the same value for six or more consecutive reports."""
    return counter_series.find_frozen_runs(_read_counter_readings(spark, data_dir))


def counter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each object's received versus expected reports per day, and its longest gap."""
    return feed_quality.compute_completeness(_read_counter_readings(spark, data_dir))


def counter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the missing values in short gaps in counter series."""
    return counter_series.interpolate_gaps(_read_counter_readings(spark, data_dir))


def counter_cumulative_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to deltas and rates."""
    return counter_series.compute_counter_deltas(
        _read_counter_readings(spark, data_dir)
    )


def element_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each element's name history, with a validity period for each name."""
    return counter_series.build_name_history(_read_counter_readings(spark, data_dir))


def element_reporting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify elements as active, silent, never reported or missing from the inventory."""
    archive = Archive(spark, data_dir)
    readings = archive.read("counter_readings")
    inventory = archive.read("network_elements")
    return network.get_reporting_status(readings, inventory)


def counter_topology_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the elements and downlink traffic that depend on each element."""
    archive = Archive(spark, data_dir)
    readings = archive.read("counter_readings")
    inventory = archive.read("network_elements")
    return network.compute_dependent_traffic(readings, inventory)


def counter_rollup_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return hourly and daily statistics per object and counter."""
    workspace = Workspace(spark, data_dir)
    rollup_table = rollups.store_counter_rollups(
        workspace.read("counter_readings"), workspace.table("rollups")
    )
    df = rollup_table.read()
    return df.select("grain", *df.drop(*rollup_table.partition_by).columns)


def active_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's distinct counter series per hour, day and overall from stored sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = volumes.store_series_sketches(
        workspace.read("counter_readings"), workspace.table("sketches")
    )
    return volumes.estimate_active_series(sketches.read())


def heavy_elements_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter elements by feed volume for each arrival hour."""
    return volumes.find_heavy_hitters(_read_counter_readings(spark, data_dir))


def counter_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a 24-hour forecast of each object's session attempts, alongside the actuals."""
    return forecast_hourly_means(_read_counter_readings(spark, data_dir), start)


def object_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects into four clusters by their daily traffic profile."""
    return cluster_profiles(
        build_daily_profiles(_read_counter_readings(spark, data_dir))
    )


def counter_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed readings, dropping repeated rows and redelivered files."""
    return _run_streaming_job(spark, data_dir, counter_tables.start_deduplication).drop(
        "reading_date"
    )


def counter_minute_values_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return one value per object, minute and counter."""
    values = _run_streaming_job(spark, data_dir, counter_tables.start_minute_values)
    return values.select(*OBJECT_MINUTE_KEY, "counter_id", "counter_value")


def counter_last_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each counter's latest and previous values."""
    snapshot = _run_streaming_job(spark, data_dir, counter_tables.start_last_values)
    value_cols = ("latest_time", "latest_value", "previous_time", "previous_value")
    return snapshot.select(*OBJECT_COUNTER_KEY, *value_cols)


def element_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each element's sessions of continuous reporting."""
    return _run_streaming_job(
        spark, data_dir, counter_tables.start_element_sessions
    ).drop("next_date")


def _read_counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).read("counter_readings")


def _run_streaming_job(
    spark: SparkSession, data_dir: str, start_job: Callable[..., Job]
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    start_job(
        spark,
        workspace.backlog("counter_readings"),
        workspace.table("result"),
        workspace.options(),
    ).wait()
    return workspace.result("result")
