"""Time series reports on counters and element name history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.times import filter_valid_event_time
from countermill.operators.counters import get_latest_by_arrival, drop_null_readings
from countermill.operators.sequences import (
    find_daily_runs,
    with_row_number,
    merge_daily_runs,
    with_previous_row,
)
from countermill.storage import materialize

COUNTER_SERIES_KEY = ("ne_id", "object_name", "counter_id")


def _elapsed_seconds() -> Column:
    return F.unix_seconds("event_time") - F.unix_seconds("previous.event_time")


def _get_sample_intervals(
    readings: DataFrame, series_keys: tuple[str, ...], condition: Column
) -> DataFrame:
    """Return samples matching ``condition`` with the previous sample, elapsed seconds and value change."""
    samples = get_latest_by_arrival(
        readings, [*series_keys, "event_time"], "counter_value"
    ).select(*series_keys, "event_time", F.col("counter_value").cast("bigint"))
    return (
        with_previous_row(
            samples, series_keys, ["event_time"], F.to_date("event_time"), condition
        )
        .withColumn("elapsed_seconds", _elapsed_seconds())
        .withColumn("rise", F.col("counter_value") - F.col("previous.counter_value"))
    )


def interpolate_gaps(readings: DataFrame, max_periods: int = 5) -> DataFrame:
    """Linearly interpolate missing reports between samples up to ``max_periods`` periods apart."""
    series_keys = (*COUNTER_SERIES_KEY, "granularity")
    minute_readings = filter_valid_event_time(
        drop_null_readings(readings).filter(F.col("granularity") > 0)
    ).withColumn("event_time", F.date_trunc("minute", "event_time"))
    period_seconds = F.col("granularity").cast("bigint") * 60
    n_periods = _elapsed_seconds() / period_seconds
    is_gap_end = (_elapsed_seconds() % period_seconds == 0) & n_periods.between(
        2, max_periods
    )
    event_time = F.timestamp_seconds(
        F.unix_seconds("previous.event_time") + F.col("step") * period_seconds
    )
    filled_value = (
        F.col("previous.counter_value") + F.col("rise") * F.col("step") / n_periods
    )
    return (
        _get_sample_intervals(minute_readings, series_keys, is_gap_end)
        .withColumn("step", F.explode(F.sequence(F.lit(1), n_periods.cast("int") - 1)))
        .select(
            *series_keys,
            event_time.alias("event_time"),
            filled_value.alias("filled_value"),
        )
    )


def compute_counter_deltas(readings: DataFrame) -> DataFrame:
    """Compute deltas and per-second rates for counters tagged ``cumulative``.

    A decrease is treated as a reset or wraparound, with the counter restarting from zero.
    """
    cumulative_readings = filter_valid_event_time(
        drop_null_readings(readings).filter(F.col("tag") == "cumulative")
    )
    is_reset = F.col("rise") < 0
    delta = F.when(is_reset, F.col("counter_value")).otherwise(F.col("rise"))
    return _get_sample_intervals(
        cumulative_readings, COUNTER_SERIES_KEY, F.isnotnull("previous")
    ).select(
        *COUNTER_SERIES_KEY,
        "event_time",
        is_reset.alias("is_reset"),
        delta.alias("delta"),
        "elapsed_seconds",
        (delta / F.col("elapsed_seconds")).alias("rate"),
    )


def find_frozen_runs(readings: DataFrame, min_samples: int = 6) -> DataFrame:
    """Find runs where a counter is stuck at a nonzero value, which may indicate a hung collector.

    ``thawed_at`` is the time of the next different value, or null if the run is ongoing.
    """
    keys = [*COUNTER_SERIES_KEY, "event_time"]
    samples = get_latest_by_arrival(
        filter_valid_event_time(drop_null_readings(readings)), keys, "counter_value"
    )
    has_min_samples = F.col("n_samples") >= min_samples
    daily_runs = find_daily_runs(
        samples, COUNTER_SERIES_KEY, "counter_value", [F.count("*").alias("n_samples")]
    )
    # Keep short runs only at day boundaries, where they may continue across midnight.
    daily_runs = daily_runs.filter(
        has_min_samples | F.col("opens_day") | F.isnull("run_end")
    )
    return (
        merge_daily_runs(
            daily_runs,
            COUNTER_SERIES_KEY,
            "counter_value",
            [F.sum("n_samples").alias("n_samples")],
        )
        .filter(has_min_samples & (F.col("counter_value") != 0))
        .withColumnsRenamed({"run_start": "frozen_at", "run_end": "thawed_at"})
    )


def build_name_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of element names, with a validity interval per version.

    If an element has several names at the same timestamp, the lexicographically greatest is used.
    """
    names = (
        filter_valid_event_time(readings.dropna(subset=["ne_id", "ne_name"]))
        .groupBy("ne_id", "event_time")
        .agg(F.max("ne_name").alias("ne_name"))
    )
    runs = materialize(
        merge_daily_runs(
            find_daily_runs(names, ["ne_id"], "ne_name"), ["ne_id"], "ne_name"
        )
    )
    return with_row_number(
        runs, ["ne_id"], ["run_start"], F.to_date("run_start"), "version"
    ).selectExpr(
        "ne_id", "version", "ne_name", "run_start AS valid_from", "run_end AS valid_to"
    )
