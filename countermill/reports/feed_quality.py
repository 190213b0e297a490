"""Counter feed quality reports: invalid rows, conflicts, duplicate files, lag and completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import all_of, row_hash
from countermill.functions.times import (
    derive_minute_keys,
    filter_valid_event_time,
    with_event_time,
)
from countermill.operators import counters
from countermill.operators.keyed import filter_groups_having, null_safe_join
from countermill.operators.quantiles import percentile, rank_integers
from countermill.schemas import COUNTER_FILE_SCHEMA, ELEMENT_KEY, OBJECT_MINUTE_KEY
from countermill.storage import materialize

# The value at which a signed 32-bit counter saturates.
SATURATED_COUNTER_VALUE = 2**31 - 1


def count_defects(readings: DataFrame, stale_days: int = 7) -> DataFrame:
    """Count rows with each type of defect per arrival date and vendor."""
    event_time = F.col("event_time")
    arrived_at = F.col("arrived_at")
    time_keys_match = all_of(
        F.col(name).eqNullSafe(part)
        for name, part in derive_minute_keys(event_time).items()
    )
    defect_conditions = {
        "n_bad_time": event_time.isNull(),
        "n_clock_mismatch": event_time.isNotNull() & ~time_keys_match,
        "n_future": event_time > arrived_at,
        "n_stale": event_time < arrived_at - F.make_dt_interval(F.lit(stale_days)),
        "n_null_key": ~all_of(F.isnotnull(key) for key in (*ELEMENT_KEY, "counter_id")),
        "n_null_value": F.isnull("counter_value"),
        "n_saturated": F.col("counter_value") == SATURATED_COUNTER_VALUE,
    }
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in defect_conditions.items()
    ]
    return (
        with_event_time(readings)
        .groupBy(F.to_date(arrived_at).alias("arrival_date"), "vendor_id")
        .agg(F.count("*").alias("n_rows"), *counts)
    )


def find_value_conflicts(readings: DataFrame) -> DataFrame:
    """Find conflicting counter values per object and minute, along with the value used for KPIs."""
    keys = (*OBJECT_MINUTE_KEY, "counter_id")
    readings = counters.select_minute_columns(counters.drop_null_readings(readings))
    return (
        filter_groups_having(
            readings, keys, F.min("counter_value") < F.max("counter_value")
        )
        .groupBy(*keys, "counter_value")
        .agg(
            F.count("*").alias("n_readings"),
            counters.latest_reading_agg().alias("latest"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("*").alias("n_distinct"),
            F.min("counter_value").alias("min_value"),
            F.max("counter_value").alias("max_value"),
            F.max("latest")["counter_value"].alias("chosen_value"),
        )
    )


def find_duplicate_files(readings: DataFrame) -> DataFrame:
    """Find files that contain the same rows as an earlier file, ignoring row order.

    Each file is matched to the earliest file with the same order-independent fingerprint (row
    count and sums of row hashes). Only these candidates are then compared row by row.
    """
    fields = COUNTER_FILE_SCHEMA.names
    fingerprint_cols = ["n_rows", "hash_1", "hash_2"]
    files = readings.groupBy("file_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("n_rows"),
        *(
            F.sum(row_hash(fields, n).cast("decimal(20, 0)")).alias(f"hash_{n}")
            for n in (1, 2)
        ),
    )
    originals = files.groupBy(*fingerprint_cols).agg(
        F.min(F.struct("arrived_at", "file_id"))["file_id"].alias("original_file_id")
    )
    candidates = materialize(
        files.join(originals, fingerprint_cols)
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "arrived_at", "n_rows")
    )

    candidate_rows = (
        readings.join(candidates.select("file_id", "original_file_id"), "file_id")
        .groupBy("file_id", "original_file_id", *fields)
        .count()
    )
    original_rows = (
        readings.withColumnRenamed("file_id", "original_file_id")
        .join(candidates, "original_file_id", "left_semi")
        .groupBy("original_file_id", *fields)
        .count()
    )
    # Both files have the same row count, so an anti join in one direction is enough.
    unmatched_rows = null_safe_join(
        candidate_rows, original_rows, original_rows.columns, "left_anti"
    )
    return candidates.join(unmatched_rows.select("file_id"), "file_id", "left_anti")


def compute_arrival_lags(readings: DataFrame, limit_seconds: int = 900) -> DataFrame:
    """Compute exact percentiles of arrival lag, in seconds, per vendor and granularity."""
    keys = ("vendor_id", "granularity")
    lag_seconds = F.unix_seconds("arrived_at") - F.unix_seconds("event_time")
    n_over_limit = F.sum(
        F.when(F.col("level") > limit_seconds, F.col("count")).otherwise(0)
    )
    return (
        rank_integers(filter_valid_event_time(readings), keys, lag_seconds)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_readings"),
            n_over_limit.alias("n_over_limit"),
            *(percentile(percent).alias(f"p{percent}_lag") for percent in (50, 95, 99)),
            F.max("level").alias("max_lag"),
        )
    )


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Compute each object's daily completeness and longest gap between its first and last report.

    An object's reporting period is its most frequent granularity. Regardless of reading volume,
    each object's day is aggregated to a set of at most 1440 minutes before the shuffle.
    """
    keys = ("ne_id", "object_name", "report_date")
    granularity = F.when(F.col("granularity") > 0, F.col("granularity"))
    minute_of_day = F.floor(F.pmod(F.unix_seconds("event_time"), 86_400) / 60)
    slots = F.transform(
        "minutes", lambda minute: F.floor(minute / F.col("period_minutes"))
    )

    def count_missing_before(slot: Column, index: Column) -> Column:
        return F.coalesce(slot - F.get("slots", index - 1) - 1, F.lit(0))

    n_received = F.size("slots").cast("bigint")
    n_expected = F.array_max("slots") - F.array_min("slots") + 1
    return (
        filter_valid_event_time(readings)
        .withColumn("report_date", F.to_date("event_time"))
        .groupBy(*keys)
        .agg(
            F.mode(granularity, deterministic=True).alias("period_minutes"),
            F.collect_set(minute_of_day).alias("minutes"),
        )
        .filter(F.isnotnull("period_minutes"))
        .withColumn("slots", F.sort_array(F.array_distinct(slots)))
        .select(
            *keys,
            "period_minutes",
            n_received.alias("n_received"),
            n_expected.alias("n_expected"),
            (n_received / n_expected).alias("completeness"),
            F.array_max(F.transform("slots", count_missing_before)).alias(
                "longest_gap"
            ),
        )
    )
