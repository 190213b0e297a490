"""Deduplicate KPI records to one valid value per series and time, and check them against limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import finite_or_null
from countermill.functions.times import filter_valid_event_time
from countermill.operators.counters import get_latest_by_arrival
from countermill.operators.keyed import max_by_key
from countermill.schemas import KPI_KEY, KPI_SERIES_KEY

# Deduplication order: the record that sorts last per KPI, object and minute is the current one.
RECORD_ORDER = ("arrived_at", "file_id", "value")


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest record per KPI, object and minute.

    The remaining columns act as tiebreakers, so the result does not depend on read order.
    """
    tiebreakers = [
        name for name in records.columns if name not in (*KPI_KEY, *RECORD_ORDER)
    ]
    return max_by_key(records, KPI_KEY, [*RECORD_ORDER, *tiebreakers])


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the KPI records that have a finite value and a valid ``event_time``."""
    return filter_valid_event_time(records.filter(finite_or_null("value").isNotNull()))


def get_latest_kpi_points(
    records: DataFrame, series_keys: Sequence[str] = KPI_SERIES_KEY
) -> DataFrame:
    """Return the latest finite ``value`` by arrival time for each series and ``event_time``."""
    return get_latest_by_arrival(
        filter_valid_records(records), [*series_keys, "event_time"], "value"
    ).drop("arrived_at")


def filter_finite_limits(limits: DataFrame) -> DataFrame:
    """Set non-finite limits to null and keep the KPIs with at least one finite limit."""
    limit_cols = ("lower_limit", "upper_limit")
    cleaned = limits.select(
        "kpi_id", *(finite_or_null(name).alias(name) for name in limit_cols)
    )
    return cleaned.dropna(how="all", subset=limit_cols)


def join_limits(points: DataFrame, limits: DataFrame, how: str = "inner") -> DataFrame:
    """Join each KPI's limits and add a ``breaches`` flag for out-of-range values.

    An inner join keeps only the KPIs that have a limit; a left join keeps all.
    """
    is_breach = (F.col("value") < F.col("lower_limit")) | (
        F.col("value") > F.col("upper_limit")
    )
    return points.join(filter_finite_limits(limits), "kpi_id", how).withColumn(
        "breaches", F.coalesce(is_breach, F.lit(False))
    )


def summarize_values(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute row, null and finite-value counts per key, plus statistics of the finite values."""
    finite_value = finite_or_null("value")
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_null"),
        F.count(finite_value).alias("n_values"),
        F.avg(finite_value).alias("avg_value"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        *extra_aggs,
    )
