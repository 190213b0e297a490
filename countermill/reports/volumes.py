"""Feed volume and distribution reports, built on summaries that stay small as the feeds grow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import finite_or_null, row_hash
from countermill.functions.times import filter_valid_event_time, with_hour_start
from countermill.sinks.batch import Batch
from countermill.sinks.table import Table

# 2^14 registers give a standard error of 0.8 percent in 8 kB.
_SKETCH_BITS = 14


def compute_approx_percentiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles per KPI, vendor and date, with a rank error within ``1 / accuracy``."""
    keys = ("kpi_id", "vendor_id", "ne_date")
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx("value", list(probabilities.values()), accuracy)
    return (
        records.filter(finite_or_null("value").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def store_series_sketches(readings: DataFrame, table_name: str) -> Table:
    """Write a HyperLogLog sketch of the counter series per vendor and hour.

    The readings must cover full days, because existing sketches for those days are overwritten.
    """
    series_hash = row_hash(["ne_id", "object_name", "counter_id"])
    hourly_sketches = (
        with_hour_start(filter_valid_event_time(readings))
        .groupBy("vendor_id", "hour_start")
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(series_hash, _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period_date", F.to_date("hour_start"))
    )
    table = Table.create(
        readings.sparkSession, table_name, hourly_sketches.schema, ["period_date"]
    )
    dates = filter_valid_event_time(readings).select(
        F.to_date("event_time").alias("period_date")
    )
    table.replace(hourly_sketches, Batch("sketches"), dates)
    return table


def estimate_active_series(sketches: DataFrame) -> DataFrame:
    """Estimate each vendor's distinct series per hour, per day and overall from hourly sketches."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": F.date_trunc("day", "hour_start"),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("vendor_id", "grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_series"),
        )
    )


def find_heavy_hitters(readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find elements that sent at least ``min_percent`` percent of the readings in an arrival hour.

    Input files are clustered by element, so map-side aggregation reduces the data as much as a
    sketch would. ``n_estimate`` is therefore an exact count.
    """
    counts = (
        readings.filter(F.isnotnull("ne_id"))
        .groupBy(F.date_trunc("hour", "arrived_at").alias("hour_start"), "ne_id")
        .agg(F.count("*").alias("n_estimate"))
    )
    totals = counts.groupBy("hour_start").agg(F.sum("n_estimate").alias("n_total"))
    return counts.join(totals, "hour_start").filter(
        100 * F.col("n_estimate") >= min_percent * F.col("n_total")
    )
