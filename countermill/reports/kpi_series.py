"""KPI time series reports over ``get_latest_kpi_points`` output (one value per series and time)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countermill.functions.times import with_hour_start
from countermill.operators.keyed import null_safe_join
from countermill.operators.points import filter_finite_limits, join_limits
from countermill.operators.quantiles import (
    compute_exact_percentiles,
    compute_robust_scores,
)
from countermill.schemas import KPI_SERIES_KEY
from countermill.storage import materialize

SERVICE_KEY = ("customer_id", "service_id", "qos_id")

_DAY_SECONDS = 86_400


def rank_worst_objects(
    points: DataFrame, limits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` objects with the highest breach rate per KPI and day."""
    rank_window = Window.partitionBy("kpi_id", "report_date").orderBy(
        F.desc("breach_share"),
        F.desc("n_breaches"),
        F.asc_nulls_last("ne_id"),
        F.asc_nulls_last("object_name"),
    )
    metric_cols = ("n_points", "n_breaches", "breach_share")
    # Spark applies the top-N limit within each task before the window shuffle.
    return (
        join_limits(points, limits)
        .groupBy(*KPI_SERIES_KEY, F.to_date("event_time").alias("report_date"))
        .agg(F.count("*").alias("n_points"), F.count_if("breaches").alias("n_breaches"))
        .filter(F.col("n_breaches") > 0)
        .withColumn("breach_share", F.col("n_breaches") / F.col("n_points"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("kpi_id", "report_date", "place", "ne_id", "object_name", *metric_cols)
    )


def compare_day_over_day(points: DataFrame) -> DataFrame:
    """Compare each point with the point exactly 24 hours earlier in the same series."""
    epoch_seconds = F.unix_seconds("event_time")
    # Partitioning by the time of day leaves one row per day in each partition.
    window = Window.partitionBy(
        *KPI_SERIES_KEY, F.pmod(epoch_seconds, _DAY_SECONDS)
    ).orderBy("event_time")
    has_previous_day = epoch_seconds - F.lag(epoch_seconds).over(window) == _DAY_SECONDS
    change = F.col("value") - F.col("previous_value")
    return (
        points.withColumn(
            "previous_value", F.when(has_previous_day, F.lag("value").over(window))
        )
        .withColumn("value_change", change)
        .withColumn("change_pct", F.try_divide(100 * change, F.abs("previous_value")))
    )


def with_moving_statistics(points: DataFrame, window_hours: int = 3) -> DataFrame:
    """Add each series' moving count, mean, minimum and maximum over the trailing ``window_hours``.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. Instead,
    time is split into blocks of the window length and each point is copied into the next block. A
    window then combines two running aggregates: the current block's prefix and the previous one's suffix.
    """
    window_seconds = 3600 * window_hours
    epoch_seconds = F.unix_seconds("event_time")
    block_window = Window.partitionBy(*KPI_SERIES_KEY, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("offset")
    # A copy (is_lent) at the same offset is exactly one window old, so sort it last to exclude it.
    suffix_window = block_window.orderBy(F.desc("offset"), "is_lent")

    def build_partial_aggs(agg_func: Callable[[Column], Column]) -> list[Column]:
        original, copied = (
            F.when(F.col("is_lent") == is_copy, F.col("value"))
            for is_copy in (False, True)
        )
        return [
            agg_func(original).over(prefix_window),
            agg_func(copied).over(suffix_window),
        ]

    (prefix_count, suffix_count), (prefix_sum, suffix_sum) = build_partial_aggs(
        F.count
    ), build_partial_aggs(F.sum)
    n_points = prefix_count + suffix_count
    moving_stats = {
        "n_points": n_points,
        "moving_avg": F.try_divide(
            prefix_sum + F.coalesce(suffix_sum, F.lit(0.0)), n_points
        ),
        "moving_min": F.least(*build_partial_aggs(F.min)),
        "moving_max": F.greatest(*build_partial_aggs(F.max)),
    }
    return (
        points.withColumn("is_lent", F.explode(F.lit([False, True])))
        .withColumn(
            "block",
            F.floor(epoch_seconds / window_seconds) + F.col("is_lent").cast("int"),
        )
        .withColumn("offset", F.pmod(epoch_seconds, window_seconds))
        .withColumns(moving_stats)
        .filter("NOT is_lent")
        .select(*points.columns, *moving_stats)
    )


def build_wide_report(points: DataFrame, kpi_ids: Sequence[int]) -> DataFrame:
    """Pivot mean KPI values into ``kpi_<id>`` columns per object and hour, with a point count."""
    means = [
        F.avg(F.when(F.col("kpi_id") == kpi_id, F.col("value"))).alias(f"kpi_{kpi_id}")
        for kpi_id in kpi_ids
    ]
    hourly_groups = with_hour_start(points).groupBy(
        "ne_id", "object_name", "hour_start"
    )
    return hourly_groups.agg(F.count("*").alias("n_points"), *means)


def compute_service_levels(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute the share of points within limits, mean and exact p95 per service, KPI and day.

    The series key of ``points`` must include the ``SERVICE_KEY`` columns.
    """
    keys = (*SERVICE_KEY, "kpi_id", "report_date")
    dated_points = points.withColumn("report_date", F.to_date("event_time"))
    flagged_points = materialize(
        join_limits(dated_points, limits, "left").select(*keys, "value", "breaches")
    )
    daily_stats = flagged_points.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.count_if("breaches").alias("n_breaches"),
        (F.count_if(~F.col("breaches")) / F.count("*")).alias("compliance"),
        F.avg("value").alias("avg_value"),
    )
    return null_safe_join(
        daily_stats,
        compute_exact_percentiles(flagged_points, keys, "value", {"p95_value": 95}),
        keys,
    )


def detect_anomalies(
    points: DataFrame, min_points: int = 24, min_score: float = 20.0
) -> DataFrame:
    """Detect points that deviate strongly from their series' hour-of-day baseline.

    ``baseline`` is the median for that hour across all days, ``spread`` is the series' median
    absolute deviation from its baselines, and ``score`` is the deviation in units of ``spread``.
    Using medians prevents outliers from skewing the statistics used to detect them.
    """
    points_with_hour = points.withColumn("hour", F.hour("event_time"))
    return (
        compute_robust_scores(
            points_with_hour, [*KPI_SERIES_KEY, "hour"], KPI_SERIES_KEY, min_points
        )
        .filter(F.abs("score") > min_score)
        .select(*KPI_SERIES_KEY, "event_time", "value", "baseline", "spread", "score")
    )


def detect_peer_outliers(
    points: DataFrame, min_peers: int = 8, min_score: float = 5.0
) -> DataFrame:
    """Detect objects whose daily mean is an outlier among objects of the same element type.

    This finds consistently underperforming objects, which a comparison with their own history
    would miss. The series key of ``points`` must include ``ne_type_id``.
    """
    peer_keys = ("kpi_id", "ne_type_id", "report_date")
    daily_means = (
        points.withColumn("report_date", F.to_date("event_time"))
        .groupBy(*peer_keys, "ne_id", "object_name")
        .agg(F.avg("value").alias("value"))
    )
    exceeds_rounding_error = F.col("spread") > 1e-9 * F.abs("baseline")
    return (
        compute_robust_scores(daily_means, peer_keys, peer_keys, min_peers)
        .filter(exceeds_rounding_error & (F.abs("score") > min_score))
        .withColumnRenamed("value", "avg_value")
    )


def fit_trends(points: DataFrame, limits: DataFrame, min_points: int = 24) -> DataFrame:
    """Fit a least-squares line to each series and estimate the days until it reaches a limit."""
    epoch_seconds = F.unix_seconds("event_time")
    is_constant = F.min("value") == F.max("value")
    slope_per_second = F.when(is_constant, 0.0).otherwise(
        F.regr_slope("value", epoch_seconds)
    )
    trends = points.groupBy(*KPI_SERIES_KEY).agg(
        F.count("*").alias("n_points"),
        (slope_per_second * _DAY_SECONDS).alias("slope_per_day"),
        (
            F.avg("value")
            + slope_per_second * (F.max(epoch_seconds) - F.avg(epoch_seconds))
        ).alias("fitted_last"),
    )
    slope = F.col("slope_per_day")
    target_limit = F.when(slope > 0, F.col("upper_limit")).when(
        slope < 0, F.col("lower_limit")
    )
    days_to_limit = F.try_divide(target_limit - F.col("fitted_last"), slope)
    return (
        trends.filter(F.col("n_points") >= min_points)
        .join(filter_finite_limits(limits), "kpi_id", "left")
        .select(
            *trends.columns,
            F.when(days_to_limit <= 0, 0.0)
            .otherwise(days_to_limit)
            .alias("days_to_limit"),
        )
    )
