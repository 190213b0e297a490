"""Forecast each object's traffic for the next day from its daily seasonal pattern."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.times import filter_valid_event_time, with_hour_start
from countermill.schemas import SESSION_ATTEMPTS_COUNTER_ID

# Weight of the most recent day. Weights are integers with a minimum of 1.
_NEWEST_WEIGHT = 1_000_000

# Smoothing weights for the previous, current and next hour.
_SMOOTHING_WEIGHTS = {-1: 1.0, 0: 4.0, 1: 1.0}


def forecast_hourly_means(
    readings: DataFrame,
    start: datetime,
    counter_id: int = SESSION_ATTEMPTS_COUNTER_ID,
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast a counter's hourly mean for the 24 hours from ``start``, a UTC hour boundary.

    The seasonal pattern is a weighted median per hour of day, which is robust to outages and
    spikes, smoothed over adjacent hours. It uses all history before ``start``, with weights that
    halve every ``half_life_days``. For evaluation, rows include the ``actual`` mean, where known,
    and a seasonal naive ``baseline``: the latest mean at that hour of day. Objects need at least
    24 hours of history and a positive mean.
    """
    keys = ("ne_id", "object_name")
    traffic = readings.filter(
        (F.col("counter_id") == counter_id) & F.isnotnull("counter_value")
    )
    hourly_means = (
        with_hour_start(filter_valid_event_time(traffic))
        .filter(F.col("hour_start") < F.lit(start + timedelta(hours=24)))
        .groupBy(*keys, "hour_start")
        .agg(F.avg("counter_value").alias("actual"))
    )

    is_historical = F.col("hour_start") < F.lit(start)
    historical_value = F.when(is_historical, F.col("actual"))
    age_days = F.timestamp_diff("HOUR", F.col("hour_start"), F.lit(start)) / 24
    weight = F.greatest(
        F.floor(_NEWEST_WEIGHT * F.pow(0.5, age_days / half_life_days)), F.lit(1)
    )
    hour_of_day_stats = hourly_means.groupBy(
        *keys, F.hour("hour_start").alias("hour")
    ).agg(
        F.percentile(historical_value, [0.4, 0.6], weight).alias("middle"),
        F.max_by(historical_value, F.when(is_historical, F.col("hour_start"))).alias(
            "last"
        ),
        F.max(F.when(~is_historical, F.col("actual"))).alias("actual"),
        F.count(historical_value).alias("n_hours"),
        F.sum(historical_value).alias("total"),
    )
    summary = F.struct("actual", "last", F.expr("(middle[0] + middle[1]) / 2 AS usual"))
    object_patterns = hour_of_day_stats.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", summary))).alias("pattern"),
        F.sum("n_hours").alias("n_hours"),
        F.try_divide(F.sum("total"), F.sum("n_hours")).alias("mean"),
    )

    forecast_hours = F.lit([start + timedelta(hours=offset) for offset in range(24)])
    return (
        object_patterns.filter((F.col("n_hours") >= 24) & (F.col("mean") > 0))
        .withColumn("hour_start", F.explode(forecast_hours))
        .select(
            *keys,
            "hour_start",
            _seasonal_value_at(0)["actual"].alias("actual"),
            F.coalesce(_seasonal_value_at(0)["last"], "mean").alias("baseline"),
            F.greatest(
                F.coalesce(_smooth_seasonal_pattern(), "mean"), F.lit(0.0)
            ).alias("forecast"),
        )
    )


def _seasonal_value_at(offset: int) -> Column:
    return F.col("pattern")[F.pmod(F.hour("hour_start") + offset, 24)]


def _smooth_seasonal_pattern() -> Column:
    """Return the weighted mean of the current and adjacent hours, skipping any without history."""
    levels_and_weights = [
        (_seasonal_value_at(offset)["usual"], weight)
        for offset, weight in _SMOOTHING_WEIGHTS.items()
    ]
    return F.try_divide(
        sum(
            F.coalesce(level * weight, F.lit(0.0))
            for level, weight in levels_and_weights
        ),
        sum(
            F.when(level.isNotNull(), weight).otherwise(0.0)
            for level, weight in levels_and_weights
        ),
    )
