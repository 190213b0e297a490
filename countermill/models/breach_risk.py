"""Predict the probability that a KPI series breaches its limits in the next hour."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.times import with_hour_start
from countermill.operators.points import join_limits
from countermill.schemas import KPI_SERIES_KEY
from countermill.storage import materialize

# Feature lags, in hours before the target hour.
_RECENT_LAG_HOURS = (2, 3, 4)
_PREVIOUS_DAY_LAG_HOURS = (23, 24, 25)


def build_breach_features(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Build one labelled sample per hour for each series that has a limit.

    Both the target hour and the previous hour must have points. ``breached`` is the label.
    ``features`` use only earlier points: the previous hour's values relative to the limits, and
    breach rates for the hours before it and for the same time on the previous day. Lags are built
    by exploding each hour into the few target hours that use it, which avoids sorting each series.
    """
    with_excess = with_hour_start(join_limits(points, limits)).withColumn(
        "excess", _normalized_limit_excess()
    )
    hourly_stats = with_excess.groupBy(*KPI_SERIES_KEY, "hour_start").agg(
        F.avg(F.col("breaches").cast("double")).alias("share"),
        F.max_by(F.col("breaches").cast("double"), "event_time").alias(
            "ended_in_breach"
        ),
        F.max_by("excess", "event_time").alias("last_excess"),
        F.avg("excess").alias("mean_excess"),
        F.log(F.count("*")).alias("log_points"),
    )

    def avg_over_lags(name: str, *lags: int) -> Column:
        return F.avg(F.when(F.col("age").isin(*lags), F.col(name)))

    last_hour_cols = (
        "share",
        "ended_in_breach",
        "last_excess",
        "mean_excess",
        "log_points",
    )
    features = [
        *(avg_over_lags(name, 1) for name in last_hour_cols),
        *(
            F.coalesce(avg_over_lags("share", *lags), F.lit(0.0))
            for lags in (_RECENT_LAG_HOURS, _PREVIOUS_DAY_LAG_HOURS)
        ),
        F.coalesce(
            avg_over_lags("mean_excess", *_PREVIOUS_DAY_LAG_HOURS),
            avg_over_lags("mean_excess", 1),
        ),
    ]
    # Repartition by series before the explode, while each series has only one row per hour.
    return (
        hourly_stats.repartition(*KPI_SERIES_KEY)
        .withColumn(
            "age",
            F.explode(F.lit([0, 1, *_RECENT_LAG_HOURS, *_PREVIOUS_DAY_LAG_HOURS])),
        )
        .withColumn("hour_start", F.timestamp_add("HOUR", "age", "hour_start"))
        .groupBy(*KPI_SERIES_KEY, "hour_start")
        .agg(
            (avg_over_lags("share", 0) > 0).alias("breached"),
            F.array(*features).alias("features"),
            (F.count_if(F.col("age") <= 1) == 2).alias("is_case"),
        )
        .filter("is_case")
        .drop("is_case")
    )


def predict_breaches(samples: DataFrame, start: datetime) -> DataFrame:
    """Fit a logistic regression on the samples before ``start`` and score those from then on."""
    samples = materialize(samples).withColumn("features", array_to_vector("features"))
    is_train = F.col("hour_start") < F.lit(start)
    train_df = samples.filter(is_train).withColumn(
        "label", F.col("breached").cast("double")
    )
    scoring_df = samples.filter(~is_train)

    breach_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < breach_rate < 1:
        estimator = LogisticRegression(
            regParam=1e-4, maxIter=30, tol=1e-4, probabilityCol="odds"
        )
        scoring_df = estimator.fit(train_df).transform(scoring_df)
        probability = vector_to_array("odds")[1]
    else:
        probability = F.lit(breach_rate)
    return scoring_df.select(
        *KPI_SERIES_KEY, "hour_start", "breached", probability.alias("probability")
    )


def _normalized_limit_excess() -> Column:
    """Return a value's unitless excess over its nearest limit, from -1 (well within) to 1."""

    def relative_diff(high: Column, low: Column) -> Column:
        return F.try_divide(high / 2 - low / 2, F.abs(high) / 2 + F.abs(low) / 2)

    value = F.col("value")
    excesses = relative_diff(value, F.col("upper_limit")), relative_diff(
        F.col("lower_limit"), value
    )
    return F.tanh(5 * F.coalesce(F.greatest(*excesses), F.lit(0.0)))
