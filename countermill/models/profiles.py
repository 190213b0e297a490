"""Cluster objects by their normalized daily traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions.times import filter_valid_event_time
from countermill.schemas import SESSION_ATTEMPTS_COUNTER_ID
from countermill.storage import materialize

_PROFILE_KEYS = ("ne_id", "object_name")
_HOURS = range(24)


def build_daily_profiles(
    readings: DataFrame, counter_id: int = SESSION_ATTEMPTS_COUNTER_ID
) -> DataFrame:
    """Return each object's ``peak_hour`` and ``profile``, its hourly means normalized to sum to 1.

    Objects need a value in every hour of the day, and a positive total.
    """
    traffic = filter_valid_event_time(
        readings.filter(F.col("counter_id") == counter_id)
    )
    means_sql = ", ".join(
        f"avg(IF(hour = {hour}, counter_value, NULL))" for hour in _HOURS
    )
    return (
        traffic.withColumn("hour", F.hour("event_time"))
        .groupBy(*_PROFILE_KEYS)
        .agg(F.expr(f"array({means_sql})").alias("means"))
        .withColumn("total", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x))
        .filter(F.col("total") > 0)
        .select(
            *_PROFILE_KEYS,
            (F.array_position("means", F.array_max("means")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("means", lambda mean: mean / F.col("total")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Assign each profile a k-means cluster and its squared ``distance`` to the centroid.

    K-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is used.
    """
    profiles = materialize(profiles)
    features = profiles.withColumn("features", array_to_vector("profile"))
    # Spark's k-means fails unless there are at least two distinct points.
    if not profiles.agg(F.min("profile") != F.max("profile")).first()[0]:
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        models = [
            KMeans(k=n_clusters, seed=seed, predictionCol="cluster_no").fit(features)
            for seed in range(n_init)
        ]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )

    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    centroids = clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        *_PROFILE_KEYS, "peak_hour", "cluster_no", distance.alias("distance")
    )
