"""Reports that join the feeds to the inventory and its uplink hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions.times import filter_valid_event_time, with_hour_start
from countermill.operators.chains import resolve_hierarchy
from countermill.operators.points import join_limits
from countermill.schemas import DOWNLINK_KILOBYTES_COUNTER_ID
from countermill.storage import materialize


def get_reporting_status(
    readings: DataFrame, inventory: DataFrame, silent_hours: int = 2
) -> DataFrame:
    """Classify each element as ``unlisted``, ``never`` (no readings), ``silent`` or ``active``.

    Inactivity is measured relative to the latest event time in the whole feed.
    """
    activity = materialize(
        filter_valid_event_time(readings)
        .groupBy("ne_id")
        .agg(F.max("event_time").alias("last_seen"), F.count("*").alias("n_readings"))
    )
    max_event_seconds = activity.agg(F.unix_seconds(F.max("last_seen"))).first()[0]
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("last_seen"), "never")
        .when(
            F.lit(max_event_seconds) - F.unix_seconds("last_seen")
            > 3600 * silent_hours,
            "silent",
        )
        .otherwise("active")
    )
    return (
        activity.filter(F.isnotnull("ne_id"))
        .join(inventory.select("ne_id", F.lit(True).alias("listed")), "ne_id", "full")
        .select("ne_id", status.alias("status"), "last_seen", "n_readings")
        .fillna(0, ["n_readings"])
    )


def compute_dependent_traffic(
    readings: DataFrame,
    inventory: DataFrame,
    volume_counter: int = DOWNLINK_KILOBYTES_COUNTER_ID,
) -> DataFrame:
    """Compute the count and traffic volume of the elements routed through each inventory element."""
    volumes = (
        readings.filter(F.col("counter_id") == volume_counter)
        .groupBy("ne_id")
        .agg(F.sum("counter_value").alias("own_volume"))
    )
    elements = materialize(
        inventory.select("ne_id", "parent_ne_id")
        .join(volumes, "ne_id", "left")
        .fillna(0)
    )
    weights = {
        "n_dependents": F.lit(1).cast("bigint"),
        "total_volume": F.col("own_volume"),
    }
    totals = resolve_hierarchy(elements.withColumns(weights), totals=list(weights))
    return totals.join(elements, "ne_id").select(
        "ne_id", "n_dependents", "own_volume", "total_volume"
    )


def find_breach_root_causes(
    points: DataFrame, limits: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Trace each element in breach up to the top of its consecutive breaching ancestors, per hour.

    That element is the likely root cause; ``n_affected`` counts the elements sharing it that hour.
    """
    breaches = with_hour_start(join_limits(points, limits).filter("breaches"))
    breaching = (
        breaches.filter(F.isnotnull("ne_id")).select("hour_start", "ne_id").distinct()
    )
    edges = materialize(
        breaching.join(inventory.select("ne_id", "parent_ne_id"), "ne_id", "left")
    )
    hierarchy = resolve_hierarchy(edges, scope=["hour_start"])
    root_keys = ["hour_start", "root_ne_id"]
    affected_counts = hierarchy.groupBy(*root_keys).agg(
        F.count("*").alias("n_affected")
    )
    return hierarchy.join(affected_counts, root_keys).select(
        *hierarchy.columns, "n_affected"
    )
