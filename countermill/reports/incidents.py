"""Merge alarms that overlap in time on the same or on directly connected elements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countermill.operators.components import connected_components
from countermill.operators.sequences import with_running_total
from countermill.storage import ScratchSpace, materialize

_MAX_TIME_MICROS = 2**63 - 1
_DAY_MICROS = 86_400 * 1_000_000


def group_alarms_into_incidents(alarms: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per connected component of overlapping alarms, with a summary of its impact.

    To avoid a pairwise join, each element's alarms are first merged into disjoint intervals. Each
    interval is then linked only to the overlapping intervals of its parent element.
    """
    with ScratchSpace() as scratch:
        elements = inventory.select("ne_id", "parent_ne_id", "customer_id")
        intervals = _merge_alarm_intervals(alarms).withColumn(
            "node", F.struct("ne_id", "spell_no")
        )
        intervals = scratch.store(intervals.join(elements, "ne_id", "left"))
        components = connected_components(_link_parent_intervals(intervals), scratch)
        members = intervals.join(components, "node", "left")
        incidents = members.groupBy(
            F.coalesce("component", "node").alias("incident")
        ).agg(
            F.timestamp_micros(F.min("opened")).alias("opened_at"),
            F.min(F.struct("opened", "ne_id"))["ne_id"].alias("first_ne_id"),
            F.timestamp_micros(
                F.nullif(F.max("closed"), F.lit(_MAX_TIME_MICROS))
            ).alias("closed_at"),
            F.sum("n_alarms").alias("n_alarms"),
            F.count_distinct("ne_id").alias("n_elements"),
            F.count_distinct("customer_id").alias("n_customers"),
            _collect_kpi_ids(),
        )
        return materialize(incidents.drop("incident"))


def _collect_kpi_ids() -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set("kpi_ids")))).alias(
        "kpi_ids"
    )


def _merge_alarm_intervals(alarms: DataFrame) -> DataFrame:
    """Merge each element's alarms into disjoint intervals in epoch microseconds, numbered from 1."""
    # Pre-aggregate so the window gets one row per element and start time, regardless of object count.
    alarm_starts = (
        alarms.filter(F.isnotnull("ne_id"))
        .groupBy("ne_id", F.unix_micros("started_at").alias("opened"))
        .agg(
            F.max(
                F.coalesce(F.unix_micros("cleared_at"), F.lit(_MAX_TIME_MICROS))
            ).alias("closed"),
            F.count("*").alias("n_alarms"),
            F.collect_set("kpi_id").alias("kpi_ids"),
        )
    )
    element_window = Window.partitionBy("ne_id").orderBy("opened")
    previous_max_end = F.max("closed").over(
        element_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        alarm_starts.withColumn(
            "is_first", F.coalesce(previous_max_end <= F.col("opened"), F.lit(True))
        )
        .withColumn("spell_no", F.count_if("is_first").over(element_window))
        .groupBy("ne_id", "spell_no")
        .agg(
            F.min("opened").alias("opened"),
            F.max("closed").alias("closed"),
            F.sum("n_alarms").alias("n_alarms"),
            _collect_kpi_ids(),
        )
    )


def _link_parent_intervals(intervals: DataFrame) -> DataFrame:
    """Link each interval to the overlapping intervals of its parent element using a sweep line.

    The parent's interval numbers are derived from the count of parent endpoints before each child
    endpoint. Intervals are half-open, so on ties a child's end sorts first and a child's start last.
    """
    endpoints = intervals.selectExpr(
        "node",
        """stack(4,
            parent_ne_id, closed, 0,
            ne_id, opened, 1,
            ne_id, closed, 1,
            parent_ne_id, opened, 2
        ) AS (element, time, turn)""",
    ).filter(F.isnotnull("element"))
    day = F.expr(f"time DIV {_DAY_MICROS}")
    is_parent_endpoint = F.expr("int(turn = 1)")
    return (
        with_running_total(
            endpoints, ["element"], ["time", "turn"], day, is_parent_endpoint, "n_edges"
        )
        .filter("turn != 1")
        .groupBy("node", "element")
        .agg(
            F.expr("min(n_edges) DIV 2 + 1 AS first"),
            F.expr("(max(n_edges) + 1) DIV 2 AS last"),
        )
        .filter("first <= last")
        .withColumn("spell_no", F.explode(F.sequence("first", "last")))
        .selectExpr("node", "struct(element AS ne_id, spell_no)")
    )
