"""Counter and KPI rollups by time period and network level.

Rolled-up KPIs are always recomputed from the aggregated counters. Averaging finer-grained KPIs
would give low-traffic and high-traffic groups the same weight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions.formulas import (
    Formula,
    FormulaInput,
    get_counter_ids,
    get_formula_inputs,
)
from countermill.functions.times import filter_valid_event_time, with_hour_start
from countermill.operators import counters
from countermill.operators.kpis import (
    evaluate,
    compute_period_kpis,
    compute_kpis_from_statistics,
)
from countermill.schemas import (
    ELEMENT_KEY,
    NETWORK_KEY,
    OBJECT_COUNTER_KEY,
    SESSION_ATTEMPTS_COUNTER_ID,
)
from countermill.sinks.batch import Batch
from countermill.sinks.table import Table
from countermill.storage import materialize

NETWORK_LEVELS = {
    "network": (),
    "core": ("core_id",),
    "vendor": ("core_id", "vendor_id"),
    "type": NETWORK_KEY,
    "region": ("region_id",),
}


def store_counter_rollups(readings: DataFrame, table_name: str) -> Table:
    """Write hourly and daily statistics per object and counter, partitioned by ``grain`` and date.

    The readings must cover full days, because existing rollups for those days are overwritten.
    Readings are aggregated only once: daily rollups are merged from the stored hourly rollups.
    """
    period_date = F.to_date("period_start").alias("period_date")
    hourly_stats = (
        filter_valid_event_time(readings)
        .groupBy(
            F.date_trunc("hour", "event_time").alias("period_start"),
            *OBJECT_COUNTER_KEY,
        )
        .agg(*counters.statistics_aggs())
        .select(F.lit("hour").alias("grain"), "*", period_date)
    )
    table = Table.create(
        readings.sparkSession, table_name, hourly_stats.schema, ["grain", "period_date"]
    )
    dates = materialize(
        filter_valid_event_time(readings)
        .select(F.to_date("event_time").alias("period_date"))
        .distinct()
    )
    hourly_batch = Batch("rollup")
    table.replace(hourly_stats, hourly_batch, dates.withColumn("grain", F.lit("hour")))

    daily_stats = (
        table.written_by(hourly_batch)
        .groupBy("period_date", *OBJECT_COUNTER_KEY)
        .agg(*counters.merge_statistics_aggs())
        .withColumns(
            {"grain": F.lit("day"), "period_start": F.to_timestamp("period_date")}
        )
    )
    table.replace(daily_stats, Batch("rollup"), dates.withColumn("grain", F.lit("day")))
    return table


def compute_daily_element_kpis(
    readings: DataFrame, formulas: Sequence[Formula]
) -> DataFrame:
    """Evaluate each per-window formula by element and day, across all of the element's objects."""
    dated_readings = filter_valid_event_time(readings).withColumn(
        "report_date", F.to_date("event_time")
    )
    return compute_period_kpis(dated_readings, formulas, ["report_date", *ELEMENT_KEY])


def compute_network_kpis(
    readings: DataFrame, formulas: Sequence[Formula], inventory: DataFrame
) -> DataFrame:
    """Evaluate each per-window formula by hour at every ``level`` in ``NETWORK_LEVELS``.

    Readings are pre-aggregated by element so that busy elements do not skew the inventory join.
    Only the finest-grained aggregates are then exploded to the five levels.
    """
    dimensions = (*NETWORK_KEY, "region_id")
    masked_readings = counters.mask_unused_counters(
        with_hour_start(filter_valid_event_time(readings)), get_counter_ids(formulas)
    )
    base_stats = (
        masked_readings.groupBy("hour_start", *ELEMENT_KEY, "counter_id")
        .agg(*counters.statistics_aggs())
        # Network-wide sums of cumulative counters can overflow a 64-bit integer.
        .withColumn(
            "sum_counter_value", F.col("sum_counter_value").cast("decimal(38, 0)")
        )
        .join(inventory.select("ne_id", "region_id"), "ne_id", "left")
        .groupBy("hour_start", *dimensions, "counter_id")
        .agg(*counters.merge_statistics_aggs())
    )
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            *(
                (F.col(d) if d in keys else F.lit(None).cast("int")).alias(d)
                for d in dimensions
            ),
        )
        for level, keys in NETWORK_LEVELS.items()
    ]
    keys = ("level", *dimensions, "hour_start")
    level_stats = (
        base_stats.withColumn("place", F.explode(F.array(*grouping_sets)))
        .drop(*dimensions)
        .select("place.*", "*")
        .groupBy(*keys, "counter_id")
        .agg(*counters.merge_statistics_aggs())
    )
    return compute_kpis_from_statistics(level_stats, formulas, keys)


def compute_busy_hour_kpis(
    readings: DataFrame,
    formulas: Sequence[Formula],
    traffic_counter: int = SESSION_ATTEMPTS_COUNTER_ID,
) -> DataFrame:
    """Evaluate each per-window formula for the peak ``traffic`` hour of each element and day.

    Ties are broken by the earliest hour.
    """
    traffic_input = FormulaInput(traffic_counter, "sum")
    inputs = get_formula_inputs(formulas)
    hourly_inputs = counters.build_period_inputs(
        with_hour_start(filter_valid_event_time(readings)),
        sorted({traffic_input, *inputs}),
        ["ne_id", "hour_start"],
    )
    hour_start = F.col("hour_start").alias("busy_hour_start")
    hour_struct = F.struct(
        hour_start, "traffic", *(formula_input.column for formula_input in inputs)
    )
    busy_hours = (
        hourly_inputs.withColumn("traffic", F.col(traffic_input.column))
        .filter(F.isnotnull("traffic"))
        .groupBy("ne_id", F.to_date("hour_start").alias("report_date"))
        .agg(
            F.max_by(hour_struct, F.struct("traffic", -F.hour("hour_start"))).alias(
                "hour"
            )
        )
    )
    return evaluate(busy_hours.select("ne_id", "report_date", "hour.*"), formulas)
