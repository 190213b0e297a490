"""Evaluate KPI formulas over counters per minute, per window or per arbitrary period."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import array_literal
from countermill.functions.formulas import Formula, get_counter_ids, get_formula_inputs
from countermill.functions.times import derive_minute_keys, filter_valid_event_time
from countermill.operators import counters
from countermill.operators.keyed import max_by_key
from countermill.operators.windows import QUARTER_HOURS, Windowing, with_window
from countermill.schemas import (
    ELEMENT_MINUTE_KEY,
    MESSAGE_ORDER,
    OBJECT_MINUTE_KEY,
    OBJECT_WINDOW_KEY,
    STATISTIC_COLUMNS,
)

LEVEL_KEYS = {"object": OBJECT_MINUTE_KEY, "element": ELEMENT_MINUTE_KEY}
INVENTORY_COLUMNS = ("ne_name", "sub_ne_type", "region_id", "customer_id")


def evaluate(groups: DataFrame, formulas: Sequence[Formula]) -> DataFrame:
    """Return one row per group and formula, with ``kpi_id``, ``kpi_name`` and ``value``.

    ``groups`` must have a column for each formula input. All other columns are passed through.
    """
    return evaluate_with_index(groups, formulas).drop("formula_no")


def evaluate_with_index(groups: DataFrame, formulas: Sequence[Formula]) -> DataFrame:
    """Like ``evaluate``, but also return each formula's list index as ``formula_no``."""
    passthrough_cols, kpi_ids, kpi_names, values = _build_formula_arrays(
        groups, formulas
    )
    return (
        groups.select(*passthrough_cols, values.alias("values"))
        # With an inner explode, Spark would evaluate every formula just to filter out empty arrays.
        .select(
            *passthrough_cols, F.posexplode_outer("values").alias("formula_no", "value")
        )
        .filter(F.isnotnull("formula_no"))
        .select(
            *passthrough_cols,
            "formula_no",
            F.get(kpi_ids, "formula_no").alias("kpi_id"),
            F.get(kpi_names, "formula_no").alias("kpi_name"),
            "value",
        )
    )


def evaluate_as_array(groups: DataFrame, formulas: Sequence[Formula]) -> DataFrame:
    """Like ``evaluate``, but return one row per group with its KPIs in the ``rows`` array."""
    passthrough_cols, *arrays = _build_formula_arrays(groups, formulas)
    aliased = (
        array.alias(name)
        for array, name in zip(arrays, ("kpi_id", "kpi_name", "value"))
    )
    return groups.select(*passthrough_cols, F.arrays_zip(*aliased).alias("rows"))


def _build_formula_arrays(
    groups: DataFrame, formulas: Sequence[Formula]
) -> tuple[list[str], Column, Column, Column]:
    """Return the non-input column names and arrays of the KPI IDs, names and values."""
    input_cols = {inp.column for inp in get_formula_inputs(formulas)}
    return (
        [name for name in groups.columns if name not in input_cols],
        array_literal((formula.kpi_id for formula in formulas), "bigint"),
        array_literal((formula.kpi_name for formula in formulas), "string"),
        F.expr(f"CAST(array({', '.join(f.sql for f in formulas)}) AS ARRAY<DOUBLE>)"),
    )


def aggregate_minute_inputs(
    readings: DataFrame, formulas: Sequence[Formula], level: str = "object"
) -> DataFrame:
    """Return the formula inputs per object and minute, or their sums per element and minute."""
    keys = LEVEL_KEYS[level]
    inputs = get_formula_inputs(formulas)
    object_df = counters.build_minute_inputs(readings, inputs)
    if keys == OBJECT_MINUTE_KEY:
        return object_df
    sums = [F.sum(inp.column).alias(inp.column) for inp in inputs]
    return (
        object_df.groupBy(*keys).agg(*sums)
        if sums
        else object_df.select(*keys).distinct()
    )


def compute_minute_kpis(
    readings: DataFrame,
    formulas: Sequence[Formula],
    level: str = "object",
    inventory: DataFrame | None = None,
    evaluator: Callable[[DataFrame, Sequence[Formula]], DataFrame] = evaluate,
) -> DataFrame:
    """Evaluate the per-minute formulas for each minute at object or element level.

    If ``inventory`` is given, enrich the rows with the element's name, subtype, region and customer.
    """
    groups = aggregate_minute_inputs(readings, formulas, level)
    if inventory is not None:
        groups = groups.join(
            inventory.select("ne_id", *INVENTORY_COLUMNS), "ne_id", "left"
        )
    return evaluator(groups, formulas)


def compute_first_complete_kpis(
    readings: DataFrame, formulas: Sequence[Formula]
) -> DataFrame:
    """Compute each per-minute KPI as of ``complete_at``, when all its counters were first available.

    KPIs with a missing counter, or that reference no counters, produce no row. Each group is
    evaluated once per distinct completion time; usually all of its KPIs share the same one.
    """
    formulas = [formula for formula in formulas if formula.inputs]
    inputs = get_formula_inputs(formulas)
    input_df = counters.drop_null_readings(readings).filter(
        F.col("counter_id").isin(*get_counter_ids(formulas))
    )
    input_df = counters.select_minute_columns(input_df, "arrived_at").filter(
        F.isnotnull("arrived_at")
    )
    arrivals = counters.pivot_latest_readings(
        input_df, inputs, [*OBJECT_MINUTE_KEY, "arrived_at"]
    )

    completion_times = F.expr(
        f"array({', '.join(map(_completion_time_sql, formulas))})"
    ).cast("array<timestamp>")
    partition_keys = ("minute_hash", *OBJECT_MINUTE_KEY)
    first_arrivals = {
        f"first_{inp.column}": F.expr(
            f"min(IF({inp.column} IS NULL, NULL, arrived_at))"
            f" OVER (PARTITION BY {', '.join(partition_keys)})"
        )
        for inp in inputs
    }
    # The window and the following groupBy share a single shuffle of one row per minute and arrival.
    as_of_df = (
        arrivals.withColumn("minute_hash", F.xxhash64(*OBJECT_MINUTE_KEY))
        .withColumns(first_arrivals)
        .withColumn("times", completion_times)
        .withColumn("complete_at", F.explode(F.array_distinct("times")))
        .filter("arrived_at <= complete_at")
    )
    latest_values = (
        F.max(inp.column)["counter_value"].alias(inp.column) for inp in inputs
    )
    times_agg = F.first("times").alias("times")
    groups = (
        as_of_df.groupBy(*partition_keys, "complete_at")
        .agg(times_agg, *latest_values)
        .drop("minute_hash")
    )
    return (
        evaluate_with_index(groups, formulas)
        .filter(F.get("times", "formula_no") == F.col("complete_at"))
        .drop("times", "formula_no")
    )


def _completion_time_sql(formula: Formula) -> str:
    """Build SQL for the latest first-arrival time of the formula's counters, null if any is missing."""
    first_arrival_cols = [f"first_{inp.column}" for inp in sorted(formula.inputs)]
    all_arrived = " AND ".join(f"{name} IS NOT NULL" for name in first_arrival_cols)
    return f"IF({all_arrived}, greatest(NULL, {', '.join(first_arrival_cols)}), NULL)"


def compute_period_kpis(
    readings: DataFrame, formulas: Sequence[Formula], keys: Sequence[str]
) -> DataFrame:
    """Evaluate the per-window formulas over the readings grouped by ``keys``."""
    return evaluate(
        counters.build_period_inputs(readings, get_formula_inputs(formulas), keys),
        formulas,
    )


def compute_window_kpis(
    readings: DataFrame,
    formulas: Sequence[Formula],
    windowing: Windowing = QUARTER_HOURS,
) -> DataFrame:
    """Evaluate the per-window formulas for each object and window."""
    return compute_period_kpis(
        with_window(filter_valid_event_time(readings), windowing),
        formulas,
        OBJECT_WINDOW_KEY,
    )


def compute_kpis_from_statistics(
    statistics: DataFrame,
    formulas: Sequence[Formula],
    keys: Sequence[str] = OBJECT_WINDOW_KEY,
) -> DataFrame:
    """Evaluate the per-window formulas from statistics that are unique per group and counter."""
    return evaluate(
        counters.build_inputs_from_statistics(
            statistics, get_formula_inputs(formulas), keys
        ),
        formulas,
    )


def message_versions(messages: DataFrame) -> DataFrame:
    """Select the decoded message columns used by window KPIs, keyed by window start minute."""
    return messages.withColumns(derive_minute_keys(F.col("window_start"))).select(
        *OBJECT_MINUTE_KEY, "counter_id", *MESSAGE_ORDER, *STATISTIC_COLUMNS
    )


def compute_kpis_from_messages(
    versions: DataFrame, formulas: Sequence[Formula]
) -> DataFrame:
    """Compute an array of KPIs per window from each counter's latest ``message_versions`` row."""
    order_cols = (*MESSAGE_ORDER, *STATISTIC_COLUMNS)
    masked_df = counters.mask_unused_counters(versions, get_counter_ids(formulas))
    latest_df = max_by_key(masked_df, [*OBJECT_MINUTE_KEY, "counter_id"], order_cols)
    inputs = counters.build_inputs_from_statistics(
        latest_df, get_formula_inputs(formulas), OBJECT_MINUTE_KEY
    )
    return evaluate_as_array(inputs, formulas)
