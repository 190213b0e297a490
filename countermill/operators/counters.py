"""Aggregate counter readings into the values and statistics used as formula inputs.

Readings are always aggregated per counter before being collected into one row per group. Map-side
partial aggregation keeps a hot object's readings from skewing a single task, and each group's row
holds only the requested counters.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.formulas import FormulaInput
from countermill.functions.times import nullify_empty_date
from countermill.operators.keyed import aggregate_by, max_by_key
from countermill.schemas import OBJECT_MINUTE_KEY, STATISTICS

# Deduplication order: the last reading in this order is kept for each counter and minute.
READING_ORDER = ("ne_datetime", "measurement_id", "counter_value")

MAX_PIVOTED_INPUTS = 100
_TASKS_PER_SHARE = 16


def select_minute_columns(readings: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the columns required for per-minute KPIs."""
    return nullify_empty_date(readings).select(
        *OBJECT_MINUTE_KEY, "counter_id", *READING_ORDER, *extra_cols
    )


def drop_null_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null counter ID or value."""
    return readings.filter(F.isnotnull("counter_id") & F.isnotnull("counter_value"))


def mask_unused_counters(
    readings: DataFrame, counter_ids: Collection[int]
) -> DataFrame:
    """Set ``counter_id`` to null for counters not in ``counter_ids``.

    Their rows are not filtered out, because a group must produce KPI rows even if it reported none
    of the required counters.
    """
    is_required = F.col("counter_id").isin(*counter_ids)
    return readings.withColumn("counter_id", F.when(is_required, F.col("counter_id")))


def latest_reading_agg() -> Column:
    """Return an aggregate for the ``READING_ORDER`` columns of the latest non-null reading."""
    return F.max(_reading_sort_key())


def _reading_sort_key() -> Column:
    return F.when(F.isnotnull("counter_value"), F.struct(*READING_ORDER))


def latest_values(
    readings: DataFrame,
    keys: Sequence[str] = OBJECT_MINUTE_KEY,
    side_by_side: bool = False,
) -> DataFrame:
    """Return the latest non-null reading per group and counter.

    ``side_by_side`` co-locates each group's counters, so stored rows compress much better. To avoid
    skew, the rows are then pre-aggregated with a salted key, as in ``condense_minutes``.
    """
    if side_by_side:
        latest = readings.withColumns(_places(keys)).withColumn(
            "latest", _reading_sort_key()
        )
        for partition_cols in (["minute_hash", "share"], ["minute_hash"]):
            by_counter = latest.repartition(*partition_cols).groupBy(
                *partition_cols, "counter_id", *keys
            )
            latest = by_counter.agg(F.max("latest").alias("latest"))
    else:
        latest = aggregate_by(
            readings, [*keys, "counter_id"], latest_reading_agg().alias("latest")
        )
    return latest.select(*keys, "counter_id", "latest.*")


def _places(keys: Sequence[str]) -> dict[str, Column]:
    return {
        "minute_hash": F.xxhash64(*keys),
        "share": F.expr(f"spark_partition_id() DIV {_TASKS_PER_SHARE}"),
    }


def condense_minutes(readings: DataFrame, per_arrival: bool = False) -> DataFrame:
    """Pre-aggregate each minute and counter to its latest reading, last arrival and ``n_inputs``.

    A minute's counters are co-located, so they compress well and readers can aggregate them before
    a shuffle. The key is salted per group of input partitions: a hot minute is spread across tasks
    and produces one row per counter and salt value.
    """
    partition_cols = _places(OBJECT_MINUTE_KEY)
    arrival_cols = [F.col("arrived_at").alias("arrival")] if per_arrival else []
    return (
        readings.withColumns(partition_cols)
        .repartition(*partition_cols)
        .groupBy(*partition_cols, "counter_id", *OBJECT_MINUTE_KEY, *arrival_cols)
        .agg(
            latest_reading_agg().alias("latest"),
            F.max("arrived_at").alias("arrived_at"),
            F.count("*").alias("n_inputs"),
        )
        .select(*OBJECT_MINUTE_KEY, "counter_id", "latest.*", "arrived_at", "n_inputs")
    )


def get_latest_by_arrival(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's latest ``arrived_at`` and its value, breaking ties by greatest value."""
    return max_by_key(df, keys, ["arrived_at", value_col])


def statistics_aggs() -> list[Column]:
    """Return aggregates for the count, mean, max, min and sum of non-null counter values."""
    return [
        F.count("counter_value").alias("n_values"),
        F.avg("counter_value").alias("avg_counter_value"),
        F.max("counter_value").cast("bigint").alias("max_counter_value"),
        F.min("counter_value").cast("bigint").alias("min_counter_value"),
        F.sum("counter_value").alias("sum_counter_value"),
    ]


def merge_statistics_aggs() -> list[Column]:
    """Return aggregates that merge ``statistics_aggs`` rows, weighting original values equally."""
    total = F.sum("sum_counter_value")
    return [
        F.sum("n_values").alias("n_values"),
        F.try_divide(total.cast("double"), F.sum("n_values")).alias(
            "avg_counter_value"
        ),
        F.max("max_counter_value").alias("max_counter_value"),
        F.min("min_counter_value").alias("min_counter_value"),
        total.alias("sum_counter_value"),
    ]


def build_counter_maps(
    per_counter: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Collect rows, unique per group and non-null counter ID, into a ``counters`` map per group."""
    entry = F.when(F.isnotnull("counter_id"), F.struct("counter_id", value))
    counter_map = F.map_from_entries(F.collect_list(entry)).alias("counters")
    # A group's few rows are in different partitions, so map-side aggregation would not help.
    return aggregate_by(per_counter.repartition(*keys), keys, counter_map)


def pivot_inputs(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[FormulaInput],
    agg_templates: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per group and one column per input, null where the counter is missing.

    ``agg_templates`` maps each statistic to SQL with an ``{only}`` placeholder for a ``FILTER``
    clause. Using one aggregate per input needs a single shuffle of one row per group. However,
    every aggregate is evaluated for every row, so above ``MAX_PIVOTED_INPUTS`` the rows are first
    aggregated per counter and then collected into a map.
    """
    if 0 < len(inputs) <= MAX_PIVOTED_INPUTS:

        def build_filtered_agg(formula_input: FormulaInput) -> Column:
            filter_clause = f"FILTER (WHERE counter_id = {formula_input.counter_id}L)"
            return F.expr(
                f"{agg_templates[formula_input.statistic].format(only=filter_clause)} AS {formula_input.column}"
            )

        return aggregate_by(df, keys, *map(build_filtered_agg, inputs))

    per_counter = aggregate_by(
        mask_unused_counters(
            df, {formula_input.counter_id for formula_input in inputs}
        ),
        [*keys, "counter_id"],
        *(
            F.expr(sql.format(only="")).alias(name)
            for name, sql in agg_templates.items()
        ),
    )
    lookups = (f"counters[{i.counter_id}L].{i.statistic} AS {i.column}" for i in inputs)
    return build_counter_maps(per_counter, keys, F.struct(*agg_templates)).selectExpr(
        *keys, *lookups
    )


def pivot_latest_readings(
    readings: DataFrame, inputs: Sequence[FormulaInput], keys: Sequence[str]
) -> DataFrame:
    """Return each input's latest reading per group, as defined by ``latest_reading_agg``."""
    with_sort_key = readings.withColumn("reading", _reading_sort_key())
    return pivot_inputs(with_sort_key, keys, inputs, {"last": "max(reading) {only}"})


def build_minute_inputs(
    readings: DataFrame, inputs: Sequence[FormulaInput]
) -> DataFrame:
    """Build per-minute formula inputs: each counter's latest value per object and minute."""
    value_exprs = (
        f"{formula_input.column}.counter_value AS {formula_input.column}"
        for formula_input in inputs
    )
    pivoted = pivot_latest_readings(
        select_minute_columns(readings), inputs, OBJECT_MINUTE_KEY
    )
    return pivoted.selectExpr(*OBJECT_MINUTE_KEY, *value_exprs)


def build_period_inputs(
    readings: DataFrame, inputs: Sequence[FormulaInput], keys: Sequence[str]
) -> DataFrame:
    """Build per-window formula inputs: statistics over all readings in each group."""
    agg_templates = {
        name: f"{name}(counter_value) {{only}}" for name in (*STATISTICS, "count")
    }
    return pivot_inputs(readings, keys, inputs, agg_templates)


def build_inputs_from_statistics(
    stats: DataFrame, inputs: Sequence[FormulaInput], keys: Sequence[str]
) -> DataFrame:
    """Like ``build_period_inputs``, from ``statistics_aggs`` rows unique per group and counter."""
    agg_templates = {name: f"max({name}_counter_value) {{only}}" for name in STATISTICS}
    return pivot_inputs(stats, keys, inputs, agg_templates)
