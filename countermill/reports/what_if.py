"""What-if analysis of KPIs: editing formulas, changing the lateness limit, excluding an element."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countermill.functions.formulas import Formula, FormulaInput, get_formula_inputs
from countermill.functions.times import (
    timestamp_from_minute_keys,
    filter_valid_event_time,
)
from countermill.operators.counters import build_period_inputs
from countermill.operators.formula_history import get_effective_periods, is_in_period
from countermill.operators.keyed import null_safe_join
from countermill.operators.kpis import (
    evaluate,
    aggregate_minute_inputs,
    compute_period_kpis,
)
from countermill.operators.windows import (
    QUARTER_HOURS,
    Windowing,
    mark_late,
    with_window,
)
from countermill.schemas import OBJECT_WINDOW_KEY
from countermill.sources.sheets import Edit
from countermill.storage import materialize

_COMPARISONS_TYPE = """array<struct<
    edit_id: bigint, kpi_id: bigint, effect: string, in_force: boolean, old: double, new: double
>>"""


def compute_edit_impact(
    readings: DataFrame, formulas: Sequence[Formula], edits: Sequence[Edit]
) -> DataFrame:
    """Dry-run formula edits and report their impact on the sheet's KPIs per edit and day.

    ``effect`` is ``added``, ``changed`` or ``retired``. ``n_minutes`` counts the object-minutes in
    the edit's effective period, and ``n_different`` counts those whose KPI value would change.
    """
    formulas_by_id = {formula.kpi_id: formula for formula in formulas}
    compared_formulas, comparisons = [], []
    for edit, valid_to in get_effective_periods(edits):
        old, new = formulas_by_id.get(edit.kpi_id), edit.formula
        if old is None and new is None:
            continue
        effect = "added" if old is None else "retired" if new is None else "changed"
        labels = (F.lit(label) for label in (edit.edit_id, edit.kpi_id, effect))
        is_effective = is_in_period(
            F.col("time"), F.lit(edit.valid_from), F.lit(valid_to)
        )
        comparisons.append(
            F.struct(
                *labels, is_effective, _formula_to_column(old), _formula_to_column(new)
            )
        )
        compared_formulas += [formula for formula in (old, new) if formula is not None]

    return (
        aggregate_minute_inputs(readings, compared_formulas)
        .withColumn("time", timestamp_from_minute_keys())
        .select(
            "ne_date", F.inline_outer(F.array(*comparisons).cast(_COMPARISONS_TYPE))
        )
        .filter("in_force")
        .groupBy("edit_id", "kpi_id", "effect", "ne_date")
        .agg(
            F.count("*").alias("n_minutes"),
            F.count_if(~F.equal_null("old", "new")).alias("n_different"),
            F.avg("old").alias("avg_old_value"),
            F.avg("new").alias("avg_new_value"),
            F.max(F.abs(F.col("new") - F.col("old"))).alias("max_change"),
        )
    )


def _formula_to_column(formula: Formula | None) -> Column:
    return F.expr(f"CAST({'NULL' if formula is None else formula.sql} AS DOUBLE)")


def compute_lateness_tradeoff(
    readings: DataFrame,
    limits_minutes: Sequence[int] = (0, 5, 15, 30, 60, 240, 1440),
    run_minutes: int = 5,
    windowing: Windowing = QUARTER_HOURS,
) -> DataFrame:
    """Count the readings a windowed job would drop, per vendor and candidate lateness limit.

    Assumes the job runs every ``run_minutes``. All limits are evaluated in one scan of the readings.
    """
    run_no = F.floor(F.unix_seconds("arrived_at") / (60 * run_minutes)).alias("run_no")
    window_stats = materialize(
        with_window(filter_valid_event_time(readings), windowing)
        .groupBy("vendor_id", run_no, "window_end")
        .agg(F.count("*").alias("n_readings"), F.max("event_time").alias("newest"))
    )
    # An unpartitioned window is safe here because its input has only one row per run.
    previous_runs = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)
    runs = window_stats.groupBy("run_no").agg(
        F.max(F.max("newest")).over(previous_runs).alias("newest_before")
    )

    lateness_seconds = F.unix_seconds("newest_before") - F.unix_seconds("window_end")
    is_late = lateness_seconds >= 60 * F.col("limit_minutes")
    return (
        window_stats.join(runs, "run_no")
        .withColumn("limit_minutes", F.explode(F.lit(list(limits_minutes))))
        .groupBy("vendor_id", "limit_minutes")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum(F.when(is_late, F.col("n_readings")).otherwise(0)).alias("n_late"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_readings"))
    )


def compute_lateness_errors(
    readings: DataFrame,
    formulas: Sequence[Formula],
    windowing: Windowing = QUARTER_HOURS,
) -> DataFrame:
    """Measure the error per KPI and day caused by dropping late readings from daily deliveries.

    Only object windows that lost a reading are evaluated (``n_windows``). Of these, ``n_missing``
    have no KPI at all and ``n_wrong`` differ from the value computed from all readings.
    """
    flagged_readings = with_window(mark_late(readings, windowing), windowing)
    affected_windows = materialize(
        flagged_readings.filter("is_late").select(*OBJECT_WINDOW_KEY).distinct()
    )
    scenarios = F.when(F.col("is_late"), F.lit([True])).otherwise(F.lit([True, False]))
    scenario_readings = null_safe_join(
        flagged_readings, affected_windows, OBJECT_WINDOW_KEY, "left_semi"
    ).withColumn("is_whole", F.explode(scenarios))
    comparisons = (
        compute_period_kpis(
            scenario_readings, formulas, [*OBJECT_WINDOW_KEY, "is_whole"]
        )
        .groupBy(*OBJECT_WINDOW_KEY, "kpi_id")
        .agg(
            F.max_by("value", "is_whole").alias("whole"),
            F.min_by("value", "is_whole").alias("published"),
            F.min("is_whole").alias("is_missing"),
        )
    )
    return comparisons.groupBy(
        "kpi_id", F.to_date("window_start").alias("report_date")
    ).agg(
        F.count("*").alias("n_windows"),
        F.count_if("is_missing").alias("n_missing"),
        F.count_if(~F.equal_null("whole", "published")).alias("n_wrong"),
        F.max(F.abs(F.col("whole") - F.col("published"))).alias("max_error"),
    )


def rank_top_contributors(
    readings: DataFrame, formulas: Sequence[Formula], top_n: int = 10
) -> DataFrame:
    """Rank the elements with the largest impact on the network-wide value, per day and KPI.

    An element's ``effect`` is the network value minus the leave-one-out value, so a poor ratio is
    weighted by its traffic. To scan the readings only once, leave-one-out sums and counts are
    derived by subtraction, and a min or max falls back to the runner-up value.
    """
    inputs = get_formula_inputs(formulas)
    partials = sorted(
        {
            part
            for formula_input in inputs
            for part in _get_partial_aggregates(formula_input)
        }
    )
    dated_readings = filter_valid_event_time(readings).withColumn(
        "report_date", F.to_date("event_time")
    )
    element_stats = materialize(
        build_period_inputs(dated_readings, partials, ["report_date", "ne_id"])
    )
    network_stats = materialize(_aggregate_network_partials(element_stats, partials))

    def evaluate_partials(
        df: DataFrame, partial_sql: Callable[[FormulaInput], str], *keys: str
    ) -> DataFrame:
        def build_input_sql(formula_input: FormulaInput) -> str:
            operands = [
                f"double({partial_sql(part)})"
                for part in _get_partial_aggregates(formula_input)
            ]
            return (
                f"try_divide({', '.join(operands)})"
                if formula_input.statistic == "avg"
                else operands[0]
            )

        columns = (
            f"{build_input_sql(formula_input)} AS {formula_input.column}"
            for formula_input in inputs
        )
        return evaluate(df.selectExpr(*keys, *columns), formulas)

    network_values = evaluate_partials(
        network_stats, lambda part: f"all_{part.column}", "report_date"
    ).selectExpr("report_date", "kpi_id", "value AS network_value")
    # Both broadcasts are small: one row per day, or per day and formula.
    joined_stats = element_stats.join(F.broadcast(network_stats), "report_date")
    rank_window = Window.partitionBy("report_date", "kpi_id").orderBy(
        F.abs("effect").desc(), F.asc_nulls_last("ne_id")
    )
    # Spark applies the top-N limit within each task before shuffling for the ranking window.
    return (
        evaluate_partials(joined_stats, _leave_one_out_sql, "report_date", "ne_id")
        .join(F.broadcast(network_values), ["report_date", "kpi_id"])
        .withColumn("effect", F.col("network_value") - F.col("value"))
        .filter(F.col("effect") != 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "report_date",
            "kpi_id",
            "kpi_name",
            "place",
            "ne_id",
            "network_value",
            "effect",
        )
    )


def _get_partial_aggregates(formula_input: FormulaInput) -> list[FormulaInput]:
    """Return the partial aggregates needed to compute an input over any set of elements."""
    statistics = (
        ("sum", "count")
        if formula_input.statistic == "avg"
        else (formula_input.statistic,)
    )
    return [
        FormulaInput(formula_input.counter_id, statistic) for statistic in statistics
    ]


def _is_min_or_max(part: FormulaInput) -> bool:
    return part.statistic in ("min", "max")


def _aggregate_network_partials(
    element_stats: DataFrame, partials: Sequence[FormulaInput]
) -> DataFrame:
    """Merge per-element partial aggregates into daily network-wide ``all_*`` columns.

    For a min or max, ``holders_*`` counts the elements with that value and ``next_*`` is the
    runner-up value.
    """
    total_exprs = ["count(*) AS n_elements"]
    runner_up_exprs = ["count(*) AS n_compared"]
    for part in partials:
        name = part.column
        if _is_min_or_max(part):
            total_exprs.append(f"{part.statistic}({name}) AS all_{name}")
            runner_up_exprs.append(f"count_if({name} = all_{name}) AS holders_{name}")
            runner_up_exprs.append(
                f"{part.statistic}(nullif({name}, all_{name})) AS next_{name}"
            )
        else:
            total_exprs.append(f"sum(CAST({name} AS DECIMAL(38, 0))) AS all_{name}")
    network_stats = element_stats.groupBy("report_date").agg(*map(F.expr, total_exprs))
    grouped_by_date = element_stats.join(
        F.broadcast(network_stats), "report_date"
    ).groupBy("report_date")
    return network_stats.join(
        grouped_by_date.agg(*map(F.expr, runner_up_exprs)), "report_date"
    )


def _leave_one_out_sql(part: FormulaInput) -> str:
    name = part.column
    if _is_min_or_max(part):
        return (
            f"IF({name} = all_{name} AND holders_{name} = 1, next_{name}, all_{name})"
        )
    return f"all_{name} - coalesce({name}, 0)"
