"""KPI audit reports: input coverage, counter usage, restatements and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import finite_or_null
from countermill.functions.formulas import Formula, get_counter_ids
from countermill.functions.times import nullify_empty_date
from countermill.operators.counters import mask_unused_counters
from countermill.operators.keyed import filter_groups_having
from countermill.operators.kpis import compute_minute_kpis
from countermill.operators.points import RECORD_ORDER, current_records
from countermill.operators.sequences import (
    with_range_partition,
    with_row_number,
    with_previous_row,
)
from countermill.schemas import KPI_KEY, OBJECT_MINUTE_KEY
from countermill.storage import materialize


def find_restatements(records: DataFrame) -> DataFrame:
    """Return one row for each record that changed the value for a KPI, object and minute."""
    records = nullify_empty_date(records).select(*KPI_KEY, *RECORD_ORDER)
    is_partly_null = F.count("value").between(1, F.count("*") - 1)
    restated = filter_groups_having(
        records, KPI_KEY, (F.min("value") != F.max("value")) | is_partly_null
    )
    versions = with_range_partition(restated.distinct(), KPI_KEY, RECORD_ORDER)
    partition_col = F.col("range_no")
    has_changed = F.isnotnull("previous") & ~F.equal_null("value", "previous.value")
    changes = with_previous_row(
        versions, KPI_KEY, RECORD_ORDER, partition_col, has_changed
    )
    return with_row_number(
        materialize(changes), KPI_KEY, RECORD_ORDER, partition_col, "change_no"
    ).selectExpr(
        *KPI_KEY,
        "change_no",
        "previous.value AS old_value",
        "value AS new_value",
        "arrived_at AS changed_at",
        "file_id",
    )


def reconcile_kpis(
    readings: DataFrame,
    formulas: Sequence[Formula],
    records: DataFrame,
    tolerance: float = 0.5,
) -> DataFrame:
    """Reconcile computed and delivered values, counting the outcomes per KPI, date and element.

    Only KPIs present in both sources are compared. Two values agree if neither is finite, or if
    they differ by at most ``tolerance``.
    """
    computable_ids = (
        [] if readings.isEmpty() else [formula.kpi_id for formula in formulas]
    )
    records = nullify_empty_date(records).filter(F.col("kpi_id").isin(computable_ids))
    common_ids = {row.kpi_id for row in records.select("kpi_id").distinct().collect()}

    def tag_source(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *KPI_KEY, finite_or_null("value").alias(name), F.lit(1).alias(f"is_{name}")
        )

    computed = compute_minute_kpis(
        readings, [formula for formula in formulas if formula.kpi_id in common_ids]
    )
    delivered = current_records(records.select(*KPI_KEY, *RECORD_ORDER))
    comparison_cols = ("computed", "delivered", "is_computed", "is_delivered")
    pairs = (
        tag_source(computed, "computed")
        .unionByName(tag_source(delivered, "delivered"), allowMissingColumns=True)
        .groupBy(*KPI_KEY)
        .agg(*(F.max(name).alias(name) for name in comparison_cols))
    )
    in_both_sources = F.isnotnull("is_computed") & F.isnotnull("is_delivered")
    values_agree = F.coalesce(
        F.abs(F.col("computed") - F.col("delivered")) <= tolerance,
        F.isnull("computed") & F.isnull("delivered"),
    )
    return pairs.groupBy("kpi_id", "ne_date", "ne_id").agg(
        F.count_if(in_both_sources & values_agree).alias("n_agree"),
        F.count_if(in_both_sources & ~values_agree).alias("n_differ"),
        F.count_if(F.isnull("is_delivered")).alias("n_only_computed"),
        F.count_if(F.isnull("is_computed")).alias("n_only_delivered"),
    )


def compute_input_coverage(
    readings: DataFrame, formulas: Sequence[Formula]
) -> DataFrame:
    """Count object-minutes with all, some or no inputs per formula, vendor, element type and date.

    Object-minutes with the same set of counters are pre-aggregated before being exploded per formula.
    """
    keys = ("vendor_id", "ne_type_id", "ne_date")
    reported_counter_id = F.when(F.isnotnull("counter_value"), F.col("counter_id"))
    counter_sets = (
        mask_unused_counters(nullify_empty_date(readings), get_counter_ids(formulas))
        .groupBy(*OBJECT_MINUTE_KEY)
        .agg(F.sort_array(F.collect_set(reported_counter_id)).alias("reported"))
        .groupBy(*keys, "reported")
        .count()
    )
    n_found = F.size(F.array_intersect("counter_ids", "reported"))
    is_complete = n_found == F.size("counter_ids")

    def count_minutes(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)

    return (
        counter_sets.select("*", F.inline(_inputs(formulas)))
        .groupBy("kpi_id", *keys)
        .agg(
            F.sum("count").alias("n_groups"),
            count_minutes(is_complete, "n_complete"),
            count_minutes(~is_complete & (n_found > 0), "n_partial"),
            count_minutes(~is_complete & (n_found == 0), "n_empty"),
        )
    )


def compute_counter_usage(
    readings: DataFrame, formulas: Sequence[Formula]
) -> DataFrame:
    """Return each counter's dependent KPIs, reading and element counts, and usage ``status``.

    The status is ``never_reported``, ``unused`` or ``used``.
    """
    referenced_counters = (
        readings.sparkSession.range(1, numPartitions=1)
        .select(F.inline(_inputs(formulas)))
        .select("kpi_id", F.explode("counter_ids").alias("counter_id"))
        .groupBy("counter_id")
        .agg(F.sort_array(F.collect_set("kpi_id")).alias("kpi_ids"))
    )
    reported_counters = (
        readings.filter(F.isnotnull("counter_id"))
        .groupBy("counter_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("ne_id").alias("n_elements"),
        )
    )
    status = (
        F.when(F.isnull("n_readings"), "never_reported")
        .when(F.isnull("kpi_ids"), "unused")
        .otherwise("used")
    )
    return reported_counters.join(referenced_counters, "counter_id", "full").select(
        "counter_id",
        F.coalesce("kpi_ids", F.array()).alias("kpi_ids"),
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("n_elements", F.lit(0)).alias("n_elements"),
        status.alias("status"),
    )


def _inputs(formulas: Sequence[Formula]) -> Column:
    """Build an array literal of each formula's ``kpi_id`` and ``counter_ids``."""
    entries = ", ".join(
        f"struct({formula.kpi_id}L, array({', '.join(f'{c}L' for c in formula.counter_ids)}))"
        for formula in formulas
    )
    data_type = "array<struct<kpi_id: bigint, counter_ids: array<bigint>>>"
    return F.expr(f"array({entries})").cast(data_type)
