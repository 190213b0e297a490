"""Compute KPIs only where all their counters were reported, for formula catalogues of any size.

Most formulas in a vendor's catalogue need counters that few objects report. Each formula is
therefore indexed by one of its counters and joined only to the groups that have that counter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions import arithmetic
from countermill.operators import counters
from countermill.schemas import OBJECT_MINUTE_KEY
from countermill.sources.sheets import validate_sheet
from countermill.storage import materialize


def index_formulas(sheet: DataFrame) -> DataFrame:
    """Tokenize and index the sheet's usable per-minute formulas that reference counters.

    The join key ``anchor_id`` is the formula's counter that is used by the fewest formulas, and
    is therefore likely to be the most selective.
    """
    counter_tokens = F.filter("tokens", lambda token: token.rlike(r"^\d+\z"))
    counter_refs = (
        validate_sheet(sheet)
        .filter(F.col("raw_status") == "usable")
        .select(
            "kpi_id",
            "kpi_name",
            F.expr(arithmetic.tokens("raw_formula")).alias("tokens"),
        )
        .withColumn(
            "counter_ids", F.array_distinct(counter_tokens.try_cast("array<bigint>"))
        )
        .withColumn("counter_id", F.explode("counter_ids"))
    )
    anchor_id = F.min(F.struct("count", "counter_id"))["counter_id"].alias("anchor_id")
    return materialize(
        counter_refs.join(counter_refs.groupBy("counter_id").count(), "counter_id")
        .groupBy("kpi_id", "kpi_name", "tokens", "counter_ids")
        .agg(anchor_id)
    )


def compute_sparse_kpis(readings: DataFrame, formula_index: DataFrame) -> DataFrame:
    """Evaluate the indexed formulas for each object and minute where all their counters have values."""
    required_counters = formula_index.select(
        F.explode("counter_ids").alias("counter_id")
    ).distinct()
    input_df = counters.drop_null_readings(readings).join(
        required_counters, "counter_id", "left_semi"
    )
    values = counters.latest_values(counters.select_minute_columns(input_df))
    groups = counters.build_counter_maps(
        values, OBJECT_MINUTE_KEY, F.col("counter_value").cast("double")
    )
    value_sql = arithmetic.evaluate_tokens("tokens", "counters[CAST(token AS BIGINT)]")
    return (
        groups.withColumn("anchor_id", F.explode(F.map_keys("counters")))
        .join(formula_index, "anchor_id")
        .filter(
            F.forall(
                "counter_ids",
                lambda counter_id: F.map_contains_key("counters", counter_id),
            )
        )
        .select(
            *OBJECT_MINUTE_KEY, "kpi_id", "kpi_name", F.expr(value_sql).alias("value")
        )
    )
