"""Batch runs of the near-real-time job that overwrite selected partitions of the KPI table.

They use the streaming job's writer name, so that job must be stopped while they run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.columns import array_literal
from countermill.functions.formulas import Formula
from countermill.functions.times import parse_date
from countermill.operators.counters import condense_minutes, select_minute_columns
from countermill.operators.formula_history import (
    build_formula_versions,
    compute_versioned_kpis,
)
from countermill.operators.keyed import broadcast_if_small, null_safe_join
from countermill.operators.kpis import evaluate, compute_minute_kpis
from countermill.schemas import FORMULA_EDITS_SCHEMA, NETWORK_DAY_KEY
from countermill.session import small_tasks
from countermill.sinks.batch import Batch
from countermill.sinks.versions import VersionedTable, get_versioned_kpi_table
from countermill.sources.csv_lines import COUNTER_LINE_FORMAT
from countermill.sources.files import FileSource, read_lookup
from countermill.sources.sheets import (
    Edit,
    formula_edits,
    load_minute_formulas,
    read_sheet,
)
from countermill.storage import ScratchSpace, materialize
from countermill.streaming.minute_kpis import WRITER, reading_history


def backfill_table(
    spark: SparkSession,
    source: FileSource,
    sheet: str,
    table: str,
    cutoff: datetime | None = None,
    writer: str = WRITER,
) -> Batch:
    """Backfill the KPI table for days that received readings since ``cutoff`` (default: all)."""
    readings_df = source.read(spark, COUNTER_LINE_FORMAT)
    formulas = load_minute_formulas(read_sheet(spark, sheet))
    return backfill_days(
        readings_df, formulas, get_versioned_kpi_table(spark, table), cutoff, writer
    )


def edit_table(
    spark: SparkSession,
    source: FileSource,
    sheet: str,
    edits: str,
    table: str,
    writer: str = WRITER,
) -> None:
    """Apply a log of effective-dated formula changes to the stored KPIs."""
    apply_formula_edits(
        source.read(spark, COUNTER_LINE_FORMAT),
        load_minute_formulas(read_sheet(spark, sheet)),
        formula_edits(read_lookup(spark, edits, FORMULA_EDITS_SCHEMA)),
        get_versioned_kpi_table(spark, table),
        writer,
    )


def backfill_days(
    readings_df: DataFrame,
    formulas: Sequence[Formula],
    kpi_table: VersionedTable,
    cutoff: datetime | None = None,
    writer: str = WRITER,
) -> Batch:
    """Recompute days with a reading that arrived at or after ``cutoff`` (default: all days).

    Days are keyed by core, vendor and element type, and each is recomputed from all its readings.
    Readings for open days are added to the streaming job's history, so batch and streaming runs
    each include the other's input. Returns the batch that contains the new rows.
    """
    history = reading_history(readings_df, kpi_table.table.name, writer)
    batch = Batch(writer)
    readings_df = select_minute_columns(readings_df, "arrived_at")
    recent_df = (
        readings_df
        if cutoff is None
        else readings_df.filter(F.col("arrived_at") >= F.lit(cutoff))
    )
    stale_days_df = materialize(recent_df.select(*NETWORK_DAY_KEY).distinct())
    readings_df = null_safe_join(
        readings_df, broadcast_if_small(stale_days_df), NETWORK_DAY_KEY, "left_semi"
    )

    is_closed = history.is_closed(readings_df, history.closings())
    with small_tasks(readings_df.sparkSession):
        added_df = history.add(readings_df.filter(~is_closed), batch, condense_minutes)
        all_readings_df = history.with_earlier(added_df, batch, NETWORK_DAY_KEY).drop(
            "n_inputs"
        )
        all_readings_df = all_readings_df.unionByName(readings_df.filter(is_closed))
        kpis_df = compute_minute_kpis(
            all_readings_df, formulas, evaluator=_evaluate_by_day
        )
        kpi_table.replace(kpis_df, batch, stale_days_df, arranged=True)
    return batch


def _evaluate_by_day(groups: DataFrame, formulas: Sequence[Formula]) -> DataFrame:
    """Rebalance per-minute inputs by day before evaluation to avoid shuffling every KPI row."""
    return evaluate(groups.hint("rebalance", *NETWORK_DAY_KEY), formulas)


def apply_formula_edits(
    readings_df: DataFrame,
    formulas: Sequence[Formula],
    edits: Sequence[Edit],
    kpi_table: VersionedTable,
    writer: str = WRITER,
) -> None:
    """Recompute, add or remove the edited KPIs starting at each edit's effective time.

    Only an edited KPI's partitions on or after the date of its first edit are overwritten.
    """
    if not edits:
        return
    start_dates = {edit.kpi_id: edit.valid_from.date() for edit in reversed(edits)}
    versions = [
        v
        for v in build_formula_versions(formulas, edits)
        if v.formula.kpi_id in start_dates
    ]

    event_date = parse_date(F.col("ne_date"))
    kpi_ids = array_literal(start_dates, "bigint")
    dates = array_literal(start_dates.values(), "date")
    is_edited = event_date >= F.map_from_arrays(kpi_ids, dates)[F.col("kpi_id")]

    affected_df = readings_df.filter(event_date >= F.lit(min(start_dates.values())))
    partitions_df = (
        affected_df.select(*NETWORK_DAY_KEY)
        .distinct()
        .withColumn("kpi_id", F.explode(kpi_ids))
    )
    kpis_df = compute_versioned_kpis(affected_df, versions).filter(is_edited)
    with small_tasks(readings_df.sparkSession), ScratchSpace() as scratch:
        # Materialise first: the overwrite scans its input twice, to find partitions and to write.
        kpi_table.replace(
            scratch.store(kpis_df), Batch(writer), partitions_df.filter(is_edited)
        )
