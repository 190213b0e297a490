"""Effective-dated formula versions, built from a formula sheet and its change log."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.columns import array_literal
from countermill.functions.formulas import Formula
from countermill.functions.times import timestamp_from_minute_keys
from countermill.operators.kpis import evaluate_with_index, aggregate_minute_inputs
from countermill.schemas import FORMULA_EDITS_SCHEMA
from countermill.sources.files import read_lookup
from countermill.sources.sheets import (
    Edit,
    formula_edits,
    load_minute_formulas,
    read_sheet,
)


@dataclass(frozen=True)
class FormulaVersion:
    """A formula and its validity period. Original sheet formulas have no edit ID or start time."""

    formula: Formula
    edit_id: int | None
    valid_from: datetime | None
    valid_to: datetime | None

    def holds_at(self, timestamp: datetime) -> bool:
        has_started = self.valid_from is None or self.valid_from <= timestamp
        return has_started and (self.valid_to is None or timestamp < self.valid_to)


def get_effective_periods(edits: Sequence[Edit]) -> list[tuple[Edit, datetime | None]]:
    """Return each edit that takes effect, paired with the time it is superseded, if any.

    ``edits`` must be sorted in the order they take effect.
    """
    next_change: dict[int, datetime] = {}
    periods = []
    for edit in reversed(edits):
        valid_to = next_change.get(edit.kpi_id)
        if valid_to != edit.valid_from:
            periods.append((edit, valid_to))
        next_change[edit.kpi_id] = edit.valid_from
    return periods[::-1]


def build_formula_versions(
    formulas: Sequence[Formula], edits: Sequence[Edit]
) -> list[FormulaVersion]:
    """Build every KPI's version history from edits sorted in the order they take effect."""
    first_change = {edit.kpi_id: edit.valid_from for edit in reversed(edits)}
    originals = [
        FormulaVersion(f, None, None, first_change.get(f.kpi_id)) for f in formulas
    ]
    return originals + [
        FormulaVersion(edit.formula, edit.edit_id, edit.valid_from, valid_to)
        for edit, valid_to in get_effective_periods(edits)
        if edit.formula is not None
    ]


def read_versions(
    spark: SparkSession, sheet_path: str, edits_path: str
) -> list[FormulaVersion]:
    """Read every KPI's version history from the formula sheet and change log files."""
    change_log = read_lookup(spark, edits_path, FORMULA_EDITS_SCHEMA)
    return build_formula_versions(
        load_minute_formulas(read_sheet(spark, sheet_path)), formula_edits(change_log)
    )


def compute_versioned_kpis(
    readings: DataFrame, versions: Sequence[FormulaVersion]
) -> DataFrame:
    """Compute per-minute KPIs using the formula version in effect at each minute.

    Groups without a valid timestamp use the original sheet formulas.
    """
    formulas = [version.formula for version in versions]
    minute_inputs = aggregate_minute_inputs(readings, formulas).withColumn(
        "time", timestamp_from_minute_keys()
    )
    starts = array_literal((version.valid_from for version in versions), "timestamp")
    ends = array_literal((version.valid_to for version in versions), "timestamp")
    is_effective = is_in_period(
        F.col("time"), F.get(starts, "formula_no"), F.get(ends, "formula_no")
    )
    return (
        evaluate_with_index(minute_inputs, formulas)
        .filter(is_effective)
        .drop("time", "formula_no")
    )


def effective_edit_id(versions: Sequence[FormulaVersion], timestamp: Column) -> Column:
    """Return the edit ID in effect for ``kpi_id`` at ``timestamp``; null for original formulas."""
    edited = [v for v in versions if v.edit_id is not None]
    indices_by_kpi = defaultdict(list)
    for index, version in enumerate(edited):
        indices_by_kpi[version.formula.kpi_id].append(index)
    starts = array_literal((version.valid_from for version in edited), "timestamp")
    ends = array_literal((version.valid_to for version in edited), "timestamp")
    index_map = F.from_json(
        F.lit(json.dumps(indices_by_kpi)), "map<string, array<int>>"
    )
    kpi_indices = index_map[F.col("kpi_id").cast("string")]
    effective_indices = F.filter(
        kpi_indices, lambda i: is_in_period(timestamp, starts[i], ends[i])
    )
    return F.get(
        array_literal((version.edit_id for version in edited), "bigint"),
        F.get(effective_indices, 0),
    )


def is_in_period(timestamp: Column, start: Column, end: Column) -> Column:
    """Return whether ``timestamp`` is in ``[start, end)``, treating null bounds as unbounded.

    A null timestamp is treated as earlier than any non-null start.
    """
    return (start.isNull() | (timestamp >= start)) & F.coalesce(
        timestamp < end, F.lit(True)
    )
