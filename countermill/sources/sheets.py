"""Clean, validate and translate formula sheets and their change logs."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from countermill.functions.arithmetic import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    STATISTIC_PATTERN,
    clean_text,
    is_arithmetic,
)
from countermill.functions.formulas import Formula, FormulaError, translate
from countermill.schemas import FORMULA_SHEET_SCHEMA
from countermill.sources.files import read_lookup

log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Edit:
    """An effective-dated change to a KPI's per-minute formula. A ``None`` formula retires the KPI."""

    edit_id: int
    valid_from: datetime
    kpi_id: int
    formula: Formula | None


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a formula sheet from a CSV file with a header, or from Parquet."""
    return read_lookup(spark, path, FORMULA_SHEET_SCHEMA)


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Clean and deduplicate the sheet, and add a validation status for both formula columns.

    The status is the first match among ``bad_id``, ``repeated_id``, ``blank``, ``malformed``
    (anything but arithmetic in the column's notation) and ``usable``.
    """
    id_text = F.expr(clean_text("kpi_id"))
    cleaned_df = sheet.select(
        F.when(
            id_text.rlike(rf"^{INTEGER_PATTERN}\z"), id_text.try_cast("bigint")
        ).alias("kpi_id"),
        "kpi_name",
        F.expr(clean_text("formula")).alias("formula"),
        F.expr(clean_text("raw_formula")).alias("raw_formula"),
    ).distinct()
    id_error = F.when(F.isnull("kpi_id"), "bad_id").when(
        F.count("*").over(Window.partitionBy("kpi_id")) > 1, "repeated_id"
    )
    return cleaned_df.withColumns(
        {
            "formula_status": F.coalesce(
                id_error,
                _formula_status(
                    "formula", STATISTIC_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN
                ),
            ),
            "raw_status": F.coalesce(
                id_error,
                _formula_status("raw_formula", DECIMAL_PATTERN, INTEGER_PATTERN),
            ),
        }
    )


def load_minute_formulas(sheet: DataFrame) -> list[Formula]:
    """Return the usable per-minute formulas (``raw_formula``) and log the rest."""
    return _load_usable_formulas(sheet, "raw_formula", "raw_status", per_window=False)


def load_window_formulas(sheet: DataFrame) -> list[Formula]:
    """Return the usable per-window formulas (``formula``) and log the rest."""
    return _load_usable_formulas(sheet, "formula", "formula_status", per_window=True)


def load_script_formulas(sheet: DataFrame) -> list[Formula]:
    """Return the per-minute formulas that are valid script expressions but not plain arithmetic."""
    formulas = []
    for row in _collect_definitions(
        validate_sheet(sheet).filter(F.col("raw_status") == "malformed"), "kpi_id"
    ):
        try:
            formulas.append(translate(row.kpi_id, row.kpi_name, row.raw_formula))
        except FormulaError as error:
            log.warning("KPI %s is no script expression either: %s", row.kpi_id, error)
    return formulas


def formula_edits(change_log: DataFrame) -> list[Edit]:
    """Return the change log's edits ordered by effective time. Log and skip malformed edits."""
    validated_df = change_log.withColumn(
        "raw_formula", F.expr(clean_text("raw_formula"))
    ).withColumns(
        {
            "status": _formula_status("raw_formula", DECIMAL_PATTERN, INTEGER_PATTERN),
            "valid_from": F.unix_micros("valid_from"),
        }
    )
    edits = []
    for row in _collect_definitions(validated_df, "valid_from", "edit_id"):
        if row.status == "malformed":
            log.warning(
                "Edit %s is malformed and ignored: %r", row.edit_id, row.raw_formula
            )
            continue
        retires_kpi = row.status == "blank"
        formula = (
            None
            if retires_kpi
            else translate(row.kpi_id, row.kpi_name, row.raw_formula)
        )
        valid_from = _EPOCH + timedelta(microseconds=row.valid_from)
        edits.append(Edit(row.edit_id, valid_from, row.kpi_id, formula))
    return edits


def _formula_status(formula_col: str, *operand_patterns: str) -> Column:
    return (
        F.when(F.isnull(formula_col) | (F.col(formula_col) == ""), "blank")
        .when(F.expr(is_arithmetic(formula_col, *operand_patterns)), "usable")
        .otherwise("malformed")
    )


def _load_usable_formulas(
    sheet: DataFrame, formula_col: str, status_col: str, per_window: bool
) -> list[Formula]:
    rows = _collect_definitions(
        validate_sheet(sheet).select("kpi_id", "kpi_name", formula_col, status_col),
        "kpi_id",
    )
    unusable_kpis = [
        f"{row.kpi_id} {row.kpi_name} ({row[status_col]})"
        for row in rows
        if row[status_col] != "usable"
    ]
    if unusable_kpis:
        log.warning("Unusable in column %s: %s", formula_col, ", ".join(unusable_kpis))
    return [
        translate(row.kpi_id, row.kpi_name, row[formula_col], per_window)
        for row in rows
        if row[status_col] == "usable"
    ]


def _collect_definitions(definitions: DataFrame, *order: str) -> list[Row]:
    """Collect the sorted definitions to the driver, which needs them to build the query plan."""
    return definitions.coalesce(1).sortWithinPartitions(*order).collect()
