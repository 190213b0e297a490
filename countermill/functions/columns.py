"""General-purpose column helpers."""

import json
import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def computed_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    The optimizer inlines a plain projection into every downstream filter, but never inlines
    generator output.
    """
    return rows.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.when(F.abs(name) < float("inf"), F.col(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def sql_text(value: object) -> str:
    """Build a SQL string literal, escaping quotes, backslashes and ``${...}`` substitution."""
    if value is None:
        return "NULL"
    escaped = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
    return f"'{escaped}'"


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array of any length from a single literal rather than one per element."""
    values_json = json.dumps(
        [None if value is None else str(value) for value in values]
    )
    return F.from_json(F.lit(values_json), "array<string>").cast(
        f"array<{element_type}>"
    )


def null_safe_isin(field: StructField, string_values: Collection[str | None]) -> Column:
    """Build an ``isin`` predicate from values cast to strings, where ``None`` matches null."""
    data_type = field.dataType.simpleString()
    values_sql = ", ".join(
        f"CAST({sql_text(value)} AS {data_type})"
        for value in string_values
        if value is not None
    )
    in_condition = (
        F.expr(f"`{field.name}` IN ({values_sql})") if values_sql else F.lit(False)
    )
    return (
        in_condition | F.isnull(field.name) if None in string_values else in_condition
    )


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(
        F.lit(seed), *column_names, *(F.isnull(name) for name in column_names)
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size, in bytes, of a row of numeric and string columns."""
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    length_exprs = (f"coalesce(octet_length(`{name}`), 0)" for name in string_columns)
    return F.expr(" + ".join([f"{16 * len(schema)}L", *length_exprs]))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns in schema order, filling missing columns with typed nulls."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )
