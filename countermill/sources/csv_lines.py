"""Validate the lines of counter and KPI files and parse them into typed columns.

Spark's CSV reader tolerates stray quotes, trims numbers and only recognizes a header on the first
line. The feeds need strict validation with a reason for every rejected line, so lines are read as
text and split with built-in expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from countermill import schemas
from countermill.functions.columns import computed_once

# A field is either unquoted, or double-quoted with inner quotes and backslashes backslash-escaped.
_FIELD_PATTERN = r'(?s:"(?:[^"\\]++|\\.)*+"|[^,"]*+)'
_INTEGER_PATTERN = r"[+-]?\d+"
_DOUBLE_PATTERN = r"NaN|-?Infinity|[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


@dataclass(frozen=True)
class LineFormat:
    """A feed's line schema, plus the schema of the feed it can be mistaken for."""

    fields: StructType
    foreign_fields: StructType


COUNTER_LINE_FORMAT = LineFormat(schemas.COUNTER_FILE_SCHEMA, schemas.KPI_FILE_SCHEMA)
KPI_LINE_FORMAT = LineFormat(schemas.KPI_FILE_SCHEMA, schemas.COUNTER_FILE_SCHEMA)


def validate_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Validate each ``line``, adding ``verdict``, ``bad_field`` and the typed fields.

    The verdict is ``good``, ``skipped`` (blank, or the feed's own header), or a rejection reason:
    ``foreign_header``, ``structure`` or ``bad_number``. ``bad_field`` names the first invalid
    numeric field. The typed fields are only meaningful for ``good`` lines.
    """
    fields = line_format.fields
    line = F.col("line")
    raw_exprs = [
        f"nullif(get(texts, {index}), '') AS text_{index}"
        for index in range(len(fields))
    ]
    cast_exprs = [
        _cast_field_sql(field, f"text_{index}") for index, field in enumerate(fields)
    ]
    cast_failure_cases = " ".join(
        f"WHEN {field.name} IS NULL AND text_{index} IS NOT NULL THEN '{field.name}'"
        for index, field in enumerate(fields)
        if field.dataType != StringType()
    )
    bad_field = F.when(F.col("verdict") == "bad_number", F.col("unreadable")).alias(
        "bad_field"
    )
    verdict = (
        F.when((F.trim(line) == "") | (line == ",".join(fields.names)), "skipped")
        .when(line == ",".join(line_format.foreign_fields.names), "foreign_header")
        .when(~F.array_size("texts").eqNullSafe(len(fields)), "structure")
        .when(F.isnotnull("unreadable"), "bad_number")
        .otherwise("good")
    )
    return (
        lines_df.withColumn("texts", _split(line))
        .selectExpr("*", *raw_exprs)
        .selectExpr("*", *cast_exprs)
        .withColumn("unreadable", F.expr(f"CASE {cast_failure_cases} END"))
        .withColumn("verdict", verdict)
        .transform(
            computed_once, "checked", F.struct("verdict", bad_field, *fields.names)
        )
        .select(*lines_df.columns, "checked.*")
    )


def _split(line: Column) -> Column:
    """Split a line into unquoted field values. Return null if a quote is misplaced or unclosed."""

    def unquote(text: Column) -> Column:
        content = text.substr(F.lit(2), F.length(text) - 2)
        unescaped = F.regexp_replace(content, r'\\(["\\])', "$1")
        return F.when(text.startswith('"'), unescaped).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(*_split_around_one_quoted(line))
        .when(
            line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            F.transform(raw_fields, unquote),
        )
    )


def _split_around_one_quoted(line: Column) -> tuple[Column, Column]:
    """Return the condition and field values for lines with exactly one quoted field and no escapes.

    This fast path avoids the field regex in the common case: one name or list containing a comma.
    """
    prefix, suffix = F.substring_index(line, '"', 1), F.substring_index(line, '"', -1)
    quoted_value = F.substring_index(F.substring_index(line, '"', 2), '"', -1)
    use_fast_path = (
        (
            F.octet_length(F.concat(prefix, quoted_value, suffix)) + 2
            == F.octet_length(line)
        )
        & (line.startswith('"') | prefix.endswith(","))
        & (line.endswith('"') | suffix.startswith(","))
        & ~(line.contains("\\") | line.contains("\n"))
        & F.is_valid_utf8(line)
    )
    prefix, suffix = (
        F.replace(part, F.lit(","), F.lit("\n")) for part in (prefix, suffix)
    )
    return use_fast_path, F.split(F.concat(prefix, quoted_value, suffix), "\n")


def _cast_field_sql(field: StructField, text: str) -> str:
    """Build SQL that casts a field, yielding null if its text is null or not a number of its type."""
    if field.dataType == StringType():
        return f"{text} AS {field.name}"
    pattern = _DOUBLE_PATTERN if field.dataType == DoubleType() else _INTEGER_PATTERN
    cast_sql = f"try_cast({text} AS {field.dataType.simpleString()})"
    return rf"IF({text} RLIKE r'^(?:{pattern})\z', {cast_sql}, NULL) AS {field.name}"
