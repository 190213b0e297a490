"""Helpers for packed counter sets in the ``# name^value # name^value #`` interchange format."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from countermill.functions import arithmetic

_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"


def pair(name_col: str, value_col: str) -> Column:
    """Format two columns as ``name^value``, returning null if either is null."""
    return F.concat(
        F.col(name_col).cast("string"), F.lit("^"), F.col(value_col).cast("string")
    )


def pack_pairs(pairs: Column) -> Column:
    """Serialize an array of pairs as a packed counter set."""
    return F.concat(F.lit("# "), F.array_join(pairs, " # "), F.lit(" #"))


def extract_entries(packed_col: str) -> Column:
    """Extract the well-formed ``name^number`` pairs from a packed set, preserving their order."""
    return F.regexp_extract_all(
        packed_col, F.lit(rf"# ({arithmetic.NAME_PATTERN}\^{_NUMBER_PATTERN}) (?=#)")
    )


def register_formula_functions(spark: SparkSession) -> None:
    """Register two temporary SQL functions in the session. Both run in the JVM.

    ``is_formula(formula)`` checks that the text is arithmetic over names and decimal constants.
    ``evaluate_formula(packed, formula)`` evaluates it against a packed set. Each name resolves to
    its first entry, or 0 if missing. Invalid formulas and division by zero return null.
    """
    formula_sql = arithmetic.clean_text("formula")
    is_valid_sql = arithmetic.is_arithmetic(
        formula_sql, arithmetic.DECIMAL_PATTERN, arithmetic.NAME_PATTERN
    )
    lookup_sql = (
        rf"regexp_extract(packed, concat('# ', token, r'\^({_NUMBER_PATTERN}) #'))"
    )
    result_sql = arithmetic.evaluate_tokens(
        arithmetic.tokens(formula_sql),
        f"coalesce(try_cast({lookup_sql} AS DOUBLE), 0D)",
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_formula(formula STRING)"
        f" RETURNS BOOLEAN RETURN {is_valid_sql}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION evaluate_formula(packed STRING, formula STRING)"
        f" RETURNS DOUBLE RETURN IF({is_valid_sql}, {result_sql}, NULL)"
    )
