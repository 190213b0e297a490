"""Split validated lines or messages by their ``verdict`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``verdict`` column."""
    return checked.filter(F.col("verdict") == "good").drop("verdict")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows not marked ``good`` or ``skipped``, renaming ``verdict`` to ``reason``."""
    is_rejected = ~F.col("verdict").isin("good", "skipped")
    return checked.filter(is_rejected).withColumnRenamed("verdict", "reason")
