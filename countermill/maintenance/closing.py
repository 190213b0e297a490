"""Finalise completed days: merge their KPIs into the table and drop their retained state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.times import parse_date
from countermill.schemas import NETWORK_KEY, NETWORK_DAY_KEY
from countermill.sinks.history import History
from countermill.sinks.log import before_date_filter
from countermill.sinks.lookup import LOG_DATE
from countermill.sinks.table import read_existing_table, table_exists
from countermill.sinks.versions import get_versioned_kpi_table
from countermill.streaming.minute_kpis import WRITER
from countermill.streaming.runner import require_finished


def fold_table(
    spark: SparkSession, table: str, before: date | None = None, writer: str = WRITER
) -> None:
    """Merge a stopped job's version log into the KPI table without closing any days."""
    get_versioned_kpi_table(spark, table).fold(
        writer, None if before is None else before_date_filter(before)
    )


def close_days(
    spark: SparkSession, table: str, checkpoint: str, before: date, writer: str = WRITER
) -> None:
    """Finalise a stopped KPI job's days before the given date and divert their late-arriving data.

    The closing is recorded first, which prevents further changes to those days and makes an
    interrupted run safe to retry.
    """
    require_finished(spark, checkpoint)
    history = History.open(spark, table, writer)
    history.close(before)
    fold_table(spark, table, before, writer)
    history.log.drop(before_date_filter(before))


def drop_days(
    spark: SparkSession, table: str, checkpoint: str, before: date, writer: str = WRITER
) -> None:
    """Drop any stopped job's state for days before the given date and divert late-arriving data."""
    require_finished(spark, checkpoint)
    history = History.open(spark, table, writer)
    history.close(before)
    history.log.drop(before_date_filter(before))


def summarise_closed_days(
    spark: SparkSession, table: str, writer: str = WRITER
) -> DataFrame:
    """Return ``closed_on``, ``n_accepted`` and ``n_diverted`` for each network and day."""
    history = History.open(spark, table, writer)
    closings = history.closings()
    history_df = history.log.table.read()
    closed_days_df = history.closed_days().filter(F.isnotnull(LOG_DATE))
    counts_df = (
        history_df.filter(~history.is_closed(history_df, closings))
        .select(*NETWORK_DAY_KEY, "n_inputs")
        .union(
            closed_days_df.select(
                *NETWORK_KEY, F.col(LOG_DATE).cast("string"), "n_inputs"
            )
        )
        .selectExpr(*NETWORK_DAY_KEY, "n_inputs AS n_accepted", "0L AS n_diverted")
    )
    if table_exists(spark, f"{table}_{writer}_diverted"):
        diverted_df = read_existing_table(spark, f"{table}_{writer}_diverted")
        counts_df = counts_df.union(
            diverted_df.selectExpr(*NETWORK_DAY_KEY, "0L", "1L")
        )
    closing_dates = F.lit([day for day, _ in closings]).cast("array<date>")
    closed_on = F.array_min(
        F.filter(closing_dates, lambda day: day > parse_date(F.col("ne_date")))
    )
    return counts_df.groupBy(*NETWORK_DAY_KEY).agg(
        closed_on.alias("closed_on"),
        F.sum("n_accepted").alias("n_accepted"),
        F.sum("n_diverted").alias("n_diverted"),
    )
