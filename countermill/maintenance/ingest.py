"""Batch ingestion of CSV lines already loaded into a table with their file ID and line number."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import conform_to_schema
from countermill.schemas import COUNTER_READINGS_SCHEMA, build_schema
from countermill.sinks.batch import Batch
from countermill.sinks.table import Table
from countermill.sources import verdicts
from countermill.sources.csv_lines import (
    COUNTER_LINE_FORMAT,
    KPI_LINE_FORMAT,
    validate_lines,
)
from countermill.storage import cached

FEED_FORMATS = {"counter": COUNTER_LINE_FORMAT, "kpi": KPI_LINE_FORMAT}
TYPED_READINGS_SCHEMA = build_schema(COUNTER_READINGS_SCHEMA, "arrival_date date")
QUARANTINE_SCHEMA = build_schema(
    "feed string, file_id bigint, line_no bigint, reason string, bad_field string, line string"
)


def ingest_counter_lines(
    lines: DataFrame, table: str, quarantine_table: str, batch: Batch
) -> None:
    """Append valid lines to the typed readings table and rejected lines to the quarantine table."""
    spark = lines.sparkSession
    readings = Table.create(spark, table, TYPED_READINGS_SCHEMA, ["arrival_date"])
    quarantine = Table.create(spark, quarantine_table, QUARANTINE_SCHEMA, ["feed"])
    with cached(validate_lines(lines, COUNTER_LINE_FORMAT)) as validated:
        quarantine.append(_build_quarantine_records("counter", validated), batch)
        accepted = verdicts.accepted(validated)
        readings.append(
            accepted.withColumn("arrival_date", F.to_date("arrived_at")), batch
        )


def quarantine_lines(feeds: Mapping[str, DataFrame], table: str, batch: Batch) -> None:
    """Append the rejected lines of the ``counter`` and ``kpi`` feeds to a quarantine table."""
    rejected_dfs = [
        _build_quarantine_records(feed, validate_lines(feeds[feed], FEED_FORMATS[feed]))
        for feed in feeds
    ]
    rejected = reduce(DataFrame.unionByName, rejected_dfs)
    Table.create(rejected.sparkSession, table, QUARANTINE_SCHEMA, ["feed"]).append(
        rejected, batch
    )


def _build_quarantine_records(feed: str, validated: DataFrame) -> DataFrame:
    return conform_to_schema(
        verdicts.rejected(validated).withColumn("feed", F.lit(feed)), QUARANTINE_SCHEMA
    )
