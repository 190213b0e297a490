"""Input streams for jobs, with quarantine tables for rejected records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countermill.schemas import TOPIC_MESSAGES_SCHEMA, build_schema
from countermill.sinks.table import Table
from countermill.sources import verdicts
from countermill.sources.csv_lines import (
    COUNTER_LINE_FORMAT,
    KPI_LINE_FORMAT,
    LineFormat,
)
from countermill.sources.files import FileSource
from countermill.sources.messages import validate_messages
from countermill.streaming.topics import open_topic

REJECTED_LINES_SCHEMA = build_schema(
    "file string, line_no bigint, reason string, bad_field string, line string"
)
REJECTED_MESSAGES_SCHEMA = build_schema(TOPIC_MESSAGES_SCHEMA, "reason string")


@dataclass(frozen=True)
class Quarantine:
    """A table for rejected records and the function that selects them from a validated batch."""

    table: Table
    pick: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """An input stream. With a quarantine, ``rows`` is unfiltered and has a ``verdict`` column."""

    rows: DataFrame
    quarantine: Quarantine | None = None

    @property
    def accepted(self) -> DataFrame:
        return self.rows if self.quarantine is None else verdicts.accepted(self.rows)


def read_counter_feed(spark: SparkSession, source: FileSource, table: str) -> Feed:
    """Stream counter readings. Invalid lines are quarantined in ``<table>_rejected_lines``."""
    return _read_file_feed(spark, source, COUNTER_LINE_FORMAT, table)


def read_kpi_feed(spark: SparkSession, source: FileSource, table: str) -> Feed:
    """Stream KPI records. Invalid lines are quarantined in ``<table>_rejected_lines``."""
    return _read_file_feed(spark, source, KPI_LINE_FORMAT, table)


def read_message_feed(spark: SparkSession, topic: str, table: str) -> Feed:
    """Stream decoded window statistics. Invalid messages go to ``<table>_rejected_messages``."""
    messages = validate_messages(open_topic(spark, topic).subscribe())
    quarantine_table = Table.create(
        spark, f"{table}_rejected_messages", REJECTED_MESSAGES_SCHEMA
    )
    return Feed(messages, Quarantine(quarantine_table, verdicts.rejected))


def _read_file_feed(
    spark: SparkSession, source: FileSource, line_format: LineFormat, table: str
) -> Feed:
    stream_df = source.watch(spark, line_format)
    if not source.is_raw:
        return Feed(stream_df)
    quarantine_table = Table.create(
        spark, f"{table}_rejected_lines", REJECTED_LINES_SCHEMA
    )
    return Feed(stream_df, Quarantine(quarantine_table, _get_rejected_lines))


def _get_rejected_lines(checked: DataFrame) -> DataFrame:
    """Return a batch's rejected lines with their ``line_no``.

    Tasks read file blocks sequentially, so a line's number is its position in the block plus the
    line count of all preceding blocks. Only those counts are shuffled, never the valid lines.
    """
    indexed_df = checked.withColumn("place", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file").orderBy("block_start")
    block_stats = (
        indexed_df.groupBy("file", "block_start")
        .agg(F.max("place").alias("last_place"), F.count("*").alias("n_lines"))
        .withColumn("last_line_no", F.sum("n_lines").over(cumulative_window))
    )
    return (
        verdicts.rejected(indexed_df)
        .join(block_stats, ["file", "block_start"])
        .withColumn(
            "line_no", F.col("last_line_no") - (F.col("last_place") - F.col("place"))
        )
    )
