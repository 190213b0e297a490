"""Jobs that load KPI records computed by upstream systems."""

import logging
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.columns import conform_to_schema
from countermill.functions.times import nullify_empty_date
from countermill.operators.points import current_records
from countermill.schemas import (
    ARRIVAL_SCHEMA,
    KPI_KEY,
    KPI_PARTITION_COLUMNS,
    KPI_TABLE_SCHEMA,
    build_schema,
)
from countermill.sinks.batch import Batch
from countermill.sinks.table import Table, get_or_create_kpi_table
from countermill.sinks.versions import VersionedTable
from countermill.sources.files import FileSource
from countermill.streaming.feeds import read_kpi_feed
from countermill.streaming.runner import Job, StreamOptions, start_batch_processing
from countermill.streaming.topics import open_topic

log = logging.getLogger(__name__)

WRITER = "loader"

DELIVERED_KPIS_SCHEMA = build_schema(ARRIVAL_SCHEMA, KPI_TABLE_SCHEMA)
LOAD_LOG_SCHEMA = build_schema("""
    batch_no bigint, delivery_date date, n_rows bigint, n_files bigint, n_partitions bigint,
    finished_at timestamp, duration_ms bigint
""")


def start_kpi_loader(
    spark: SparkSession, source: FileSource, table: str, options: StreamOptions
) -> Job:
    """Append every record to the KPI table exactly once and log load metrics for each batch.

    The table may be created by and shared with other tools; the loader only adds files and
    partitions to it. Metrics are written to the table ``<table>_<writer>_log``.
    """
    options = options.named(WRITER)
    feed = read_kpi_feed(spark, source, table)
    kpi_table = get_or_create_kpi_table(spark, table)
    load_log = Table.create(spark, f"{table}_{options.writer}_log", LOAD_LOG_SCHEMA)

    def process_batch(records: DataFrame, batch: Batch) -> None:
        start_time = time.monotonic()
        kpi_table.append(records, batch)
        duration_ms = int(1000 * (time.monotonic() - start_time))
        finished_at = datetime.now(timezone.utc)
        log.info(
            "Loaded batch %d at %s in %d ms", batch.number, finished_at, duration_ms
        )
        batch_metadata = {
            "batch_no": batch.number,
            "finished_at": finished_at,
            "duration_ms": duration_ms,
        }
        log_entry = _compute_load_metrics(records).withColumns(
            {k: F.lit(v) for k, v in batch_metadata.items()}
        )
        load_log.append(log_entry, batch)

    return start_batch_processing(
        feed, options, _conform_records, process_batch, [kpi_table, load_log]
    )


def start_kpi_upserts(
    spark: SparkSession, source: FileSource, table: str, options: StreamOptions
) -> Job:
    """Upsert the current record per KPI, object and minute, using the KPI table's partitioning."""
    feed = read_kpi_feed(spark, source, table)
    target_table = VersionedTable(
        spark, table, DELIVERED_KPIS_SCHEMA, KPI_PARTITION_COLUMNS, KPI_KEY
    )

    def process_batch(records: DataFrame, batch: Batch) -> None:
        target_table.merge(records, batch, current_records)

    return start_batch_processing(
        feed, options.named("upsert"), _conform_records, process_batch, [target_table]
    )


def start_kpi_fanout(
    spark: SparkSession,
    source: FileSource,
    table: str,
    topic: str,
    options: StreamOptions,
) -> Job:
    """Append every record to the KPI table and publish it as JSON to a topic, in a single query."""
    feed = read_kpi_feed(spark, source, table)
    kpi_table = get_or_create_kpi_table(spark, table)

    def process_batch(records: DataFrame, batch: Batch) -> None:
        kpi_table.append(records, batch)
        message = F.to_json(F.struct(*KPI_TABLE_SCHEMA.names)).alias("msg_value")
        open_topic(spark, topic).publish(records.select(message), batch)

    return start_batch_processing(
        feed, options.named("fanout"), _conform_records, process_batch, [kpi_table]
    )


def decode_kpi_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON messages published by ``start_kpi_fanout`` into KPI rows."""
    return messages.select(
        F.from_json("msg_value", KPI_TABLE_SCHEMA).alias("kpi")
    ).select("kpi.*")


def _conform_records(records: DataFrame) -> DataFrame:
    return conform_to_schema(nullify_empty_date(records), DELIVERED_KPIS_SCHEMA)


def _compute_load_metrics(records: DataFrame) -> DataFrame:
    file_partition_stats = records.groupBy(
        "file_id", F.struct(*KPI_PARTITION_COLUMNS).alias("partition")
    ).agg(F.count("*").alias("n_rows"), F.max("arrived_at").alias("arrived_at"))
    return file_partition_stats.agg(
        F.to_date(F.max("arrived_at")).alias("delivery_date"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct("partition").alias("n_partitions"),
    )
