"""Jobs that consume the window statistics topic. Late messages are never dropped.

The first stage republishes a window whenever it changes, so these jobs keep the latest version of
each window and never sum statistics across versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.operators.keyed import aggregate_by, max_by_key_with_count
from countermill.operators.kpis import compute_kpis_from_messages, message_versions
from countermill.schemas import (
    MESSAGE_BODY_SCHEMA,
    MESSAGE_ORDER,
    OBJECT_COUNTER_KEY,
    OBJECT_MINUTE_KEY,
    STATISTIC_COLUMNS,
    WINDOW_KEY,
)
from countermill.sinks.batch import Batch
from countermill.sinks.history import History
from countermill.sinks.table import Table
from countermill.sinks.versions import VersionedTable, get_versioned_kpi_table
from countermill.sources.sheets import read_sheet, load_window_formulas
from countermill.streaming.feeds import read_message_feed
from countermill.streaming.runner import Job, StreamOptions, start_batch_processing
from countermill.streaming.windows import with_window_date


def start_window_kpis(
    spark: SparkSession, topic: str, sheet: str, table: str, options: StreamOptions
) -> Job:
    """Start the second stage: evaluate each window formula per object and upsert the KPIs."""
    options = options.named("window")
    feed = read_message_feed(spark, topic, table)
    formulas = load_window_formulas(read_sheet(spark, sheet))

    def deduplicate(versions: DataFrame) -> DataFrame:
        order_cols = (*MESSAGE_ORDER, *STATISTIC_COLUMNS)
        return max_by_key_with_count(
            versions, [*OBJECT_MINUTE_KEY, "counter_id"], order_cols
        )

    kpi_table = get_versioned_kpi_table(spark, table)
    latest_df = deduplicate(message_versions(feed.accepted))
    history = History(spark, table, options.writer, latest_df.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = history.add(batch_df, batch, deduplicate)
        # The history is already deduplicated, so the per-counter and per-window aggregations
        # can share one shuffle.
        versions = history.with_earlier(batch_df, batch, OBJECT_MINUTE_KEY).repartition(
            *OBJECT_MINUTE_KEY
        )
        kpi_table.upsert_groups(compute_kpis_from_messages(versions, formulas), batch)

    return start_batch_processing(
        feed, options, message_versions, process_batch, [kpi_table]
    )


def start_message_decoding(
    spark: SparkSession, topic: str, table: str, options: StreamOptions
) -> Job:
    """Append every valid message to a table as a flat, typed row."""
    feed = read_message_feed(spark, topic, table)

    def select_columns(messages: DataFrame) -> DataFrame:
        metadata_cols = ("topic_partition", "topic_offset", "sent_at")
        sent_date = F.to_date("sent_at").alias("sent_date")
        return messages.select(
            *metadata_cols, *WINDOW_KEY, *MESSAGE_BODY_SCHEMA.names, sent_date
        )

    sink = Table.create(
        spark, table, select_columns(feed.accepted).schema, ["sent_date"]
    )
    return start_batch_processing(
        feed, options.named("decoder"), select_columns, sink.append, [sink]
    )


def start_latest_statistics(
    spark: SparkSession, topic: str, table: str, options: StreamOptions
) -> Job:
    """Maintain a table of the latest statistics and the message count for each window."""
    feed = read_message_feed(spark, topic, table)
    key_cols = ("window_date", *WINDOW_KEY, *OBJECT_COUNTER_KEY)
    version_cols = (*MESSAGE_ORDER, *STATISTIC_COLUMNS)

    def select_columns(messages: DataFrame) -> DataFrame:
        initial_count = F.lit(1).cast("bigint").alias("n_messages")
        return with_window_date(messages).select(
            *key_cols, *version_cols, initial_count
        )

    def merge_versions(versions: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*version_cols)).alias("newest")
        merged = aggregate_by(
            versions, key_cols, latest, F.sum("n_messages").alias("n_messages")
        )
        return merged.select(*key_cols, "newest.*", "n_messages")

    sink = VersionedTable(
        spark, table, select_columns(feed.accepted).schema, ["window_date"], key_cols
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        sink.merge(batch_df, batch, merge_versions)

    return start_batch_processing(
        feed, options.named("latest"), select_columns, process_batch, [sink]
    )
