"""Shared streaming job logic: checkpoints, triggers, quarantine, console output and maintenance."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countermill.maintenance.compaction import compact
from countermill.schemas import KPI_TABLE_SCHEMA
from countermill.session import setting, shuffles_for, small_tasks, tuned
from countermill.sinks.batch import Batch
from countermill.sinks.log import earlier_batches_filter, batch_filter
from countermill.sinks.lookup import LOG_DATE
from countermill.sinks.table import Table
from countermill.sinks.versions import VersionedTable
from countermill.sources import verdicts
from countermill.storage import SharedPath, cached
from countermill.streaming.feeds import Feed
from countermill.streaming.topics import Topic

LANDING_OBSERVATION = "landing"

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, Batch], None]
OutputTable = Table | VersionedTable


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: the job's dedicated checkpoint directory on shared storage.
        trigger: the processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available input and stops.
        console: whether to print the rows written by each batch.
        compact_every: the number of batches between maintenance runs, which compact small files
            and fold inactive date partitions. KPI tables are skipped because they may have
            concurrent writers.
        fold_at_end: whether to fold all logged versions into the base table when the job finishes.
        writer: the writer ID, which distinguishes jobs of the same type that share a table. It
            must not change during the lifetime of the table.
        report_landing: whether Spark's progress reports include, under ``LANDING_OBSERVATION``,
            the counter or KPI files read by each batch and their earliest and latest landing times.
    """

    checkpoint: str
    trigger: str | None = None
    console: bool = False
    compact_every: int | None = 50
    fold_at_end: bool = False
    writer: str | None = None
    report_landing: bool = False

    def named(self, writer: str) -> StreamOptions:
        """Return a copy that uses ``writer`` as the writer ID unless one is already set."""
        return replace(self, writer=self.writer or writer)


@dataclass(frozen=True)
class Job:
    """The running queries of a streaming job, with the main query first."""

    name: str
    queries: Sequence[StreamingQuery]
    to_fold: Sequence[VersionedTable] = ()

    def wait(self) -> None:
        """Block until the job terminates. If a query fails, stop the others and raise its error."""
        wait_for_all(self)

    def ended_within(self, seconds: float) -> bool:
        """Wait up to ``seconds`` per query and return whether all terminated; raise on failure."""
        terminated = [query.awaitTermination(seconds) for query in self.queries]
        return all(terminated)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def wait_for_all(*jobs: Job) -> None:
    """Block until all jobs terminate. If one fails, stop the others and raise its error."""
    running = jobs
    try:
        while running:
            running = [job for job in running if not job.ended_within(1)]
    finally:
        for job in running:
            job.stop()
    for job in jobs:
        for table in job.to_fold:
            table.fold(job.name)


def require_finished(spark: SparkSession, checkpoint: str) -> None:
    """Raise if the checkpoint has a batch that was started but not committed."""
    started, committed = (
        set((SharedPath(spark, checkpoint) / log).names())
        for log in ("offsets", "commits")
    )
    if started and max(started, key=int) not in committed:
        raise RuntimeError(
            f"the job of {checkpoint} is amid a batch; let it finish first"
        )


def start_batch_processing(
    feed: Feed,
    options: StreamOptions,
    transform: Transform,
    handler: BatchHandler,
    tables: Sequence[OutputTable],
) -> Job:
    """Apply the row-wise ``transform`` to accepted rows and pass each micro-batch to ``handler``.

    ``tables`` lists the tables that ``handler`` writes, with the main output first. The same
    query quarantines rejected input, so the feed is read and parsed only once.
    """
    feed = _with_landing_metrics(feed, options)
    quarantine = feed.quarantine

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with shuffles_for(batch_df):
            handler(batch_df, batch)

    if quarantine is None:
        return _build_job(
            options,
            [_start_query(transform(feed.rows), options, process_batch, tables)],
            tables,
        )

    def process_with_quarantine(validated_df: DataFrame, batch: Batch) -> None:
        with shuffles_for(validated_df), cached(validated_df):
            quarantine.table.append(quarantine.pick(validated_df), batch)
            handler(transform(verdicts.accepted(validated_df)), batch)

    query = _start_query(
        feed.rows, options, process_with_quarantine, [*tables, quarantine.table]
    )
    return _build_job(options, [query], tables)


def start_aggregation(
    feed: Feed,
    options: StreamOptions,
    aggregate: Transform,
    output_mode: str,
    handler: BatchHandler,
    sink: OutputTable | Topic,
) -> Job:
    """Start a streaming aggregation of the feed's accepted rows, written to the sink by ``handler``.

    Rejected input cannot pass through an aggregation, so a second query quarantines it.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not isinstance(sink, VersionedTable) and sink.has(batch):
            # The sink skips a batch it has already written, but Spark only saves state when the
            # batch is evaluated, so force evaluation with a no-op write.
            batch_df.write.format("noop").mode("append").save()
        handler(batch_df, batch)

    aggregated_df = aggregate(_with_landing_metrics(feed, options).accepted)
    tables = [sink] if isinstance(sink, OutputTable) else []
    query = _start_query(aggregated_df, options, process_batch, tables, output_mode)
    return _build_job(options, [query, *start_quarantine(feed, options)], tables)


def start_quarantine(
    feed: Feed, options: StreamOptions, name: str = "quarantine"
) -> list[StreamingQuery]:
    """Start a query that writes only the feed's rejected input, if the feed has a quarantine."""
    quarantine = feed.quarantine
    if quarantine is None:
        return []

    def write_rejected(validated_df: DataFrame, batch: Batch) -> None:
        with cached(validated_df):
            quarantine.table.append(quarantine.pick(validated_df), batch)

    query_options = replace(
        options, checkpoint=f"{options.checkpoint}/{name}", console=False
    )
    return [_start_query(feed.rows, query_options, write_rejected, [quarantine.table])]


def _build_job(
    options: StreamOptions,
    queries: Sequence[StreamingQuery],
    tables: Sequence[OutputTable],
) -> Job:
    versioned_tables = [
        table for table in tables[:1] if isinstance(table, VersionedTable)
    ]
    return Job(options.writer, queries, versioned_tables if options.fold_at_end else ())


def _identify_batch(spark: SparkSession, options: StreamOptions, number: int) -> Batch:
    """Identify a batch by its timestamp in the offset log, which is stable across replays.

    The batch number is not sufficient because numbering restarts with a new checkpoint.
    """
    offset_log = (
        SharedPath(spark, options.checkpoint) / "offsets" / str(number)
    ).read_text()
    batch_timestamp_ms = json.loads(offset_log.splitlines()[1])["batchTimestampMs"]
    return Batch(options.writer, 1000 * batch_timestamp_ms, number)


def _keep_up(output: OutputTable, batch: Batch) -> None:
    """Compact a table's small files, or fold the date partitions that this batch did not write."""
    is_kpi_table = set(output.schema.names) == set(KPI_TABLE_SCHEMA.names)
    if isinstance(output, Table):
        if output.partition_by and not is_kpi_table:
            compact(output)
    elif not is_kpi_table:
        partitions = output.log.table.partitions()
        active_dates = partitions.filter(batch_filter(batch)).select(LOG_DATE)
        inactive_dates = (
            partitions.filter(earlier_batches_filter(batch))
            .select(LOG_DATE)
            .subtract(active_dates)
            .dropna()
        )
        is_inactive = F.col(LOG_DATE).isin([day for (day,) in inactive_dates.collect()])
        output.fold(batch.writer, is_inactive | F.isnull(LOG_DATE), batch)


def _with_landing_metrics(feed: Feed, options: StreamOptions) -> Feed:
    if not options.report_landing or "landed_at" not in feed.rows.columns:
        return feed
    landed_ms = F.unix_millis("landed_at")
    metrics = F.min(landed_ms).alias("oldest_ms"), F.max(landed_ms).alias("newest_ms")
    files = F.to_json(F.collect_set("file")).alias("files")
    return replace(feed, rows=feed.rows.observe(LANDING_OBSERVATION, *metrics, files))


def _start_query(
    stream_df: DataFrame,
    options: StreamOptions,
    handler: BatchHandler,
    tables: Sequence[OutputTable],
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, number: int) -> None:
        batch = _identify_batch(stream_df.sparkSession, options, number)
        # Stateful streams disable adaptive query execution (AQE). Only the stateful operators
        # need it off, and the handler's joins and writes rely on it to split skewed partitions.
        enable_aqe = setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        )
        # The handler reads its tables in the session that started the stream.
        with enable_aqe, small_tasks(stream_df.sparkSession):
            handler(batch_df, batch)
        if options.console and tables:
            tables[0].written_by(batch).show(truncate=False)
        if options.compact_every and (number + 1) % options.compact_every == 0:
            for table in tables:
                _keep_up(table, batch)

    trigger_args = (
        {"processingTime": options.trigger}
        if options.trigger
        else {"availableNow": True}
    )
    with tuned(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", options.checkpoint)
            .trigger(**trigger_args)
            .foreachBatch(process_batch)
            .start()
        )
