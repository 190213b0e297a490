"""Compact the small files created by incremental appends into fewer, larger files."""

import math
import re
from collections import defaultdict
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.operators.keyed import null_safe_join
from countermill.sinks.batch import Batch
from countermill.sinks.lookup import KeyLookup, get_date_column
from countermill.sinks.table import (
    FILE_WRITER_SQL,
    Partition,
    Table,
    get_or_create_kpi_table,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_PARTITIONS_PER_PASS = 5_000
# This library's file names start with a writer and a version. Spark's own match the same pattern.
_FILE_NAME_PATTERN = re.compile(r"([^\W_]\w*)-(\d+)-.*", re.ASCII)


def compact_table(spark: SparkSession, table: str, since: date | None = None) -> None:
    """Compact the KPI table's small files without changing its rows."""
    kpi_table = get_or_create_kpi_table(spark, table)
    compact(
        kpi_table,
        (
            None
            if since is None
            else get_date_column(kpi_table.partition_by) >= F.lit(since)
        ),
    )


def compact(
    table: Table,
    partition_filter: Column | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each writer's files in the selected partitions where this reduces the file count.

    Uses a dynamic partition overwrite, which commits only after all new files are written, so an
    interrupted run is safe to retry. There must be no concurrent writes to those partitions.
    """
    table.restore()
    partitions_df = (
        table.partitions()
        if partition_filter is None
        else table.partitions().filter(partition_filter)
    )
    values_df = partitions_df.select(
        *(F.col(name).cast("string") for name in partitions_df.columns)
    )
    partition_iter = map(tuple, values_df.toLocalIterator())
    while partitions := list(islice(partition_iter, _PARTITIONS_PER_PASS)):
        for writer, target_counts in _plan_target_file_counts(
            table, partitions, target_bytes
        ).items():
            _rewrite_partitions(table, writer, target_counts)


def count_files(table: Table, count_column: str) -> DataFrame:
    """Return each partition's data file count as ``count_column``, using directory listings."""
    values_df = table.partitions().select(
        *(F.col(key).cast("string") for key in table.partition_by)
    )
    counts = {
        key: len(table.location(key).names())
        for key in map(tuple, values_df.toLocalIterator())
    }
    return _build_partition_counts_df(table, count_column, counts)


def _plan_target_file_counts(
    table: Table, partitions: list[Partition], target_bytes: int
) -> dict[str, dict[Partition, int]]:
    """Return target file counts by writer and partition, where the current count is higher."""
    target_counts: dict[str, dict[Partition, int]] = defaultdict(dict)
    for partition in partitions:
        sizes_by_writer = defaultdict(list)
        for name, size in table.location(partition).sizes().items():
            if match := _FILE_NAME_PATTERN.fullmatch(name):
                sizes_by_writer[match[1]].append(size)
        for writer, file_sizes in sizes_by_writer.items():
            n_files = math.ceil(sum(file_sizes) / target_bytes)
            if n_files < len(file_sizes):
                target_counts[writer][partition] = n_files
    return target_counts


def _rewrite_partitions(
    table: Table, writer: str, target_counts: dict[Partition, int]
) -> None:
    plan_df = _build_partition_counts_df(table, "n_files", target_counts)
    partitions_df = plan_df.select(*table.partition_by)
    # Distribute rows by file path and row index, since duplicate rows would skew a content hash.
    source_df = (
        table.read()
        .filter(f"{FILE_WRITER_SQL} = '{writer}'")
        .withColumn("place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    )
    n_tasks = table.spark.sparkContext.defaultParallelism + sum(
        n for n in target_counts.values() if n > 1
    )
    repartitioned_df = null_safe_join(
        KeyLookup(partitions_df).narrow(source_df),
        F.broadcast(plan_df),
        table.partition_by,
    ).repartition(n_tasks, *table.partition_by, F.pmod("place", "n_files"))
    table.replace(repartitioned_df, Batch(writer), partitions_df, arranged=True)


def _build_partition_counts_df(
    table: Table, count_column: str, counts: dict[Partition, int]
) -> DataFrame:
    columns = {
        key: pa.array([partition[i] for partition in counts], pa.string())
        for i, key in enumerate(table.partition_by)
    }
    columns[count_column] = pa.array(counts.values(), pa.int64())
    casts = {
        key: F.col(key).cast(table.schema[key].dataType) for key in table.partition_by
    }
    return table.spark.createDataFrame(pa.table(columns)).withColumns(casts)
