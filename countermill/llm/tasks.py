"""Run NumPy code over the partitions and groups of a DataFrame, in slices of bounded size."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countermill.storage import scratch_folder, unique_name

Columns = Mapping[str, object] | pa.RecordBatch

SLICE_SIZE = 2 * 1024 * 1024
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_DDL = "doc_id long, text_hash long"


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, the type used in all output schemas."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which distinguish documents with null or duplicate ids."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [doc_id(), F.xxhash64(text).alias("text_hash")]


def get_passthrough_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return all columns except ``text``, optionally restricted to the given rows."""
    passthrough = batch.drop_columns("text")
    passthrough = passthrough if row_indices is None else passthrough.take(row_indices)
    return dict(zip(passthrough.schema.names, passthrough.columns))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply a function to slices of whole rows and return its output columns as a DataFrame.

    Each slice holds about ``slice_size`` bytes or elements of the ``sized_by`` column, so task
    memory scales with the slice size and the largest row rather than the partition size.
    """
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, sized_by, slice_size):
                yield _columns_to_batch(func(batch_slice), arrow_schema)
                # Otherwise Arrow's allocator retains its peak memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through a row generator. Missing output columns are set to null."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            n_bytes += sum(map(sys.getsizeof, row.values()))
            if n_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized predicate on slices of texts. Other columns stay in the JVM."""
    _ship_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        slices = _iter_slices(pa.record_batch({"text": texts}), "text", SLICE_SIZE)
        return pa.array(
            np.concatenate([predicate(batch_slice["text"]) for batch_slice in slices])
        )

    return docs.where(predicate_udf(sanitize_text()))


def map_groups(
    groups: GroupedData, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(groups.session, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_columns_to_batch(func(_table_to_batch(group)), arrow_schema))

    return groups.applyInArrow(process_group, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each cogroup. Both sides must be bounded in size; either may be empty."""
    arrow_schema = _prepare_arrow_task(left.session, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        columns = func(_table_to_batch(left_group), _table_to_batch(right_group))
        return pa.table(_columns_to_batch(columns, arrow_schema))

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows, which Spark would coalesce into too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism), *keys
    )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an absolute path or unescaped Spark-style URI."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def _table_to_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table], schema=table.schema
    )


def _columns_to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns[name] for name in schema.names}, schema=schema
    )


def _iter_slices(
    batch: pa.RecordBatch, sized_by: str, slice_size: int
) -> Iterator[pa.RecordBatch]:
    column = batch[sized_by]
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_func(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_size
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return (batch.slice(start, count) for start, count in zip(starts, counts))


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they don't need it preinstalled."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_path = scratch_folder(spark, "code") / f"{package_dir.name}-{unique_name()}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
