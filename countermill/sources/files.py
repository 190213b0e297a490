"""Batch and streaming readers for feed and lookup table files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from countermill.schemas import ARRIVAL_SCHEMA, build_schema
from countermill.session import read_with_small_splits, require_utc
from countermill.sources import verdicts
from countermill.sources.csv_lines import LineFormat, validate_lines
from countermill.storage import SharedPath

FILE_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class FileSource:
    """The landing location of a feed's files.

    Rows read from it include ``file_id``, ``arrived_at`` and ``landed_at`` (the file modification
    time). Parquet files already contain the first two. For CSV files, ``file_id`` is a hash of the
    file path and ``arrived_at`` equals ``landed_at``.

    Attributes:
        path: a directory, read recursively, or a single file.
        file_format: ``"csv"`` for raw files, with or without a header, or ``"parquet"``.
        files_per_batch: maximum number of files per micro-batch, oldest first; unlimited by default.
    """

    path: str
    file_format: str = "csv"
    files_per_batch: int | None = None

    def __post_init__(self):
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"the file format is one of {FILE_FORMATS}, not {self.file_format!r}"
            )

    @property
    def is_raw(self) -> bool:
        return self.file_format == "csv"

    def read(
        self,
        spark: SparkSession,
        line_format: LineFormat,
        files: list[str] | None = None,
    ) -> DataFrame:
        """Read valid rows from all existing counter or KPI files, or from ``files`` if given."""
        df = self._open(
            spark, lambda session: session.read, files or self.path, line_format
        )
        return verdicts.accepted(df) if self.is_raw else df

    def watch(self, spark: SparkSession, line_format: LineFormat) -> DataFrame:
        """Stream counter or KPI files. Rows from raw files include a ``verdict`` column."""
        return self._open(spark, self._stream_reader, self._pattern(spark), line_format)

    def watch_unchecked(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream files of any schema. CSV files need a header, and malformed fields become null."""
        reader = self._stream_reader(spark).options(
            header=True, recursiveFileLookup=True
        )
        return reader.load(self._pattern(spark), self.file_format, schema)

    def _open(
        self,
        spark: SparkSession,
        reader_factory: Callable[[SparkSession], DataFrameReader | DataStreamReader],
        path: str | list[str],
        line_format: LineFormat,
    ) -> DataFrame:
        def scan(session: SparkSession) -> DataFrame:
            return self._load(reader_factory(require_utc(session)), path, line_format)

        return scan(spark) if self.is_raw else read_with_small_splits(spark, scan)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str | list[str],
        line_format: LineFormat,
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        modified_at = F.col("_metadata.file_modification_time")
        if not self.is_raw:
            df = reader.schema(build_schema(ARRIVAL_SCHEMA, line_format.fields)).load(
                path, "parquet"
            )
            return df.withColumns(
                {"file": F.col("_metadata.file_path"), "landed_at": modified_at}
            )
        lines_df = reader.text(path).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.xxhash64("_metadata.file_path").alias("file_id"),
            modified_at.alias("arrived_at"),
            modified_at.alias("landed_at"),
        )
        return validate_lines(lines_df, line_format)

    def _stream_reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = require_utc(spark).readStream.option("maxFileAge", "1000000d")
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def _pattern(self, spark: SparkSession) -> str:
        """Return the path for a file stream, which only accepts a single file as a glob pattern."""
        if not SharedPath(spark, self.path).is_file():
            return self.path
        parent_dir, separator, file_name = self.path.rpartition("/")
        return f"{parent_dir}{separator}{{{file_name}}}"


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup table as Parquet if the path ends in ``.parquet``, otherwise as CSV with a header."""
    reader = require_utc(spark).read
    if path.rstrip("/").endswith(".parquet"):
        return reader.schema(schema).parquet(path)
    # Use a null marker that never occurs in the data so quoted empty fields stay empty strings.
    raw_df = reader.csv(path, header=True, multiLine=True, nullValue="\0")
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
