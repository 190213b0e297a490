"""Hadoop file system paths and scratch space on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from countermill.session import is_local, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def unique_name() -> str:
    """Generate a short random name for a directory, database or run."""
    return uuid4().hex[:16]


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system accessible to Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes, keyed by name; empty if the directory is missing."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def total_size(self) -> int:
        """Return the size in bytes of the file or directory tree, or 0 if it is missing."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def files(self) -> list[str]:
        """List non-hidden files recursively, as paths relative to this directory."""
        if not self.exists():
            return []
        files_df = self.spark.read.load(
            self.uri, "binaryFile", recursiveFileLookup=True
        )
        return [
            SharedPath(self.spark, unquote(uri)).below(self)
            for uri in files_df.inputFiles()
        ]

    def below(self, base_dir: SharedPath) -> str:
        """Return this path relative to its ancestor ``base_dir``. Both must be absolute."""
        child_path, base_path = (
            re.sub(r"^\w+:(//[^/]*)?", "", path.uri) for path in (self, base_dir)
        )
        return str(PurePosixPath(child_path).relative_to(base_path))

    def make_folder(self) -> SharedPath:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def move_to(self, target: SharedPath) -> None:
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial file."""
        temp_file = SharedPath(
            self.spark, f"{self.uri.rpartition('/')[0]}/_{unique_name()}"
        )
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.uri)
        return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="countermill-"))
        root = context.getCheckpointDir()
    return SharedPath(spark, root) / "countermill" / f"{purpose}-{unique_name()}"


def write_parquet(rows: DataFrame, output_dir: SharedPath) -> None:
    """Write an intermediate result to a new directory and clean up its shuffle files immediately."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _FORCE_SKEW_JOIN_CONF, "true"
    ):
        rows.write.parquet(output_dir.uri, mode="errorifexists")


class ScratchSpace:
    """Context manager that stores intermediate tables on shared storage and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[SharedPath] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self.clear()

    def adopt(self, scratch_dir: SharedPath) -> None:
        """Register a caller-created scratch directory for cleanup."""
        self._folders.append(scratch_dir)

    def clear(self) -> None:
        """Delete all registered scratch directories."""
        while self._folders:
            fs, path = self._folders.pop()._resolve()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to a new scratch directory and read it back.

        This truncates the lineage in a way that survives executor loss, and gives the
        optimizer accurate size statistics.
        """
        spark = rows.sparkSession
        scratch_dir = scratch_folder(spark, "rows")
        write_parquet(rows, scratch_dir)
        self._folders.append(scratch_dir)
        fs, path = scratch_dir._resolve()
        fs.deleteOnExit(path)
        return spark.read.schema(rows.schema).parquet(scratch_dir.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Store the rows on shared storage until the application exits; see ``ScratchSpace.store``."""
    return ScratchSpace().store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block to avoid recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
