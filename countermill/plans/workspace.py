"""Isolated workspace for running streaming and maintenance jobs against an archive."""

import atexit
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.sources.archive import Archive
from countermill.sources.files import FileSource
from countermill.storage import scratch_folder, unique_name
from countermill.streaming.runner import StreamOptions


class Workspace(Archive):
    """An archive, with a new folder and a new database below ``spark.checkpoint.dir``.

    Results are read lazily from the workspace, so it outlives the call that filled it. The
    database is dropped by ``drop``, or else when the program ends while the session is running.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        # Jobs must write in the session that reads their tables, since it caches file listings.
        self._owner = spark
        self.home = scratch_folder(spark, "workspace")
        self.database = f"countermill_{unique_name()}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION ?", [self.place("tables")])
        atexit.register(self.drop)

    def drop(self) -> None:
        """Drop the workspace database and its tables."""
        atexit.unregister(self.drop)
        if self.spark.sparkContext._jsc is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    def place(self, name: str) -> str:
        """Return the URI of a directory in the workspace."""
        return (self.home / name).uri

    def table(self, name: str) -> str:
        """Return the database-qualified name of a workspace table."""
        return f"{self.database}.{name}"

    def result(self, name: str) -> DataFrame:
        """Read a workspace table by name through the catalog."""
        return self.spark.table(self.table(name))

    def options(self, job_name: str = "job", fold_at_end: bool = True) -> StreamOptions:
        """Return stream options for processing all available data with a per-job checkpoint."""
        return StreamOptions(
            self.place(f"checkpoints/{job_name}"), fold_at_end=fold_at_end
        )

    def backlog(self, table: str) -> FileSource:
        """Return a streaming source that reads an archived table in place."""
        return FileSource(self.path(table), "parquet")

    def landed_lines(self, table: str, condition: Column | str = "true") -> FileSource:
        """Write matching archived CSV lines unchanged to a landing directory and return its source."""
        landing_dir = self.place(table)
        self.read(table).filter(condition).select("line").write.mode("append").text(
            landing_dir
        )
        return FileSource(landing_dir)

    def deliveries(self, table: str) -> Iterator[FileSource]:
        """Yield the landing source after each daily delivery, or once if the table is empty."""
        source = None
        for _, source in self.dated_deliveries(self.read(table)):
            yield source
        if source is None:
            yield FileSource(self.place("landing"), "parquet")

    def dated_deliveries(self, df: DataFrame) -> Iterator[tuple[date, FileSource]]:
        """Replay archived rows by arrival date, yielding each date with the landing source.

        The rows are read once and staged. Each date partition is then moved to the landing directory.
        """
        staging_dir = self.home / "waiting"
        landing_dir = self.home / "landing"
        partition_cols = {
            "delivery": F.to_date("arrived_at"),
            "shift": F.floor(F.hour("arrived_at") / 4),
        }
        df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            staging_dir.uri
        )
        source = FileSource(landing_dir.make_folder().uri, "parquet")
        for name in staging_dir.names():
            (staging_dir / name).move_to(landing_dir / name)
            yield date.fromisoformat(name.partition("=")[2]), source
