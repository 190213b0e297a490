"""Read an archive: a directory with one Parquet file or subdirectory per feed and lookup table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from countermill import schemas
from countermill.session import (
    split_large_row_groups,
    read_with_small_splits,
    require_utc,
    get_session_for_input_size,
)
from countermill.storage import SharedPath

TABLE_SCHEMAS = {
    "counter_readings": schemas.COUNTER_READINGS_SCHEMA,
    "counter_lines": schemas.FILE_LINES_SCHEMA,
    "counter_sets": schemas.COUNTER_SETS_SCHEMA,
    "kpi_records": schemas.KPI_RECORDS_SCHEMA,
    "kpi_lines": schemas.FILE_LINES_SCHEMA,
    "kpi_limits": schemas.KPI_LIMITS_SCHEMA,
    "preagg_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "sightings": schemas.SIGHTINGS_SCHEMA,
    "network_elements": schemas.INVENTORY_SCHEMA,
    "formula_sheet": schemas.FORMULA_SHEET_SCHEMA,
    "formula_library": schemas.FORMULA_SHEET_SCHEMA,
    "formula_scripts": schemas.FORMULA_SCRIPTS_SCHEMA,
    "formula_edits": schemas.FORMULA_EDITS_SCHEMA,
}

# These tables compress to a few bytes per row on disk.
_DENSE_TABLES = ("counter_readings", "kpi_records")


class Archive:
    """Reads the tables of an archive with their declared schemas.

    For a large archive, DataFrames belong to a cloned session whose shuffles are sized for the
    feeds. The clone shares the caller's tables and cache, but not its temporary views.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = require_utc(spark)
        self.folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        def scan(session: SparkSession) -> DataFrame:
            return session.read.schema(TABLE_SCHEMAS[table_name]).parquet(
                self.path(table_name)
            )

        if table_name not in _DENSE_TABLES:
            return scan(self._owner)
        return read_with_small_splits(
            self._owner, lambda session: split_large_row_groups(scan(session))
        )

    @cached_property
    def _owner(self) -> SparkSession:
        """The session that runs all queries on the archive's tables."""
        feed_paths = (
            SharedPath(self.spark, self.path(table_name))
            for table_name in _DENSE_TABLES
        )
        return get_session_for_input_size(
            self.spark, sum(path.total_size() for path in feed_paths)
        )
