"""A plain Parquet catalog table that other tools can also read and write.

Data files are prefixed with the name of the batch that wrote them. This is enough to identify each
row's writer, so the table needs no library-specific column, partition or view.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from countermill.functions.columns import conform_to_schema, sql_text
from countermill.operators.keyed import null_safe_join
from countermill.schemas import KPI_PARTITION_COLUMNS, KPI_TABLE_SCHEMA
from countermill.sinks.batch import Batch
from countermill.sinks.lookup import KeyLookup, sort_partitions_by_time
from countermill.storage import ScratchSpace, SharedPath, unique_name

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

FILE_WRITER_SQL = "substring_index(_metadata.file_name, '-', 1)"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEXT_PLACEHOLDER = "__TEXT__"
_PARTITIONS_PER_STATEMENT = 500


class Table:
    """A table with exactly-once appends and overwrites that preserve other writers' rows."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {quote_identifier(name)} AS JSON").first()[0]
        )
        storage_format = f"{metadata.get('provider')} {metadata.get('serde_library')}"
        if "parquet" not in storage_format.lower() or "num_buckets" in metadata:
            raise ValueError(f"{name} is not a Parquet table without buckets")
        self.schema = spark.table(quote_identifier(name)).schema
        self.partition_by: list[str] = metadata.get("partition_columns", [])
        self.folder = SharedPath(spark, metadata["location"])
        self._is_managed = metadata["type"] == "MANAGED"
        self._last_staged = ScratchSpace()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Open ``[database.]name``, creating it if needed. Raise if its schema or partitioning differs.

        A session without a metastore loses its table definitions when it ends. If the table's
        directory already exists, its files are registered again.
        """
        table_dir = default_location(spark, name)
        is_new = not spark.catalog.tableExists(quote_identifier(name))
        needs_recovery = is_new and table_dir.exists()
        if is_new:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({schema.toNullable().toDDL()})"
                " USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
                + (
                    f" PARTITIONED BY ({', '.join(partition_by)})"
                    if partition_by
                    else ""
                )
                + (f" LOCATION {sql_text(table_dir.uri)}" if needs_recovery else "")
            )
        table = cls(spark, name)
        actual, expected = (
            {field.simpleString() for field in fields}
            for fields in (table.schema, schema)
        )
        if actual != expected or table.partition_by != list(partition_by):
            raise ValueError(
                f"{name} has other columns or partitions than {schema.simpleString()}"
                f" by {list(partition_by)}"
            )
        if needs_recovery and partition_by:
            table._register(table._files_below(table.folder))
        return table

    def read(self) -> DataFrame:
        return self.spark.table(quote_identifier(self.name))

    def written_by(self, batch: Batch) -> DataFrame:
        """Return the rows the batch added. Valid until their partitions are rewritten."""
        return self.read().filter(
            F.col("_metadata.file_name").startswith(f"{batch.name}-")
        )

    def partitions(self) -> DataFrame:
        """Return the values of each partition registered in the catalog."""
        spec = F.str_to_map(F.col("partition"), F.lit("/"), F.lit("="))

        def parse_value(name: str) -> Column:
            escaped = F.replace(spec[name], F.lit("+"), F.lit("%2B"))
            decoded = F.when(
                spec[name] != _HIVE_DEFAULT_PARTITION, F.url_decode(escaped)
            )
            return decoded.cast(self.schema[name].dataType).alias(name)

        paths_df = self.spark.sql(f"SHOW PARTITIONS {quote_identifier(self.name)}")
        return paths_df.coalesce(1).select(*map(parse_value, self.partition_by))

    def location(self, partition: Partition) -> SharedPath | None:
        """Return a partition's directory from the catalog, or None if it is not registered."""
        if not self.partition_by:
            return self.folder
        values = [
            _HIVE_DEFAULT_PARTITION if value is None else value for value in partition
        ]
        matches = self._list_partitions(dict(zip(self.partition_by, values)))
        if matches.isEmpty():
            return None
        return SharedPath(self.spark, unquote(matches.head().location().toString()))

    def is_empty(self) -> bool:
        """Return whether the table is definitely empty. Avoids listing a populated table's partitions."""
        if self.folder.names():
            return False
        return not self.partition_by or self._list_partitions({}).isEmpty()

    def has(self, batch: Batch) -> bool:
        """Return whether this batch, its writer's latest, is already staged and needs no recomputation."""
        return (self.folder / "_staging" / batch.name).exists()

    def append(self, rows: DataFrame, batch: Batch, arranged: bool = False) -> None:
        """Append rows by writing to a hidden staging directory and moving its files into the table.

        A replayed batch finds that directory and moves only the remaining files. The directory is
        deleted when the next batch starts, since a stream only replays its last batch. If
        ``arranged`` is true, the rows are written without repartitioning.
        """
        staging_dir = self.folder / "_staging" / batch.name
        if staging_dir.exists():
            self._move_in(staging_dir, self._files_below(staging_dir))
            return
        self._last_staged.clear()
        temp_dir = self.folder / "_staging" / unique_name()
        self._writer(rows if arranged else self._arrange(rows), batch).parquet(
            temp_dir.uri
        )
        files = self._files_below(temp_dir)
        self._keep_stood_in_texts(rows, files)
        temp_dir.move_to(staging_dir)
        self._move_in(staging_dir, files)
        self._last_staged.adopt(staging_dir)

    def append_new(
        self, rows: DataFrame, batch: Batch, on: Sequence[str], near: DataFrame
    ) -> None:
        """Append only rows whose key (the ``on`` columns) this writer has not already stored.

        ``near`` is used to prune the scan of existing data. It is cheaper to compute than ``rows``
        and covers the same partitions and times.
        """
        if not self.is_empty():
            lookup = KeyLookup(
                near.select(*(name for name in on if name in near.columns))
            )
            existing_df = lookup.narrow(
                self.read().filter(f"{FILE_WRITER_SQL} = '{batch.writer}'")
            )
            rows = null_safe_join(
                conform_to_schema(rows, self.schema),
                existing_df.select(*on),
                on,
                "left_anti",
            )
        self.append(rows, batch)

    def replace(
        self, rows: DataFrame, batch: Batch, scope_df: DataFrame, arranged: bool = False
    ) -> None:
        """Idempotently overwrite this writer's rows in the partitions selected by ``scope_df``.

        ``scope_df`` holds a subset of the partition columns and must cover all of ``rows``. If the
        writer has no rows there yet, this is an append. Otherwise it is a dynamic partition
        overwrite, during which other writers' files are moved to a backup directory and no other
        process may write to those partitions. If ``arranged`` is true, the rows are written without
        repartitioning.
        """
        backup_dir = self.folder / "_aside" / batch.writer
        self._move_in(backup_dir, self._files_below(backup_dir))
        affected_df = null_safe_join(
            self.partitions(), scope_df.distinct(), scope_df.columns, "left_semi"
        )
        locations = {
            partition: self.location(partition)
            for partition in collect_partitions(affected_df)
        }
        file_names = {
            partition: location.names() for partition, location in locations.items()
        }
        prefix = f"{batch.writer}-"
        writer_partitions = {
            key
            for key, files in file_names.items()
            if any(f.startswith(prefix) for f in files)
        }
        if not writer_partitions:
            self.append(rows, batch, arranged)
            return

        paths = {
            partition: location.below(self.folder)
            for partition, location in locations.items()
        }
        output_paths = {
            self._partition_of(path): path for path in self._folders_for(rows)
        }
        if any(
            paths.get(partition, path) != path
            for partition, path in output_paths.items()
        ):
            raise ValueError(
                f"{self.name} has partitions in folders that Spark cannot overwrite"
            )
        self._keep_stood_in_texts(rows, output_paths.values())
        self._register(output_paths.values())
        try:
            for partition, files in file_names.items():
                for name in (name for name in files if not name.startswith(prefix)):
                    (locations[partition] / name).move_to(
                        backup_dir / paths[partition] / name
                    )
            writer = self._writer(rows if arranged else self._arrange(rows), batch)
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.folder.uri, "overwrite"
            )
            self.drop(writer_partitions - output_paths.keys())
        finally:
            self._move_in(backup_dir, self._files_below(backup_dir))

    def restore(self) -> None:
        """Restore files backed up by interrupted overwrites. Do not call while an overwrite is running."""
        for writer in (self.folder / "_aside").names():
            backup_dir = self.folder / "_aside" / writer
            self._move_in(backup_dir, self._files_below(backup_dir))

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions in the given order."""
        clauses = list(map(self._clause, partitions))
        if not self._is_managed:
            # Truncate first: external partitions keep their files when dropped, and a later batch
            # would make them visible again.
            nulls = ", ".join(["NULL"] * (len(self.schema) - len(self.partition_by)))
            for clause in clauses:
                self.spark.sql(
                    f"INSERT OVERWRITE {quote_identifier(self.name)} {clause} SELECT {nulls} WHERE false"
                )
        self._alter("DROP IF EXISTS", ", ", clauses)

    @cached_property
    def _list_partitions(self) -> Callable:
        """Partition lookup via the JVM catalog API. SQL would need one statement per partition location."""
        jvm = self.spark._jvm
        state = self.spark._jsparkSession.sessionState()
        catalog = state.catalog()
        table_id = state.sqlParser().parseTableIdentifier(quote_identifier(self.name))
        scala_some = jvm.scala.Some
        to_scala_map = jvm.PythonUtils.toScalaMap
        return lambda spec: catalog.listPartitions(
            table_id, scala_some(to_scala_map(spec))
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance if partitioned by more than date: one file per small partition, many per skewed one."""
        rows = conform_to_schema(rows, self.schema)
        return (
            rows.hint("rebalance", *self.partition_by)
            if len(self.partition_by) > 1
            else rows
        )

    def _folder_names(self) -> dict[str, Column]:
        """Sanitize string partition values: null if empty, hashed if unsafe as a directory name."""
        return {
            name: F.when(
                F.col(name).rlike(r"^[ -~]{0,80}\z"), F.nullif(name, F.lit(""))
            ).otherwise(F.concat(F.lit(_TEXT_PLACEHOLDER), F.sha2(name, 256)))
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        }

    def _writer(self, rows: DataFrame, batch: Batch) -> DataFrameWriter:
        # Add missing columns after sorting, because even nulls take up space in the sort.
        required_columns = {*rows.columns, *self.partition_by}
        projected_df = conform_to_schema(
            rows,
            StructType(
                [field for field in self.schema if field.name in required_columns]
            ),
        )
        sorted_df = sort_partitions_by_time(
            projected_df.withColumns(self._folder_names()), self.partition_by
        )
        writer = conform_to_schema(sorted_df, self.schema).write.partitionBy(
            *self.partition_by
        )
        return writer.option("mapreduce.output.basename", batch.name)

    def _folders_for(self, rows: DataFrame) -> list[str]:
        """Return the partition paths the rows will be written to, relative to the table directory."""
        sanitized_df = conform_to_schema(rows, self.schema).withColumns(
            self._folder_names()
        )
        return [
            partition_path(self.spark, self.partition_by, partition)
            for partition in collect_partitions(
                sanitized_df.select(*self.partition_by).distinct()
            )
        ]

    def _keep_stood_in_texts(self, rows: DataFrame, paths: Iterable[str]) -> None:
        """Save the original values of hashed partition directory names, for catalog registration."""
        if any(f"={_TEXT_PLACEHOLDER}" in path for path in paths):
            for name, dir_name in self._folder_names().items():
                mapping_df = (
                    rows.filter(dir_name != F.col(name))
                    .select(dir_name, name)
                    .distinct()
                )
                for placeholder, value in mapping_df.toLocalIterator():
                    if not (self.folder / "_texts" / placeholder).exists():
                        (self.folder / "_texts" / placeholder).write_text(value)

    def _partition_of(self, path: str) -> Partition:
        def parse_value(segment: str) -> str | None:
            value = unquote(segment.partition("=")[2])
            value_file = self.folder / "_texts" / value
            if re.fullmatch(rf"{_TEXT_PLACEHOLDER}\w+", value) and value_file.exists():
                return value_file.read_text()
            return None if value == _HIVE_DEFAULT_PARTITION else value

        return tuple(parse_value(segment) for segment in path.split("/") if segment)

    def _files_below(self, root_dir: SharedPath) -> dict[str, list[str]]:
        """List data file names by partition path, under a directory with the table's layout."""
        files: dict[str, list[str]] = {}
        for file in root_dir.files():
            path, _, name = file.rpartition("/")
            files.setdefault(path, []).append(name)
        return files

    def _move_in(self, source_dir: SharedPath, files: dict[str, list[str]]) -> None:
        for path, target_dir in self._register(files).items():
            for name in files[path]:
                (source_dir / path / name).move_to(target_dir / name)
        self.spark.catalog.refreshTable(quote_identifier(self.name))

    def _register(self, paths: Iterable[str]) -> dict[str, SharedPath]:
        """Register missing partitions and return the catalog location for each path."""
        locations = {path: self.location(self._partition_of(path)) for path in paths}
        new_locations = {
            path: self.folder / path
            for path, location in locations.items()
            if location is None
        }
        clauses = [
            f"{self._clause(self._partition_of(path))} LOCATION {sql_text(location.uri)}"
            for path, location in new_locations.items()
        ]
        self._alter("ADD IF NOT EXISTS", " ", clauses)
        return locations | new_locations

    def _clause(self, partition: Partition) -> str:
        pairs = zip(self.partition_by, map(sql_text, partition))
        return (
            f"PARTITION ({', '.join(f'{name} = {literal}' for name, literal in pairs)})"
        )

    def _alter(self, action: str, separator: str, clauses: Sequence[str]) -> None:
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            chunk_sql = separator.join(
                clauses[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(self.name)} {action} {chunk_sql}"
            )


def get_or_create_kpi_table(spark: SparkSession, name: str) -> Table:
    """Open or create a KPI table: 23 columns, partitioned by network IDs, date and KPI."""
    return Table.create(spark, name, KPI_TABLE_SCHEMA, KPI_PARTITION_COLUMNS)


def collect_partitions(partitions_df: DataFrame) -> list[Partition]:
    """Collect the values of the partitions affected by an operation to the driver, as strings."""
    values_df = partitions_df.select(
        *(F.col(name).cast("string") for name in partitions_df.columns)
    )
    return list(map(tuple, values_df.collect()))


def partition_path(
    spark: SparkSession, columns: Sequence[str], partition: Partition
) -> str:
    """Return the path Spark writes a partition to, relative to the table directory."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return "/".join(map(catalog_utils.getPartitionPathString, columns, partition))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table is in the catalog or its directory remains from an earlier session."""
    return (
        spark.catalog.tableExists(quote_identifier(name))
        or default_location(spark, name).exists()
    )


def read_existing_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table of unknown schema from the catalog, falling back to its directory."""
    if spark.catalog.tableExists(quote_identifier(name)):
        return spark.table(quote_identifier(name))
    return spark.read.parquet(default_location(spark, name).uri)


def default_location(spark: SparkSession, name: str) -> SharedPath:
    database_name, _, table_name = name.rpartition(".")
    database = spark.catalog.getDatabase(
        database_name or spark.catalog.currentDatabase()
    )
    return SharedPath(spark, database.locationUri) / table_name.lower()


def quote_identifier(name: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise ValueError(
            f"a table name has the form 'table' or 'database.table': {name!r}"
        )
    return ".".join(f"`{part}`" for part in name.split("."))
