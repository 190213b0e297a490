"""A merge-on-read table for streaming updates, built on a version log, a view and compaction.

Each batch appends the new content of every changed group to ``<name>_versions`` without rewriting
existing data. The view ``<name>_current`` exposes the latest content of every group. Compaction
(``fold``) moves settled dates from the log into the base table ``<name>``.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from countermill.functions.columns import conform_to_schema, null_safe_isin
from countermill.operators.keyed import aggregate_by, broadcast_if_small, null_safe_join
from countermill.schemas import (
    KPI_PARTITION_COLUMNS,
    KPI_TABLE_SCHEMA,
    OBJECT_MINUTE_KEY,
)
from countermill.session import small_tasks
from countermill.sinks.batch import Batch
from countermill.sinks.log import (
    LOG_PARTITION_SCHEMA,
    BatchLog,
    earlier_batches_filter,
    batch_filter,
)
from countermill.sinks.lookup import LOG_DATE, KeyLookup, get_date_column
from countermill.sinks.table import FILE_WRITER_SQL, Table, quote_identifier
from countermill.storage import cached

_VERSIONS_PER_TASK = 80_000


class VersionedTable:
    """A table upserted by the ``group`` key columns. Each writer replaces only its own rows."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        group_keys: Sequence[str],
    ):
        self.table = Table.create(spark, name, schema, partition_by)
        self.schema = self.table.schema
        self.group = list(group_keys)
        self._content = StructType(
            [field for field in self.schema if field.name not in group_keys]
        )
        key_schema = StructType([self.schema[key] for key in group_keys])
        self.log = BatchLog(
            spark, f"{name}_versions", key_schema.add("rows", ArrayType(self._content))
        )
        base_sql = (
            f"(SELECT *, {FILE_WRITER_SQL} AS writer FROM {quote_identifier(name)})"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quote_identifier(f'{name}_current')}"
            f" AS {self._current_sql(base_sql, quote_identifier(self.log.table.name))}"
        )

    def read(self) -> DataFrame:
        """Return the current rows of all writers."""
        return self.table.spark.table(quote_identifier(f"{self.table.name}_current"))

    def written_by(self, batch: Batch) -> DataFrame:
        """Return the rows the batch wrote. Valid until they are compacted."""
        versions_df = self.log.read(batch_filter(batch))
        return versions_df.select(*self.group, F.inline("rows")).select(
            *self.schema.names
        )

    def matching(
        self, keys_df: DataFrame, batch: Batch, date_filter: Column | None = None
    ) -> DataFrame:
        """Return the writer's rows, as of before the batch, that match a key on all key columns.

        If the keys have no date, pass a ``date_filter`` on ``log_date`` to avoid scanning all dates.
        """
        if self.table.is_empty() and self.log.table.is_empty():
            return self.table.read().limit(0)
        lookup, date_filter = KeyLookup(keys_df), (
            F.lit(True) if date_filter is None else date_filter
        )
        return self._current(
            batch, lambda rows: lookup.matching(rows.filter(date_filter))
        )

    def upsert(
        self, rows: DataFrame, batch: Batch, groups: DataFrame | None = None
    ) -> None:
        """Replace the content of each affected group with the given rows.

        Without ``groups``, each row is its own group. With ``groups``, a group may have multiple
        rows, and a listed group with no rows becomes empty.
        """
        row_struct = F.struct(*self._content.names).alias("row")
        rows = conform_to_schema(rows, self.schema).select(*self.group, row_struct)
        if groups is None:
            versions_df = rows.withColumn("rows", F.array("row"))
        else:
            combined_df = rows.unionByName(groups, allowMissingColumns=True)
            versions_df = aggregate_by(
                combined_df, self.group, F.collect_list("row").alias("rows")
            )
        self.log.write(versions_df, batch)

    def upsert_groups(self, groups: DataFrame, batch: Batch) -> None:
        """Like ``upsert``, but without a shuffle, for groups that already have a ``rows`` array.

        Columns that are constant within a group may be top-level columns instead of array fields.
        """
        nested_names = groups.schema["rows"].dataType.elementType.names

        def build_content_struct(row: Column) -> Column:
            names = self._content.names
            return F.struct(
                *(
                    row[name].alias(name) if name in nested_names else name
                    for name in names
                )
            )

        groups = conform_to_schema(
            groups, StructType([*self.schema, groups.schema["rows"]])
        )
        self.log.write(
            groups.withColumn("rows", F.transform("rows", build_content_struct)), batch
        )

    def merge(
        self, rows: DataFrame, batch: Batch, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Reduce new and existing rows to one row per group with ``merge_fn``, then upsert the result."""
        rows = conform_to_schema(rows, self.schema)
        existing_df = self.matching(rows.select(*self.group), batch)
        self.upsert(merge_fn(rows.unionByName(existing_df)), batch)

    def fold(
        self, writer: str, date_filter: Column | None = None, batch: Batch | None = None
    ) -> None:
        """Compact the selected ``log_date`` values into the base table and drop their versions.

        Only partitions that have versions are written. Compaction does not change the view's rows
        and can be retried if interrupted. A stream that compacts mid-batch passes that ``batch``,
        which stays in the log because it may still be replayed.
        """
        batch = batch or Batch(writer)
        date_filter = F.lit(True) if date_filter is None else date_filter
        log_filter = earlier_batches_filter(batch) & date_filter
        if self.log.newest(log_filter) is None:
            return
        columns = [name for name in self.table.partition_by if name in self.group]
        sizes_df = (
            self.log.read(log_filter)
            .groupBy(*columns)
            .agg(F.count("*").alias("n_versions"))
        )
        with small_tasks(self.table.spark), cached(sizes_df):
            scope_df = sizes_df.select(*columns)
            # Shuffle whole groups and explode them into rows only in the write task.
            groups = self._newest_versions(log_filter, sizes_df)
            rows = groups.select(*self.group, F.inline("rows")).select(
                *self.schema.names
            )
            if not self.table.is_empty():
                base_df = KeyLookup(scope_df).matching(self._folded(batch))
                changed_keys_df = self.log.read(log_filter).select(*self.group)
                unchanged_df = null_safe_join(
                    base_df, changed_keys_df, self.group, "left_anti"
                ).select(*self.schema.names)
                rows = rows.union(
                    self._by_partition(unchanged_df, self.table.partition_by)
                )
            self.table.replace(rows, batch, scope_df, arranged=True)
        self.log.drop(log_filter)

    def replace(
        self, rows: DataFrame, batch: Batch, scope_df: DataFrame, arranged: bool = False
    ) -> None:
        """Like ``Table.replace``, but compact the affected dates first so no version shadows a new row."""
        if self.log.newest(earlier_batches_filter(batch)) is not None:
            dates = (
                scope_df.select(get_date_column(scope_df.columns).cast("string"))
                .distinct()
                .collect()
            )
            self.fold(
                batch.writer,
                null_safe_isin(
                    LOG_PARTITION_SCHEMA[LOG_DATE], [date for (date,) in dates]
                ),
            )
        self.table.replace(rows, batch, scope_df, arranged)

    def _newest_versions(self, log_filter: Column, sizes_df: DataFrame) -> DataFrame:
        """Return each group's latest version from one writer's selected log partitions.

        A single shuffle both ranks the versions and distributes them to the write tasks.
        """
        versions_df = self.log.read(log_filter)
        batch_counts_df = (
            self.log.table.partitions().filter(log_filter).groupBy(LOG_DATE).count()
        )
        if batch_counts_df.filter("count > 1").isEmpty():
            return self._by_partition(versions_df, sizes_df.columns[:-1])
        keys = [F.xxhash64(*self.group), *self.group]
        if len(self.table.partition_by) > 1:
            versions_df = self._in_even_tasks(versions_df, sizes_df)
            keys = [*keys, "task"]
        window = Window.partitionBy(*keys).orderBy(F.desc("batch"))
        return versions_df.withColumn("age", F.rank().over(window)).filter("age = 1")

    def _in_even_tasks(self, versions_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
        """Assign each group to a ``task`` of bounded size that writes only a few table partitions.

        Large partitions are split into buckets by group hash. The buckets are ordered by partition,
        and each task gets an equal range of the cumulative version count.
        """
        columns = sizes_df.columns[:-1]
        n_cores = self.table.spark.sparkContext.defaultParallelism
        total_versions = sizes_df.agg(F.sum("n_versions")).first()[0] or 1
        n_tasks = max(math.ceil(total_versions / _VERSIONS_PER_TASK), n_cores)
        partition_offset = F.sum("n_versions").over(Window.orderBy(*columns)) - F.col(
            "n_versions"
        )
        n_buckets = F.ceil(F.col("n_versions") / _VERSIONS_PER_TASK)
        bucket_offset = (
            F.pmod(F.hash(*self.group), n_buckets) * F.col("n_versions") / n_buckets
        )
        task_id = (F.col("line_start") + bucket_offset) * n_tasks / total_versions
        offsets_df = broadcast_if_small(
            sizes_df.withColumn("line_start", partition_offset)
        )
        assigned_df = null_safe_join(versions_df, offsets_df, columns).withColumn(
            "task", task_id.cast("int")
        )
        return assigned_df.repartitionById(n_tasks, "task")

    def _by_partition(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Rebalance if partitioned by more than date: one task per small partition, many per skewed one."""
        return (
            rows.hint("rebalance", *columns)
            if len(self.table.partition_by) > 1
            else rows
        )

    def _folded(self, batch: Batch) -> DataFrame:
        base_df = self.table.read().withColumns(
            {"writer": F.expr(FILE_WRITER_SQL), LOG_DATE: get_date_column(self.group)}
        )
        return base_df.filter(F.col("writer") == batch.writer)

    def _current(
        self, batch: Batch, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return self.table.spark.sql(
            self._current_sql("{folded}", "{versions}"),
            folded=filter_fn(self._folded(batch)),
            versions=filter_fn(self.log.read(earlier_batches_filter(batch))),
        )

    def _current_sql(self, base_sql: str, versions_sql: str) -> str:
        columns = ", ".join(self.schema.names)
        keys = ["writer", *self.group]
        join_condition = " AND ".join(f"folded.{key} <=> newer.{key}" for key in keys)
        partition_clause = (
            f"PARTITION BY xxhash64({', '.join(keys)}), {', '.join(keys)}"
        )
        return f"""
            SELECT {columns} FROM {base_sql} folded LEFT ANTI JOIN {versions_sql} newer ON {join_condition}
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, rank() OVER ({partition_clause} ORDER BY batch DESC) AS age FROM {versions_sql})
            LATERAL VIEW inline(rows) content
            WHERE age = 1"""


def get_versioned_kpi_table(spark: SparkSession, name: str) -> VersionedTable:
    """Return a KPI table in which all KPIs for an object and minute are replaced together."""
    return VersionedTable(
        spark, name, KPI_TABLE_SCHEMA, KPI_PARTITION_COLUMNS, OBJECT_MINUTE_KEY
    )
