"""A log table partitioned by batch, so that a replayed batch overwrites its own partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countermill.functions.columns import conform_to_schema
from countermill.schemas import build_schema
from countermill.sinks.batch import Batch
from countermill.sinks.lookup import LOG_DATE, get_date_column, sort_partitions_by_time
from countermill.sinks.table import Table, collect_partitions, quote_identifier

LOG_PARTITION_SCHEMA = build_schema(f"writer string, batch bigint, {LOG_DATE} date")


class BatchLog:
    """A table partitioned by ``writer``, ``batch`` and each row's date."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.schema = schema
        self.table = Table.create(
            spark,
            name,
            build_schema(schema, LOG_PARTITION_SCHEMA),
            LOG_PARTITION_SCHEMA.names,
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write the batch's rows without listing the files or partitions of other batches."""
        dated_df = conform_to_schema(df, self.schema).withColumn(
            LOG_DATE, get_date_column(self.schema.names)
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {quote_identifier(self.table.name)}"
            f" PARTITION (writer = '{batch.writer}', batch = {batch.version}, {LOG_DATE})"
            " SELECT * FROM {rows}",
            rows=sort_partitions_by_time(dated_df, [LOG_DATE]),
        )
        # A streaming micro-batch has its own session, so refresh the table's session as well.
        self.table.spark.catalog.refreshTable(quote_identifier(self.table.name))

    def read(self, partition_filter: Column) -> DataFrame:
        """Read the partitions that match the filter."""
        return self.table.read().filter(partition_filter)

    def newest(self, partition_filter: Column) -> int | None:
        """Return the latest batch version among the matching partitions, from catalog metadata."""
        return (
            self.table.partitions()
            .filter(partition_filter)
            .agg(F.max("batch"))
            .first()[0]
        )

    def drop(self, partition_filter: Column) -> None:
        """Drop matching partitions oldest first, so an interruption cannot expose stale versions."""
        partitions = collect_partitions(
            self.table.partitions().filter(partition_filter)
        )
        self.table.drop(sorted(partitions, key=lambda partition: int(partition[1])))


def batch_filter(batch: Batch) -> Column:
    """Return a partition filter for the given batch."""
    return (F.col("writer") == batch.writer) & (F.col("batch") == batch.version)


def earlier_batches_filter(batch: Batch) -> Column:
    """Return a partition filter for earlier batches from the same writer."""
    return (F.col("writer") == batch.writer) & (F.col("batch") < batch.version)


def before_date_filter(cutoff_date: date) -> Column:
    """Return a partition filter for valid dates before ``cutoff_date``."""
    return F.col(LOG_DATE) < F.lit(cutoff_date)
