"""Plans for loading KPI records and maintaining the KPI table."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.functions.columns import conform_to_schema
from countermill.functions.times import nullify_empty_date
from countermill.maintenance.compaction import compact, count_files
from countermill.maintenance.retention import apply_retention, read_daily_history
from countermill.operators.keyed import null_safe_join
from countermill.operators.points import summarize_values
from countermill.plans.workspace import Workspace
from countermill.schemas import KPI_KEY, KPI_PARTITION_COLUMNS, KPI_TABLE_SCHEMA
from countermill.sinks.batch import Batch
from countermill.sinks.table import Table, get_or_create_kpi_table
from countermill.streaming import loader
from countermill.streaming.minute_kpis import start_minute_kpis
from countermill.streaming.runner import wait_for_all
from countermill.streaming.second_stage import start_window_kpis
from countermill.streaming.topics import open_topic


def kpi_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all KPI CSV files through the loader and return the KPI table."""
    workspace = Workspace(spark, data_dir)
    source = workspace.landed_lines("kpi_lines")
    loader.start_kpi_loader(
        spark, source, workspace.table("kpis"), workspace.options()
    ).wait()
    return workspace.result("kpis")


def kpi_load_existing_table(
    spark: SparkSession,
    data_dir: str,
    pause: datetime = datetime(2024, 2, 29, tzinfo=timezone.utc),
) -> DataFrame:
    """Populate a plain Parquet table by alternating direct KPI inserts with loader runs."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("kpis")
    is_before_pause = F.col("arrived_at") < F.lit(pause)
    spark.sql(
        f"CREATE TABLE {table} ({KPI_TABLE_SCHEMA.toDDL()})"
        f" USING parquet PARTITIONED BY ({', '.join(KPI_PARTITION_COLUMNS)})"
    )
    # A direct insert cannot create a partition directory for an overly long date string.
    is_insertable = F.isnull("ne_date") | (F.octet_length("ne_date") <= 80)
    for arrival_filter in (is_before_pause, ~is_before_pause):
        records = conform_to_schema(
            nullify_empty_date(workspace.read("kpi_records").filter(arrival_filter)),
            KPI_TABLE_SCHEMA,
        )
        records.filter(is_insertable).hint(
            "rebalance", *KPI_PARTITION_COLUMNS
        ).write.insertInto(table)
        Table(spark, table).append(records.filter(~is_insertable), Batch("records"))
        source = workspace.landed_lines("kpi_lines", arrival_filter)
        loader.start_kpi_loader(spark, source, table, workspace.options()).wait()
    return workspace.result("kpis")


def kpi_load_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily loads and return the loader's log of each batch's contents, timing and throughput."""
    workspace = Workspace(spark, data_dir)
    _load_daily_deliveries(workspace)
    return workspace.result("kpis_loader_log")


def kpi_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records as upserts and return the latest record per KPI, object and minute."""
    workspace = Workspace(spark, data_dir)
    source = workspace.backlog("kpi_records")
    loader.start_kpi_upserts(
        spark, source, workspace.table("kpis"), workspace.options()
    ).wait()
    return workspace.result("kpis").select(*KPI_KEY, "value", "arrived_at", "file_id")


def kpi_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a stream to the KPI table and a JSON topic, and summarize each sink per KPI and date."""
    workspace = Workspace(spark, data_dir)
    source = workspace.backlog("kpi_records")
    topic = workspace.place("topic")
    loader.start_kpi_fanout(
        spark, source, workspace.table("kpis"), topic, workspace.options()
    ).wait()
    table_df = workspace.result("kpis").withColumn("sink", F.lit("table"))
    topic_df = loader.decode_kpi_messages(open_topic(spark, topic).read())
    combined_df = table_df.unionByName(topic_df.withColumn("sink", F.lit("topic")))
    return summarize_values(combined_df, ["sink", "kpi_id", "ne_date"]).drop(
        "avg_value"
    )


def kpi_table_shared_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three concurrent writers against one KPI table and summarize it by partition."""
    workspace = Workspace(spark, data_dir)
    sheet = workspace.path("formula_sheet")
    table = workspace.table("kpis")
    readings = workspace.backlog("counter_readings")
    records = workspace.backlog("kpi_records")
    topic = workspace.path("preagg_messages")
    wait_for_all(
        start_minute_kpis(spark, readings, sheet, table, workspace.options("minutes")),
        loader.start_kpi_loader(spark, records, table, workspace.options("loader")),
        start_window_kpis(spark, topic, sheet, table, workspace.options("windows")),
    )
    return summarize_values(workspace.result("kpis"), KPI_PARTITION_COLUMNS).drop(
        "n_null", "avg_value"
    )


def kpi_partition_read(
    spark: SparkSession, data_dir: str, kpi_id: int = 7001, ne_date: str = "2024-02-29"
) -> DataFrame:
    """Load the KPI table and read one KPI for one day, listing and scanning only its partitions."""
    kpi_table = _bulk_load_kpis(Workspace(spark, data_dir))
    return kpi_table.read().filter(
        (F.col("kpi_id") == kpi_id) & (F.col("ne_date") == ne_date)
    )


def kpi_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the KPI table after daily loads and return per-partition summaries and file counts."""
    kpi_table = _load_daily_deliveries(Workspace(spark, data_dir))
    files_before = count_files(kpi_table, "files_before")
    compact(kpi_table)
    summary = summarize_values(kpi_table.read(), KPI_PARTITION_COLUMNS).drop(
        "n_null", "min_value", "max_value"
    )
    file_counts = null_safe_join(
        files_before, count_files(kpi_table, "files_after"), KPI_PARTITION_COLUMNS
    )
    return null_safe_join(summary, file_counts, KPI_PARTITION_COLUMNS)


def kpi_table_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 29)
) -> DataFrame:
    """Apply retention to the days before ``cutoff`` and return the summaries and remaining detail."""
    kpi_table = _bulk_load_kpis(Workspace(spark, data_dir))
    apply_retention(kpi_table, cutoff)
    return read_daily_history(kpi_table)


def _bulk_load_kpis(workspace: Workspace) -> Table:
    kpi_table = get_or_create_kpi_table(workspace.spark, workspace.table("kpis"))
    kpi_table.append(workspace.read("kpi_records"), Batch(loader.WRITER))
    return kpi_table


def _load_daily_deliveries(workspace: Workspace) -> Table:
    for source in workspace.deliveries("kpi_records"):
        loader.start_kpi_loader(
            workspace.spark, source, workspace.table("kpis"), workspace.options()
        ).wait()
    return get_or_create_kpi_table(workspace.spark, workspace.table("kpis"))
