"""Test batch replay, multiple writers, compaction, retention, backfill and crash recovery for tables."""

import os
import time
from datetime import date
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from countermill.maintenance import backfill
from countermill.maintenance.compaction import compact
from countermill.maintenance.retention import apply_retention, read_daily_history
from countermill.plans.kpi_loading import kpi_table_compaction
from countermill.schemas import (
    COUNTER_READINGS_SCHEMA,
    KPI_FILE_SCHEMA,
    KPI_PARTITION_COLUMNS,
    KPI_RECORDS_SCHEMA,
    KPI_TABLE_SCHEMA,
    build_schema,
)
from countermill.sinks.batch import Batch
from countermill.sinks.log import BatchLog
from countermill.sinks.table import Table, get_or_create_kpi_table
from countermill.sinks.versions import VersionedTable, get_versioned_kpi_table
from countermill.sources.files import FileSource
from countermill.sources.sheets import Edit, load_minute_formulas, read_sheet
from countermill.storage import SharedPath
from countermill.streaming.loader import start_kpi_loader
from countermill.streaming.statistics import WindowStatistics
from tests.support import (
    assert_same_rows,
    parse_utc,
    to_csv_line,
    failing,
    create_df,
    query_archive,
    make_counter_reading,
    make_kpi_record,
    collect_sorted_rows,
)

SCHEMA = build_schema("id int, amount int, day string")


def create_amounts_table(spark, table_name: str) -> VersionedTable:
    return VersionedTable(spark, table_name, SCHEMA, ["day"], ["day", "id"])


@pytest.fixture
def versioned(work) -> VersionedTable:
    return create_amounts_table(work.spark, work.table("amounts"))


@pytest.fixture
def table(versioned) -> Table:
    return versioned.table


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in records]
    )


def read_table_rows(table: Table | VersionedTable) -> list[tuple]:
    return collect_sorted_rows(table.read())


def files(table: Table, condition: str = "true") -> list[tuple]:
    return collect_sorted_rows(
        table.read().filter(condition).select("_metadata.file_path").distinct()
    )


def match_target_partition(partition_dir: str):
    return (
        lambda _, target: partition_dir in target.uri and "_staging" not in target.uri
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_batch_replay_is_idempotent(versioned, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "countermill.operators.keyed.MAX_BROADCAST_BYTES", broadcast_bytes
    )

    def sum_amounts(combined_df):
        return combined_df.groupBy("day", "id").agg(F.sum("amount").alias("amount"))

    first_batch = Batch("job")
    second_batch = Batch("job")
    versioned.merge(rows((1, 10, "mon"), (None, 10, None)), first_batch, sum_amounts)
    for _ in range(2):
        versioned.merge(rows((None, 20, None)), second_batch, sum_amounts)
    versioned.merge(rows((1, 10, "mon"), (None, 10, None)), first_batch, sum_amounts)
    assert read_table_rows(versioned) == [(1, 10, "mon"), (None, 30, None)]


def test_writers_with_overlapping_keys_are_isolated(versioned, table, rows):
    versioned.upsert(rows((1, 10, "mon")), Batch("one"))
    versioned.fold("one")
    rows((1, 40, "mon")).write.insertInto(table.name)
    for amount in (29, 30):
        table.append(rows((1, 20, "mon")), Batch("two"))
        table.replace(
            rows((1, amount, "mon")), Batch("three"), rows((0, 0, "mon")).select("day")
        )
    compact(table)
    versioned.upsert(rows((1, 12, "mon")), Batch("one"))
    expected = [(1, amount, "mon") for amount in (12, 20, 20, 30, 40)]
    assert read_table_rows(versioned) == expected
    versioned.fold("one")
    assert read_table_rows(table) == expected


def test_upsert_can_delete_all_rows_in_a_group(versioned, table, rows):
    versioned.upsert(rows((1, 10, "mon"), (1, 10, "tue")), Batch("job"))
    versioned.fold("job")
    unaffected_files = files(table, "day = 'tue'")
    versioned.upsert(
        rows(), Batch("job"), groups=rows((1, 0, "mon")).select("day", "id")
    )
    assert read_table_rows(versioned) == [(1, 10, "tue")]
    versioned.fold("job")
    assert files(table) == unaffected_files and versioned.log.table.read().isEmpty()


@pytest.mark.parametrize(
    ("owner", "step"), [(DataFrameWriter, "parquet"), (BatchLog, "drop")]
)
def test_interrupted_fold_can_be_retried(versioned, table, rows, owner, step):
    versioned.upsert(rows((1, 10, "mon"), (2, 10, "mon")), Batch("job"))
    versioned.fold("job")
    table.append(rows((1, 99, "mon")), Batch("other"))
    versioned.upsert(rows((1, 11, "mon"), (3, 11, "tue")), Batch("job"))
    expected = [(1, 11, "mon"), (1, 99, "mon"), (2, 10, "mon"), (3, 11, "tue")]
    with failing(owner, step):
        versioned.fold("job")
    assert read_table_rows(versioned) == expected
    versioned.fold("job")
    arrow_table = ds.dataset(
        table.folder.uri.removeprefix("file:"), partitioning="hive"
    ).to_table()
    assert (
        read_table_rows(table)
        == sorted(tuple(row.values()) for row in arrow_table.to_pylist())
        == expected
    )


def test_upsert_and_lookup_handle_extreme_timestamps(work):
    statistics_table = WindowStatistics(work.spark, work.table("statistics")).windows
    windows_df = work.spark.sql(
        """SELECT timestamp(text) AS window_start, date(text) AS window_date
        FROM VALUES ('0001-01-01'), ('1582-10-10 12:00'), ('9999-12-31 23:45') AS clocks(text)"""
    )
    for n_values in (1, 2):
        statistics_table.upsert(
            windows_df.withColumn("n_values", F.lit(n_values)), Batch("job")
        )
        statistics_table.fold("job")
    assert (
        collect_sorted_rows(
            statistics_table.matching(windows_df, Batch("job")), "n_values"
        )
        == [(2,)] * 3
    )


def test_table_is_recovered_from_storage_without_metastore(work, versioned, rows):
    def reopen_table(suffix: str) -> VersionedTable:
        database = work.database + suffix
        work.spark.sql(f"CREATE DATABASE {database} LOCATION ?", [work.place("tables")])
        return create_amounts_table(work.spark, f"{database}.amounts")

    day = "ü" * 300
    versioned.upsert(rows((1, 10, day), (2, 10, "gone")), Batch("job"))
    versioned.fold("job")
    versioned.upsert(rows((1, 11, day)), Batch("job"))
    reopened_table = reopen_table("_again")
    assert read_table_rows(reopened_table) == [(1, 11, day), (2, 10, "gone")]

    reopened_table.upsert(
        rows((1, 12, day)),
        Batch("job"),
        groups=rows((2, 0, "gone")).select("day", "id"),
    )
    reopened_table.fold("job")
    final_table = reopen_table("_later")
    assert (
        read_table_rows(final_table.table) == [(1, 12, day)]
        and final_table.log.table.read().isEmpty()
    )


@pytest.mark.parametrize(
    "definition",
    [
        "TABLE {} (id INT, day STRING) USING parquet PARTITIONED BY (day)",
        "TABLE {} (id INT, amount INT, day STRING) USING parquet",
        "TABLE {} (id INT, amount INT, day STRING) USING json PARTITIONED BY (day)",
        "VIEW {} AS SELECT 1 AS id, 1 AS amount, 'mon' AS day",
    ],
)
def test_create_rejects_incompatible_existing_table(work, definition):
    work.spark.sql("CREATE " + definition.format(work.table("theirs")))
    with pytest.raises(
        ValueError, match="other columns or partitions|not a Parquet table"
    ):
        Table.create(work.spark, work.table("theirs"), SCHEMA, ["day"])


def test_loader_appends_exactly_once_to_external_table(work, inbox, tmp_path):
    spark = work.spark
    table_name = work.table("theirs")
    spark.sql(
        f"CREATE TABLE {table_name} ({KPI_TABLE_SCHEMA.toDDL()}) USING parquet"
        f" PARTITIONED BY ({', '.join(KPI_PARTITION_COLUMNS)}) LOCATION '{tmp_path}/their table'"
    )
    spark.sql(
        f"ALTER TABLE {table_name} ADD PARTITION (core_id = 1, vendor_id = 11, ne_type_id = 101,"
        f" ne_date = '2024-02-27', kpi_id = 7) LOCATION '{tmp_path}/elsewhere'"
    )
    records = [make_kpi_record("2024-02-27", kpi_id, 1.0) for kpi_id in (7, 7, 8, 9)]
    create_df(spark, KPI_TABLE_SCHEMA, records[:1]).write.insertInto(table_name)
    existing_files = spark.table(table_name).inputFiles()
    records.append(make_kpi_record("2024-02-27", 7, 1.0, ne_date="x" * 300))
    (inbox / "kpis.csv").write_text(
        "\n".join(to_csv_line(KPI_FILE_SCHEMA, row) for row in records)
    )

    def run_loader():
        start_kpi_loader(
            spark, FileSource(str(inbox)), table_name, work.options()
        ).wait()

    with failing(SharedPath, "move_to", match_target_partition("kpi_id=8")):
        run_loader()
    with failing(Table, "append", lambda table, *_: table.name.endswith("_log")):
        run_loader()
    run_loader()
    (inbox / "old.csv").write_text(to_csv_line(KPI_FILE_SCHEMA, records[0]))
    os.utime(inbox / "old.csv", (0, time.time() - 30 * 86_400))
    for _ in range(2):
        run_loader()
    assert collect_sorted_rows(spark.table(table_name)) == collect_sorted_rows(
        create_df(spark, KPI_TABLE_SCHEMA, records + records[:2])
    )
    assert set(existing_files) < set(spark.table(table_name).inputFiles())
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 4


def test_writer_retains_only_latest_staging_dir(table, rows):
    for _ in range(3):
        table.append(rows((1, 10, "mon")), Batch("job"))
    assert (
        len(list(Path(table.folder.uri.removeprefix("file:"), "_staging").iterdir()))
        == 1
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(DataFrameWriter, "parquet"), (Table, "drop")]
)
def test_interrupted_compaction_can_be_retried(table, rows, owner, step):
    for batch in (Batch("job"), Batch("job")):
        table.append(
            rows((1, 10, "it's 50%+${x}/="), (1, 10, None), (1, 10, "x" * 300)), batch
        )
    original_rows = read_table_rows(table)
    with failing(owner, step):
        compact(table)
    compact(table)
    table.append(rows((1, 10, None)), batch)
    assert read_table_rows(table) == original_rows
    assert len(files(table)) == 3


def test_compaction_splits_duplicate_rows_across_files_and_does_not_recompact(
    spark, table
):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "1 AS id", "1 AS amount", "'mon' AS day"
    )
    table.append(duplicates_df, Batch("job"))
    partition_bytes = sum(table.location(("mon",)).sizes().values())
    compact(table, target_bytes=partition_bytes // 4)
    compacted_files = files(table)
    assert 1 < len(compacted_files) <= 5 and table.read().count() == 4000
    compact(table, target_bytes=partition_bytes // 8)
    assert files(table) == compacted_files


def test_compaction_preserves_rows_in_one_file_per_partition(spark, awkward_archive):
    result_df = kpi_table_compaction(spark, awkward_archive)
    _, expected = query_archive(
        awkward_archive,
        """SELECT core_id, vendor_id, ne_type_id, nullif(ne_date, ''), kpi_id, count(*),
            count(value) FILTER (isfinite(value)), avg(value) FILTER (isfinite(value)), 1
        FROM kpi_records GROUP BY ALL""",
    )
    assert_same_rows(collect_sorted_rows(result_df.drop("files_before")), expected)
    assert max(collect_sorted_rows(result_df, "files_before")) > (1,)


@pytest.mark.parametrize("step", ["append", "drop"])
def test_retention_aggregates_each_row_once_across_failures_and_reruns(work, step):
    kpi_table = get_or_create_kpi_table(work.spark, work.table("kpis"))
    records = [
        make_kpi_record(f"2024-02-{day}", 7, value)
        for day, value in [(27, 1), (27, 3), (28, 5)]
    ]
    kpi_table.append(
        create_df(work.spark, KPI_RECORDS_SCHEMA, records), Batch("loader")
    )
    recent_files = files(kpi_table, "ne_date = '2024-02-28'")
    with failing(Table, step):
        apply_retention(kpi_table, date(2024, 2, 28))
    for _ in range(2):
        apply_retention(kpi_table, date(2024, 2, 28))
    history = collect_sorted_rows(
        read_daily_history(kpi_table), "ne_date", "tier", "n_rows", "avg_value"
    )
    assert history == [
        ("2024-02-27", "summary", 2, 2.0),
        ("2024-02-28", "detail", 1, 5.0),
    ]
    assert files(kpi_table, "true") == recent_files


def test_backfill_and_formula_edits_are_idempotent_and_rewrite_only_affected_partitions(
    work, sheet
):
    spark = work.spark
    kpi_table = get_versioned_kpi_table(work.spark, work.table("kpis"))
    formulas = load_minute_formulas(read_sheet(spark, sheet))
    on_time_rows = [
        make_counter_reading("2024-02-27", 1, 6),
        make_counter_reading("2024-02-28", 1, 6),
    ]
    readings_df = create_df(
        spark,
        COUNTER_READINGS_SCHEMA,
        [*on_time_rows, make_counter_reading("2024-02-28", 2, 2, "2024-03-01")],
    )
    backfill.backfill_days(
        create_df(spark, COUNTER_READINGS_SCHEMA, on_time_rows), formulas, kpi_table
    )
    first_day_files = files(kpi_table.table, "ne_date = '2024-02-27'")

    for _ in range(2):
        backfill.backfill_days(
            readings_df, formulas, kpi_table, parse_utc("2024-03-01")
        )
    unedited_kpi_files = files(kpi_table.table, "kpi_id = 10")
    retirement_edit = Edit(1, parse_utc("2024-02-28"), 20, None)
    for _ in range(2):
        backfill.apply_formula_edits(
            readings_df, formulas, [retirement_edit], kpi_table
        )

    stored_rows = collect_sorted_rows(kpi_table.read(), "ne_date", "kpi_id", "value")
    assert stored_rows == [
        ("2024-02-27", 10, 6.0),
        ("2024-02-27", 20, None),
        ("2024-02-28", 10, 8.0),
    ]
    assert files(kpi_table.table, "ne_date = '2024-02-27'") == first_day_files
    assert files(kpi_table.table, "kpi_id = 10") == unedited_kpi_files
