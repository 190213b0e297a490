"""Test the streaming jobs' sources, sinks and failure recovery."""

import json
import time
from dataclasses import replace

import pytest

from countermill.plans import kpi_loading
from countermill.schemas import (
    COUNTER_FILE_SCHEMA,
    COUNTER_READINGS_SCHEMA,
    KPI_FILE_SCHEMA,
    KPI_RECORDS_SCHEMA,
)
from countermill.session import setting
from countermill.sinks.table import Table
from countermill.sources.files import FileSource
from countermill.streaming import loader, runner
from countermill.streaming.alarms import start_alarms
from countermill.streaming.statistics import start_window_statistics
from tests.support import (
    assert_same_rows,
    parse_utc,
    to_csv_line,
    failing,
    write_landing_file,
    query_archive,
    make_counter_reading,
    make_kpi_record,
    collect_sorted_rows,
)

NOON = "2024-02-27 12:00"


def write_counter_csv(path, *readings: dict) -> None:
    path.write_text(
        "".join(to_csv_line(COUNTER_FILE_SCHEMA, row) + "\n" for row in readings)
    )


def test_loader_quarantines_bad_lines_with_their_line_numbers(work, inbox):
    # The malformed lines are synthetic.
    lines = [",".join(KPI_FILE_SCHEMA.names)] + [
        to_csv_line(KPI_FILE_SCHEMA, make_kpi_record(NOON, 7, 1.5))
    ] * 200
    lines[5], lines[150] = "cut,off", to_csv_line(
        KPI_FILE_SCHEMA, make_kpi_record(NOON, 7, "high")
    )
    (inbox / "kpis.csv").write_text("\n".join(lines))
    source = FileSource(str(inbox))
    table_name = work.table("kpis")
    with setting(work.spark, "spark.sql.files.maxPartitionBytes", "2000"):
        for _ in range(2):
            loader.start_kpi_loader(
                work.spark, source, table_name, work.options()
            ).wait()
    assert work.result("kpis").count() == 198
    rejected_rows = collect_sorted_rows(
        work.result("kpis_rejected_lines"), "line_no", "reason", "bad_field"
    )
    assert rejected_rows == [(6, "structure", None), (151, "bad_number", "value")]
    assert collect_sorted_rows(
        work.result("kpis_loader_log"), "batch_no", "n_rows", "n_files"
    ) == [(0, 198, 1)]


def test_load_log_has_one_row_per_batch(spark, awkward_archive):
    log_rows = collect_sorted_rows(
        kpi_loading.kpi_load_batch_log(spark, awkward_archive)
    )
    _, expected = query_archive(
        awkward_archive,
        """SELECT row_number() OVER (ORDER BY day) - 1, day, count(*), count(DISTINCT file_id),
            count(DISTINCT (core_id, vendor_id, ne_type_id, nullif(ne_date, ''), kpi_id))
        FROM (SELECT *, arrived_at::DATE AS day FROM kpi_records) GROUP BY day""",
    )
    assert_same_rows([row[:5] for row in log_rows], expected)
    finish_times = [row[5] for row in log_rows]
    assert finish_times == sorted(finish_times) and all(row[6] >= 0 for row in log_rows)


def test_open_windows_recover_from_crash_between_write_and_checkpoint(work, inbox):
    source = FileSource(str(inbox), "parquet")
    options = replace(work.options(), compact_every=1)

    def run_job():
        start_window_statistics(
            work.spark, source, work.table("windows"), options
        ).wait()

    write_landing_file(
        inbox, COUNTER_READINGS_SCHEMA, [make_counter_reading(NOON, 1, 5)]
    )
    with failing(runner, "_keep_up"):
        run_job()
    write_landing_file(
        inbox, COUNTER_READINGS_SCHEMA, [make_counter_reading(NOON, 1, 7)]
    )
    run_job()
    assert collect_sorted_rows(
        work.result("windows"), "n_values", "sum_counter_value"
    ) == [(2, 12)]


def test_batches_without_breaches_clear_and_retract_alarm(work, inbox):
    source = FileSource(str(inbox), "parquet")
    limits_path = work.path("kpi_limits")

    def ingest_and_collect_alarms(
        value: float, *minutes: int, arrived_at: str | None = None
    ) -> list[tuple]:
        event_times = [f"2024-02-27 12:{minute}" for minute in minutes]
        write_landing_file(
            inbox,
            KPI_RECORDS_SCHEMA,
            [
                make_kpi_record(event_time, 7002, value, arrived_at)
                for event_time in event_times
            ],
        )
        start_alarms(
            work.spark, source, limits_path, work.table("alarms"), work.options()
        ).wait()
        return collect_sorted_rows(work.result("alarms"), "n_points", "cleared_at")

    assert ingest_and_collect_alarms(9.0, 10, 20, 30) == [(3, None)]
    assert ingest_and_collect_alarms(1.0, 50) == [(3, parse_utc("2024-02-27 12:50"))]
    assert ingest_and_collect_alarms(1.0, 20, arrived_at="2024-02-28") == []
