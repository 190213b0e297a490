"""The KPI jobs shuffle one row per minute where possible, rather than one per counter or KPI."""

import re

import pytest
from pyspark.sql import functions as F

from countermill.operators.counters import condense_minutes, latest_values
from countermill.operators.keyed import join_with_group_defaults
from countermill.operators.kpis import compute_first_complete_kpis
from countermill.plans.catalogue import plans
from countermill.schemas import COUNTER_READINGS_SCHEMA, KPI_RECORDS_SCHEMA
from countermill.session import setting
from countermill.sinks.batch import Batch
from countermill.sinks.lookup import KeyLookup
from countermill.sinks.table import Table
from countermill.sinks.versions import get_versioned_kpi_table
from countermill.sources.sheets import load_minute_formulas
from tests.support import (
    create_df,
    make_counter_reading,
    make_kpi_record,
    collect_sorted_rows,
)


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        with setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(monkeypatch, explain) -> list[str]:
    """Capture the physical plan of every DataFrame written through `Table`."""
    captured_plans = []
    original_writer = Table._writer

    def writer_spy(table, df, batch):
        captured_plans.append(explain(df))
        return original_writer(table, df, batch)

    monkeypatch.setattr(Table, "_writer", writer_spy)
    return captured_plans


def test_condensed_counters_are_colocated_by_minute(spark):
    rows = [
        make_counter_reading(f"2024-02-27 10:0{n % 5}:00", n, 1) for n in range(100)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        condensed_df = condense_minutes(create_df(spark, COUNTER_READINGS_SCHEMA, rows))
        assert (
            condensed_df.select("ne_minute", F.spark_partition_id()).distinct().count()
            == 5
        )


def test_duplicate_keys_count_once_towards_broadcast_threshold(
    spark, monkeypatch, explain
):
    monkeypatch.setattr("countermill.operators.keyed.MAX_BROADCAST_BYTES", 1000)
    keys_df = spark.range(1000).selectExpr("id % 3 AS kpi_id")
    assert "BroadcastHashJoin" in explain(
        KeyLookup(keys_df).matching(spark.range(9).toDF("kpi_id"))
    )


def test_complete_kpis_use_two_shuffles_and_no_join(work, explain):
    formulas = load_minute_formulas(work.read("formula_sheet"))
    plan = explain(compute_first_complete_kpis(work.read("counter_readings"), formulas))
    assert re.findall("Join|Exchange", plan) == ["Exchange"] * 2


@pytest.mark.parametrize("n_words", [1, 1024])
def test_join_with_group_defaults_is_exact_for_any_bitmap_size(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr("countermill.operators.keyed._BITMAP_WORDS", n_words)
    values_df = spark.range(300).selectExpr(
        "int(nullif(id, 7)) AS key",
        "nullif(id % 3, 0) AS day",
        "CASE id % 7 WHEN 0 THEN id WHEN 1 THEN NULL ELSE id % 3 END AS value",
    )
    keys_df = values_df.union(values_df).selectExpr("bigint(key) AS key", "day")
    joined_df = join_with_group_defaults(keys_df, values_df, ["key", "day"], ["day"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        values_df.union(values_df)
    )


def test_fold_merges_batches_with_one_shuffle_and_bounded_task_size(
    work, monkeypatch, written_plans
):
    monkeypatch.setattr(
        "countermill.sinks.versions._VERSIONS_PER_TASK", 30, raising=False
    )
    kpi_table = get_versioned_kpi_table(work.spark, work.table("kpis"))
    for version, n_objects in [(1, 200), (2, 100)]:
        rows = [
            make_kpi_record("2024-02-27", 7, float(version), ne_id=f"{n:03}")
            for n in range(n_objects)
        ]
        kpi_table.upsert(
            create_df(work.spark, KPI_RECORDS_SCHEMA, rows), Batch("minute", version)
        )
    kpi_table.fold("minute")
    stored_df = work.result("kpis")
    assert collect_sorted_rows(stored_df, "ne_id", "value") == [
        (f"{n:03}", 1.0 + (n < 100)) for n in range(200)
    ]
    assert len(stored_df.inputFiles()) == 10
    assert written_plans[-1].partition("BroadcastHashJoin")[0].count("Exchange") == 1


def test_latest_values_colocates_minutes_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr("countermill.operators.counters._TASKS_PER_SHARE", 1)
    rows = [
        make_counter_reading(f"2024-02-27 10:0{n % 5}:{n % 60:02}", n % 21, n or None)
        for n in range(400)
    ]
    readings_df = create_df(spark, COUNTER_READINGS_SCHEMA, rows).repartition(4)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        colocated_df = latest_values(readings_df, side_by_side=True)
        assert (
            colocated_df.select("ne_minute", F.spark_partition_id()).distinct().count()
            == 5
        )
        assert collect_sorted_rows(colocated_df) == collect_sorted_rows(
            latest_values(readings_df)
        )
