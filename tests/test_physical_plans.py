"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from countermill import storage
from countermill.plans.catalogue import plans
from countermill.schemas import KPI_RECORDS_SCHEMA, OBJECT_MINUTE_KEY
from countermill.sinks.batch import Batch
from countermill.sinks.lookup import KeyLookup
from countermill.sinks.table import get_or_create_kpi_table
from tests.support import create_df, make_kpi_record


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", ["kpi_worst_objects", "kpi_top_contributors"])
def test_rankings_apply_window_group_limit_before_shuffle(work, explain, name):
    plan = explain(plans()[name](work.spark, work.folder))
    assert re.search(r"Exchange \(\d+\)\n\W*WindowGroupLimit", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("counter_cumulative_deltas", "EqualTo(tag,cumulative)"),
        ("counter_hourly_forecast", "EqualTo(counter_id,6100101)"),
    ],
)
def test_filters_are_pushed_down_to_scan(work, explain, name, pushed):
    assert pushed in explain(plans()[name](work.spark, work.folder))


def test_reads_and_key_lookups_prune_partitions(work, explain):
    kpi_table = get_or_create_kpi_table(work.spark, work.table("kpis"))
    records = [
        make_kpi_record(f"2024-02-{day}", kpi_id, 1.0)
        for day in (27, 28)
        for kpi_id in (7, 8)
    ]
    kpi_table.append(
        create_df(work.spark, KPI_RECORDS_SCHEMA, records), Batch("loader")
    )

    filtered_df = work.result("kpis").filter(
        (F.col("kpi_id") == 7) & (F.col("ne_date") == "2024-02-28")
    )
    keys_df = create_df(work.spark, KPI_RECORDS_SCHEMA, records[2:3]).select(
        *OBJECT_MINUTE_KEY, "kpi_id"
    )
    for df in (filtered_df, KeyLookup(keys_df).matching(kpi_table.read())):
        (location,) = re.findall(r"Location: \w+ \[(.+)\]", explain(df))
        assert re.search(r"ne_date=2024-02-28/kpi_id=7$", location)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
