"""Test operators that split large groups against plain Python run on each whole group."""

import math
import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from countermill.operators.chains import resolve_hierarchy
from countermill.operators.quantiles import (
    compute_exact_median,
    compute_exact_percentiles,
)
from countermill.operators.sequences import (
    find_daily_runs,
    with_row_number,
    merge_daily_runs,
    with_previous_row,
)
from countermill.reports.kpi_audit import find_restatements
from countermill.reports.kpi_series import with_moving_statistics
from countermill.schemas import KPI_RECORDS_SCHEMA, build_schema
from countermill.session import setting
from countermill.storage import materialize
from tests.support import (
    assert_same_rows,
    parse_utc,
    create_df,
    make_kpi_record,
    collect_sorted_rows,
)


def table(spark, schema_ddl: str, rows):
    schema = build_schema(schema_ddl)
    return create_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    ).repartition(3)


def walk_parent_chain(parents: dict, node: str) -> tuple[list[str], str]:
    """Return the nodes visited by following parent links, and the root of the chain."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, min(path[path.index(node) :]) if node in path else path[-1]


def test_resolve_hierarchy_handles_deep_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {f"line{n}": f"line{n + 1}" for n in range(70)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 12}" for n in range(12)}
    parents |= {f"a{n}": f"a{n + 1}" for n in range(20)} | {
        "a20": "ring5",
        "self": "self",
    }
    parents |= {
        f"r{n}": rng.choice([None, *(f"r{m}" for m in range(85))]) for n in range(80)
    }
    chains = {node: walk_parent_chain(parents, node) for node in parents}
    expected = [
        (node, root, sum(node in path for path, _ in chains.values()))
        for node, (_, root) in chains.items()
    ]
    elements_df = table(spark, "ne_id string, parent_ne_id string", parents.items())
    hierarchy_df = resolve_hierarchy(
        materialize(elements_df.withColumn("n", F.lit(1))), totals=["n"]
    )
    assert_same_rows(collect_sorted_rows(hierarchy_df), expected)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(5)
    groups = {
        "hot": [rng.lognormvariate(0, 2) for _ in range(6000)],
        "ties": [float(rng.randrange(3)) for _ in range(501)],
        "pair": [1.0, 2.0],
        None: [-4.0],
    }
    df = table(spark, "k string, v double", [(k, v) for k in groups for v in groups[k]])
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p99": 99, "p100": 100}
    expected_percentiles = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_exact_percentiles(df, ["k"], "v", percentiles, accuracy)
        ),
        expected_percentiles,
    )
    expected_medians = [
        (key, statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(compute_exact_median(df, ["k"], "v", "median", accuracy)),
        expected_medians,
    )


@pytest.fixture(scope="module")
def series() -> dict:
    """Labelled time series spanning several weeks, with short runs, multi-day runs and empty days."""
    rng = random.Random(9)
    points_by_key = {}
    for key, change_probability in {"steady": 0.05, "restless": 0.5, None: 0.2}.items():
        event_time, label, points_by_key[key] = parse_utc("2024-02-01"), "x", []
        for _ in range(120):
            event_time += timedelta(hours=rng.choice([1, 1, 2, 5, 5, 50]))
            label = rng.choice("xyz") if rng.random() < change_probability else label
            points_by_key[key].append((event_time, label))
    return points_by_key


@pytest.fixture
def points(spark, series):
    rows = [(key, *point) for key in series for point in series[key]]
    return table(spark, "k string, event_time timestamp, label string", rows)


def test_previous_row_and_row_number_span_chunk_boundaries(points, series):
    window_args = (["k"], ["event_time"], F.to_date("event_time"))
    result_df = with_row_number(
        with_previous_row(points, *window_args), *window_args, "place"
    )
    expected = [
        (key, event_time, index + 1, rows[index - 1][0] if index else None)
        for key, rows in series.items()
        for index, (event_time, _) in enumerate(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(
            result_df, "k", "event_time", "place", "previous.event_time"
        ),
        expected,
    )


def test_runs_are_merged_across_midnight(points, series):
    daily_runs_df = find_daily_runs(points, ["k"], "label", [F.count("*").alias("n")])
    result_df = merge_daily_runs(daily_runs_df, ["k"], "label", [F.sum("n").alias("n")])
    expected = []
    for key, rows in series.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda point: point[1])]
        run_ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [(key, *run[0], end, len(run)) for run, end in zip(runs, run_ends)]
    assert_same_rows(
        collect_sorted_rows(result_df, "k", "run_start", "label", "run_end", "n"),
        expected,
    )


def test_moving_statistics_with_one_point_per_second(spark):
    window_seconds = 3 * 3600
    points_df = spark.range(5 * window_seconds).selectExpr(
        "'A' AS ne_id",
        "CAST(NULL AS STRING) AS object_name",
        "7L AS kpi_id",
        "timestamp_seconds(id - 1000) AS event_time",
        "double(id) AS value",
    )
    window_starts = [max(0, n - window_seconds + 1) for n in range(5 * window_seconds)]
    expected = [
        (n, start, n - start + 1, (start + n) / 2)
        for n, start in enumerate(window_starts)
    ]
    result_df = with_moving_statistics(points_df)
    assert (
        collect_sorted_rows(
            result_df, "moving_max", "moving_min", "n_points", "moving_avg"
        )
        == expected
    )


def test_one_key_restated_thousands_of_times_in_one_file(spark):
    versions = [make_kpi_record("2024-02-27", 7, float(n)) for n in range(3000)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        restatements_df = find_restatements(
            create_df(spark, KPI_RECORDS_SCHEMA, versions)
        )
    expected = [(n, n - 1, n) for n in range(1, 3000)]
    assert (
        collect_sorted_rows(restatements_df, "change_no", "old_value", "new_value")
        == expected
    )
