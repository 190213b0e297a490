"""Test sketches against exact results, and models against held-out data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from countermill.models.breach_risk import build_breach_features
from countermill.models.forecast import forecast_hourly_means
from countermill.operators.points import get_latest_kpi_points
from countermill.plans import counter_feed, kpi_reports
from countermill.schemas import COUNTER_READINGS_SCHEMA, KPI_SERIES_KEY
from tests.support import (
    parse_utc,
    create_df,
    query_archive,
    make_counter_reading,
    collect_sorted_rows,
    write_archive,
)

TIMESTAMPED_READINGS_SQL = """(
    SELECT *, try_cast(ne_datetime AS TIMESTAMP) AS time FROM counter_readings
    WHERE time::VARCHAR = ne_datetime AND length(ne_datetime) = 19
)"""


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_series_counts_are_within_five_percent(spark, archive):
    _, exact_counts = query_archive(
        archive,
        f"""SELECT vendor_id, grain,
            CASE grain WHEN 'hour' THEN date_trunc('hour', time) WHEN 'day' THEN time::DATE END,
            count(*), count(DISTINCT (ne_id, object_name, counter_id))
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM {TIMESTAMPED_READINGS_SQL})
        GROUP BY ALL""",
    )
    result = counter_feed.active_series_approx(spark, archive)
    estimates = {row[:4]: row[4] for row in collect_sorted_rows(result)}
    assert estimates.keys() == {row[:4] for row in exact_counts}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4])
        for row in exact_counts
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, archive):
    _, groups = query_archive(
        archive,
        """SELECT kpi_id, vendor_id, ne_date, count(*), list(value ORDER BY value)
        FROM kpi_records WHERE isfinite(value) GROUP BY ALL""",
    )
    result = kpi_reports.kpi_percentiles_approx(spark, archive)
    estimates = {row[:4]: row[4:] for row in collect_sorted_rows(result)}
    assert len(estimates) == len(groups)
    for *key, n, values in groups:
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates[(*key, n)]):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_df = counter_feed.counter_hourly_forecast(spark, sample).filter(
        F.isnotnull("actual")
    )
    _, history = query_archive(
        sample,
        f"""SELECT ne_id, object_name, avg(mean) FROM (
            SELECT ne_id, object_name, date_trunc('hour', time), avg(counter_value) AS mean
            FROM {TIMESTAMPED_READINGS_SQL} WHERE counter_id = 6100101 AND time < '2024-03-01' GROUP BY ALL
        ) GROUP BY ALL""",
    )
    means = {row[:2]: row[2] for row in history}
    errors = np.array(
        [
            np.abs(np.array(r[4:]) - r[3]) / means[r[:2]]
            for r in collect_sorted_rows(forecast_df)
        ]
    )
    baseline_error, forecast_error = errors.sum(axis=0)
    assert len(errors) >= 500 and forecast_error < baseline_error


def test_forecast_uses_full_history(spark):
    start = parse_utc("2024-03-01")
    values_by_age = {age: 50 if age <= 14 else 10 for age in range(1, 61)}
    rows = [
        make_counter_reading(str(start - timedelta(days=age)), 1, value)
        for age, value in values_by_age.items()
    ]
    result = forecast_hourly_means(
        create_df(spark, COUNTER_READINGS_SCHEMA, rows), start, 1, half_life_days=365
    )
    assert collect_sorted_rows(result, "hour_start", "forecast")[0] == (start, 10.0)


def test_forecast_ignores_future_data_outliers_and_unusable_rows(spark):
    start = parse_utc("2024-03-01")
    hours = [str(start + timedelta(hours=n)) for n in range(-72, 24)]
    values = [10] * 60 + [9000] + [10] * 11 + [500] * 24
    rows = [
        make_counter_reading(hour, 1, value, ne_id=None)
        for hour, value in zip(hours, values)
    ]
    rows += [
        make_counter_reading(hours[0], 1, None, ne_id=None),
        make_counter_reading(hours[0], 1, 5, ne_id="too short"),
    ]
    result = forecast_hourly_means(
        create_df(spark, COUNTER_READINGS_SCHEMA, rows), start, counter_id=1
    )
    assert (
        collect_sorted_rows(result, "ne_id", "actual", "forecast")
        == [(None, 500.0, 10.0)] * 24
    )
    assert collect_sorted_rows(result, "baseline") == [(10.0,)] * 23 + [(9000.0,)]


def test_clusters_explain_most_profile_variance(spark, sample):
    _, hourly_means = query_archive(
        sample,
        f"""SELECT ne_id, object_name, list(mean ORDER BY hour) FROM (
            SELECT ne_id, object_name, hour(time) AS hour, avg(counter_value) AS mean
            FROM {TIMESTAMPED_READINGS_SQL} WHERE counter_id = 6100101 GROUP BY ALL
        ) GROUP BY ALL HAVING count(mean) = 24 AND sum(mean) > 0""",
    )
    profiles_by_object = {
        row[:2]: np.array(row[2]) / sum(row[2]) for row in hourly_means
    }
    result = collect_sorted_rows(counter_feed.object_profile_clusters(spark, sample))
    assert {row[:2] for row in result} == profiles_by_object.keys()

    profiles = np.array([profiles_by_object[row[:2]] for row in result])
    peak_hours, labels, distances = map(np.array, zip(*(row[2:] for row in result)))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    assert (peak_hours == profiles.argmax(axis=1)).all() and set(labels) <= {0, 1, 2, 3}
    assert distances == pytest.approx(((profiles - centroids) ** 2).sum(axis=1))
    assert distances.sum() <= 0.25 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_breach_risk_beats_best_constant_baseline(spark, sample):
    rows = collect_sorted_rows(
        kpi_reports.kpi_breach_prediction(spark, sample), "breached", "probability"
    )
    breached, probability = np.array(rows, dtype=float).T
    assert len(rows) >= 500 and ((0 <= probability) & (probability <= 1)).all()
    assert ((probability - breached) ** 2).mean() <= 0.8 * breached.var()


def test_breach_features_do_not_leak_future_data(work):
    cutoff = F.lit(parse_utc("2024-03-01"))
    limits = work.read("kpi_limits")
    points = get_latest_kpi_points(work.read("kpi_records"))
    perturbed_value = F.when(F.col("event_time") >= cutoff, 1e6).otherwise(
        F.col("value")
    )
    features = [
        build_breach_features(df, limits)
        .filter(F.col("hour_start") == cutoff)
        .select(*KPI_SERIES_KEY, F.posexplode("features"))
        .withColumn("col", F.round("col", 9))
        for df in (points, points.withColumn("value", perturbed_value))
    ]
    assert collect_sorted_rows(features[0]) == collect_sorted_rows(features[1]) != []


def test_models_handle_insufficient_training_data(spark, tmp_path):
    single_object_readings = [
        make_counter_reading(f"2024-02-27 {hour:02}:00", 6100101, hour)
        for hour in range(24)
    ]
    archive = write_archive(tmp_path, counter_readings=single_object_readings)
    clusters = counter_feed.object_profile_clusters(spark, archive)
    assert collect_sorted_rows(clusters) == [("A", "cell", 23, 0, 0)]
    assert kpi_reports.kpi_breach_prediction(spark, archive).isEmpty()
