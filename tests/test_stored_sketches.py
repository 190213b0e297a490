"""Storing sketches overwrites only the days present in the input."""

from countermill.reports.volumes import store_series_sketches
from countermill.schemas import COUNTER_READINGS_SCHEMA
from tests.support import create_df, make_counter_reading, collect_sorted_rows


def test_sketches_are_overwritten_by_day(work):
    initial_rows = [
        make_counter_reading("2024-02-27 10:00:00", 1, 5),
        make_counter_reading("2024-02-28 10:00:00", 1, 5),
    ]
    updated_rows = [
        make_counter_reading("2024-02-28 11:00:00", counter_id, 5)
        for counter_id in (1, 2)
    ]
    for rows in (initial_rows, updated_rows, []):
        sketch_table = store_series_sketches(
            create_df(work.spark, COUNTER_READINGS_SCHEMA, rows), work.table("s")
        )
    assert collect_sorted_rows(
        sketch_table.read().selectExpr("day(period_date)", "n_readings")
    ) == [(27, 1), (28, 2)]
