"""Storing rollups overwrites only the days present in the input."""

from countermill.reports.rollups import store_counter_rollups
from countermill.schemas import COUNTER_READINGS_SCHEMA
from tests.support import create_df, make_counter_reading, collect_sorted_rows


def test_rollups_are_overwritten_by_day(work):
    initial_rows = [
        make_counter_reading("2024-02-27 10:00:00", 1, 5),
        make_counter_reading("2024-02-28 10:00:00", 1, 6),
    ]
    updated_rows = [
        make_counter_reading("2024-02-28 11:00:00", 1, 1),
        make_counter_reading("2024-02-28 12:00:00", 1, 2),
    ]
    for rows in (initial_rows, updated_rows):
        rollup_table = store_counter_rollups(
            create_df(work.spark, COUNTER_READINGS_SCHEMA, rows), work.table("r")
        )
    sums_df = rollup_table.read().selectExpr(
        "grain", "day(period_date)", "sum_counter_value"
    )
    assert collect_sorted_rows(sums_df) == [
        ("day", 27, 5),
        ("day", 28, 3),
        ("hour", 27, 5),
        ("hour", 28, 1),
        ("hour", 28, 2),
    ]
