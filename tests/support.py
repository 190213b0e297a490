"""Helpers for building test input and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from countermill.plans.catalogue import load_reference_sql
from countermill.sources.archive import TABLE_SCHEMAS


def parse_utc(text: str) -> datetime:
    """A UTC time, written like ``2024-02-27 10:00``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _make_common_fields(event_time: str, arrival_time: str | None) -> dict:
    timestamp = parse_utc(event_time)
    return {
        "file_id": 1,
        "arrived_at": parse_utc(arrival_time or event_time),
        "core_id": 1,
        "vendor_id": 11,
        "ne_type_id": 101,
        "ne_id": "A",
        "object_name": "cell",
        "ne_date": f"{timestamp:%Y-%m-%d}",
        "ne_hour": timestamp.hour,
        "ne_minute": timestamp.minute,
        "ne_datetime": f"{timestamp:%Y-%m-%d %H:%M:%S}",
    }


def make_counter_reading(
    event_time: str,
    counter_id,
    counter_value,
    arrival_time: str | None = None,
    **overrides,
) -> dict:
    counter_fields = {"counter_id": counter_id, "counter_value": counter_value}
    return _make_common_fields(event_time, arrival_time) | counter_fields | overrides


def make_kpi_record(
    event_time: str, kpi_id, value, arrival_time: str | None = None, **overrides
) -> dict:
    return (
        _make_common_fields(event_time, arrival_time)
        | {"kpi_id": kpi_id, "value": value}
        | overrides
    )


def create_df(spark, schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, schema, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=False)), path
    )


def write_landing_file(landing_dir, schema, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in a landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    write_parquet(Path(landing_dir) / f"{uuid4().hex}.parquet", schema, rows)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(archive_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(archive_dir)


def query_archive(archive_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Query an archive with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), [_normalize_row(row) for row in result.fetchall()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        map(_normalize_row, zip(*(column.to_pylist() for column in table))),
        key=_row_sort_key,
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_row(row) -> tuple:
    return tuple(
        v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in row
    )


def _row_sort_key(row: tuple):
    exact_keys = [
        (True, "") if v is None or isinstance(v, float) else (False, v) for v in row
    ]
    float_keys = [
        (2, 0) if not isinstance(v, float) else (1, 0) if v != v else (0, v)
        for v in row
    ]
    return exact_keys, float_keys


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(df: DataFrame, archive_dir, plan_name: str) -> None:
    """Assert that ``df`` matches the plan's reference SQL over the archive, on that query's columns."""
    columns, expected = query_archive(archive_dir, load_reference_sql()[plan_name])
    assert_same_rows(collect_sorted_rows(df, *columns), expected)


def to_csv_line(schema, row: dict) -> str:
    """Format a row as a CSV line. Values must not require quoting."""
    return ",".join(
        "" if row.get(name) is None else str(row[name]) for name in schema.names
    )


class InjectedFailure(Exception):
    """A failure injected by a test."""


@contextmanager
def failing(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Inject a failure into method calls matching ``when``, and assert that the block fails with it."""
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise InjectedFailure("planned outage")
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper), pytest.raises(
        Exception, match="planned outage"
    ):
        yield
