"""Test parsing and validation of CSV lines, messages and timestamps. Malformed inputs are synthetic."""

from pyspark.sql import functions as F

from countermill.functions.times import parse_timestamp, parse_iso_timestamp
from countermill.schemas import build_schema
from countermill.sources.csv_lines import LineFormat, validate_lines
from countermill.sources.messages import validate_messages
from tests.support import parse_utc, create_df, collect_sorted_rows

LINE_FORMAT = LineFormat(
    build_schema("name string, n int, x double"), build_schema("other string")
)
WINDOW_JSON = (
    '"window":{"start":"2024-02-27T13:00:00+01:00","end":"2024-02-27T12:15:00.000Z"}'
)


def create_string_df(spark, column: str, values):
    return create_df(
        spark, build_schema(f"{column} string"), [{column: value} for value in values]
    )


def test_valid_lines_preserve_field_values(spark):
    expected = {
        " a ,+7,-1.5e3": (" a ", 7, -1500.0),
        ",,": (None, None, None),
        '"","-2147483648",-Infinity': (None, -(2**31), float("-inf")),
        r'"a,\"b\"\\",007,1': ('a,"b"\\', 7, 1.0),
        r"a\b,,": ("a\\b", None, None),
    }
    valid_df = validate_lines(
        create_string_df(spark, "line", expected), LINE_FORMAT
    ).filter("verdict = 'good'")
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(valid_df, "line", "name", "n", "x")
    } == expected


def test_skipped_and_invalid_lines_report_a_reason(spark):
    expected = {
        "  ": ("skipped", None),
        "name,n,x": ("skipped", None),
        "other": ("foreign_header", None),
        "a,1": ("structure", None),
        "a,1,1,": ("structure", None),
        'a"b,1,1': ("structure", None),
        '"a"b,x,1': ("structure", None),
        r'"a\",1,1': ("structure", None),
        "a,2147483648,x": ("bad_number", "n"),
        "a, 1,1": ("bad_number", "n"),
        "a,1,1d": ("bad_number", "x"),
        "a,1,nan": ("bad_number", "x"),
    }
    validated_df = validate_lines(
        create_string_df(spark, "line", expected), LINE_FORMAT
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(validated_df, "line", "verdict", "bad_field")
    } == expected


def test_message_validation_checks_json_syntax_types_and_window(spark):
    field_cases = {
        '"core_id":null,"unknown":[1,{}]': "good",
        '"avg_counter_value":1e3,"sum_counter_value":9223372036854775807': "good",
        '"Core_id":"text"': "good",
        '"sum_counter_value":9223372036854775808': "bad_type",
        '"core_id":1.0': "bad_type",
        '"core_id":1e2': "bad_type",
        '"avg_counter_value":"NaN"': "bad_type",
        '"ne_id":5': "bad_type",
        '"ne_id":"a",': "not_object",
        "'ne_id':'a'": "not_object",
    }
    expected = {
        f"{{{WINDOW_JSON},{text}}}": verdict for text, verdict in field_cases.items()
    } | {
        f" {{{WINDOW_JSON}}}\n": "good",
        f"{{{WINDOW_JSON}}}]": "not_object",
        f'{{{WINDOW_JSON},"unknown":1,"unknown":2}}': "good",
        f'{{{WINDOW_JSON}}},{{"seal":1}}': "not_object",
        f"{{{WINDOW_JSON}}},1": "not_object",
        f"[{{{WINDOW_JSON}}}]": "not_object",
        f"{{{WINDOW_JSON.replace('Z', '')}}}": "bad_window",
        "{}": "bad_window",
        None: "not_object",
    }
    validated_df = validate_messages(create_string_df(spark, "msg_value", expected))
    assert dict(collect_sorted_rows(validated_df, "msg_value", "verdict")) == expected


def test_parse_timestamp_requires_valid_time_in_exact_format(spark):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-02-27 24:00:00",
        "2024-02-27 10:00:60",
        "2024-02-27 10:00",
        "2024-2-27  10:00:00",
        "2024-02-27 10:00:0Z",
        "2024-02-27T10:00:00",
        "2024-02-27 10:00:00\n",
        "2024-02-27 10:00:00.0",
    ]
    expected = dict.fromkeys(invalid_timestamps) | {
        "2024-02-29 23:59:59": parse_utc("2024-02-29 23:59:59")
    }
    parsed_df = create_string_df(spark, "text", expected).withColumn(
        "time", parse_timestamp(F.col("text"))
    )
    assert dict(collect_sorted_rows(parsed_df)) == expected


def test_parse_iso_timestamp_requires_time_zone(spark):
    noon_utc_strings = [
        "2024-02-27T12:00Z",
        "2024-02-27T17:30:00.000+05:30",
        "2024-02-27T11:00:00-0100",
    ]
    expected = dict.fromkeys(noon_utc_strings, parse_utc("2024-02-27 12:00")) | {
        "2024-02-27T12:00:00": None
    }
    parsed_df = create_string_df(spark, "text", expected).withColumn(
        "time", parse_iso_timestamp(F.col("text"))
    )
    assert dict(collect_sorted_rows(parsed_df)) == expected
