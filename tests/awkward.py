"""Synthetic test data for a small archive with a high proportion of edge cases."""

import json
import math
import random
from datetime import timedelta

from countermill.schemas import COUNTER_FILE_SCHEMA, KPI_FILE_SCHEMA
from tests.support import parse_utc, make_counter_reading

ELEMENTS = ["A", "A", "A", "a", "A ", "B", "C", "D", 'Ü"\\,', "", None]
COUNTERS = [6100101, 6100101, 6100102, 6100201, 7400000101, 5, None]
BAD_TIMES = [
    None,
    "",
    "N/A",
    "2024-02-30 10:00:00",
    "2024-02-28 24:00:00",
    "2024-2-28 1:00:00",
    "2024-02-28T10:00:00",
    "2024-02-28 10:00:00 ",
    "0000-01-01 00:00:00",
]
BAD_DATES = [None, "", "29/02/2024", "2024-02-28 ", "it's 50%+${x}=\\"]
START_TIMES = [
    "2024-02-28 23:00",
    "2024-02-29 23:00",
    "2024-02-29 23:00",
    "2024-02-29 06:00",
]

SHEET = [
    (
        "7001",
        "ratio",
        "100*SUM(Counter_6100102)/SUM(Counter_6100101)",
        ' "100.0 * 6100102 / 6100101"',
    ),
    (
        ' "07002" ',
        'nested, "quoted" ',
        "-(MAX( Counter_5 ) - -2.5)/(AVG (Counter_06100101)-1)",
        "- ( 05 - - 2.5 ) / ( 6100101 - 1.0 ) * --7400000101",
    ),
    ("7003", None, "1", "1.0"),
    ("7003", None, "1", "1.0"),
    ("7004", "twice", "MIN(Counter_5)", "5"),
    ("7004", "twice", "MAX(Counter_5)", "5"),
    ("7005", "script", "sum(Counter_5)", "6100101 > 0.0 ? 5 : 1.0"),
    ("7006", "brackets", ")1(", "5) + (5"),
    ("7007", "long", "SUM(Counter_1234567890123456789)", "1234567890123456789"),
    ("7008", "blank", None, ' " " '),
    ("-1", "signed", "1", "1.0"),
    (None, None, None, None),
]
EDITS = [
    (1, "2024-02-29 06:30", 7001, "first", "6100102"),
    (2, "2024-02-29 06:30", 7001, "second", "6100102 + 1.0"),
    (3, "2024-02-29 00:00", 7003, "retired", " "),
    (4, "2024-03-01 00:00", 7003, "back", "2.0"),
    (5, "2024-02-28 23:30", 7020, "new", ' "5 / 6100201"'),
    (6, "2024-02-01 00:00", 7002, "broken", "5 +"),
]
LIMITS = [
    (7001, 4.0, None),
    (7002, -math.inf, 2.0),
    (8101, math.nan, None),
    (8102, 1.0, 2.0),
]
PARENTS = {
    "A": "B",
    "B": "C",
    "C": "B",
    "a": "A",
    "D": "D",
    "E": "gone",
    "F": "E",
    "": None,
}
PACKED_SETS = [
    "# a^1 # A^2.5 # 7^-3 # a^9 #",
    "# a^x # a^4 # b^0 # 07^2",
    "a^1 # b^2 #",
    "#  #",
    "",
    None,
]
SET_FORMULAS = [
    "a + A * 7",
    "a / b",
    '"-(a - 07) / 2.0"',
    "a b",
    "1.5a",
    "(a",
    "",
    None,
    "a--7",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = [_random_reading(rng) for _ in range(1500)]
    records = [_random_kpi_record(rng) for _ in range(1500)]
    redelivered = [
        row | {"file_id": file_id, "arrived_at": parse_utc("2024-03-02 09:00")}
        for file_id in (900, 901)
        for row in readings
        if row["file_id"] == 3
    ]
    midnight = parse_utc("2024-02-29")
    constant_readings = [
        make_counter_reading(str(midnight + timedelta(minutes=n)), 8, 77)
        for n in range(-3, 4)
    ]
    sheet = [
        dict(zip(("kpi_id", "kpi_name", "formula", "raw_formula"), row))
        for row in SHEET
    ]
    edit_fields = ("edit_id", "valid_from", "kpi_id", "kpi_name", "raw_formula")
    set_formula_pairs = [
        (packed, formula) for packed in PACKED_SETS for formula in SET_FORMULAS
    ]
    return {
        "counter_readings": readings
        + constant_readings
        + redelivered
        + redelivered[-1:],
        "kpi_records": records + records[:40],
        "counter_lines": _generate_csv_lines(
            rng, readings[:300], COUNTER_FILE_SCHEMA.names, KPI_FILE_SCHEMA.names
        ),
        "kpi_lines": _generate_csv_lines(
            rng, records[:300], KPI_FILE_SCHEMA.names, COUNTER_FILE_SCHEMA.names
        ),
        "preagg_messages": [_random_message(rng, offset) for offset in range(300)],
        "sightings": [_random_sighting(rng) for _ in range(200)],
        "counter_sets": [
            {"set_id": n, "packed": packed, "raw_formula": formula}
            for n, (packed, formula) in enumerate(set_formula_pairs)
        ],
        "network_elements": [
            {
                "ne_id": ne_id,
                "parent_ne_id": parent,
                "region_id": rng.choice([1, 2, None]),
            }
            for ne_id, parent in PARENTS.items()
        ],
        "formula_sheet": sheet,
        "formula_library": sheet,
        "formula_edits": [
            dict(zip(edit_fields, (edit_id, parse_utc(time), *rest)))
            for edit_id, time, *rest in EDITS
        ],
        "kpi_limits": [
            dict(zip(("kpi_id", "lower_limit", "upper_limit"), row)) for row in LIMITS
        ],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.05):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_common_fields(rng) -> dict:
    event_time = parse_utc(rng.choice(START_TIMES)) + timedelta(
        minutes=15 * rng.randrange(9),
        seconds=_maybe_edge_case(rng, 0, [1, 59, 899], 0.15),
    )
    delay = rng.choice([-1, 0, 900, 900.5, 901, 3600, 86_400])
    return {
        "file_id": rng.randrange(40),
        "arrived_at": event_time + timedelta(seconds=delay),
        "core_id": 1,
        "vendor_id": _maybe_edge_case(rng, 11, [None]),
        "ne_type_id": 101,
        "ne_id": rng.choice(ELEMENTS),
        "ne_name": _maybe_edge_case(
            rng, "North", ["north", "South", "😀", "", None], 0.3
        ),
        "object_name": _maybe_edge_case(rng, "cell", ["", None], 0.2),
        "ne_date": _maybe_edge_case(rng, f"{event_time:%Y-%m-%d}", BAD_DATES),
        "ne_hour": _maybe_edge_case(rng, event_time.hour, [None, 24]),
        "ne_minute": _maybe_edge_case(rng, event_time.minute, [None, -1]),
        "ne_datetime": _maybe_edge_case(
            rng, f"{event_time:%Y-%m-%d %H:%M:%S}", BAD_TIMES
        ),
    }


def _random_reading(rng) -> dict:
    return _random_common_fields(rng) | {
        "granularity": _maybe_edge_case(rng, 15, [0, -5, 5, 2**31 - 1, None], 0.3),
        "measurement_id": rng.choice([1, 2, None]),
        "counter_id": rng.choice(COUNTERS),
        "counter_value": _maybe_edge_case(
            rng, rng.randrange(-1, 6), [None, 2**31 - 1, -(2**31)], 0.15
        ),
        "tag": rng.choice(["cumulative", "cumulative", "Cumulative", None]),
    }


def _random_kpi_record(rng) -> dict:
    non_finite = [None, float("nan"), float("inf"), float("-inf")]
    value = _maybe_edge_case(rng, rng.randrange(12) / 2, [*non_finite, 500.0], 0.15)
    return _random_common_fields(rng) | {
        "kpi_id": rng.choice([7001, 7001, 7002, 8101, None]),
        "value": value,
    }


def _format_csv_field(value) -> str:
    text = {"None": "", "nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}.get(
        str(value), value
    )
    if any(char in str(text) for char in ',"'):
        return '"{}"'.format(text.replace("\\", "\\\\").replace('"', '\\"'))
    return str(text)


def _generate_csv_lines(rng, rows, columns, other_schema_columns) -> list[dict]:
    lines = [",".join(columns)]
    for row in rows:
        fields = [_format_csv_field(row.get(column)) for column in columns]
        edge_cases = [
            '"7"',
            '""',
            "+7",
            " 7",
            "7.0",
            "1e3",
            "2147483648",
            'a"b',
            '"a',
            "٧",
            "\\",
        ]
        if rng.random() < 0.3:
            index = columns.index(
                rng.choice(["ne_hour", "ne_minute", "ne_name", "tag", columns[14]])
            )
            fields[index] = rng.choice(edge_cases)
        line = ",".join(fields)
        malformed = [
            "",
            "  ",
            lines[0],
            ",".join(other_schema_columns),
            line + ",",
            line[:20],
        ]
        lines.append(_maybe_edge_case(rng, line, malformed, 0.15))
    return [
        {
            "file_id": n // 50,
            "line_no": n % 50 + 1,
            "arrived_at": parse_utc("2024-03-01"),
            "line": line,
        }
        for n, line in enumerate(lines)
    ]


def _random_message(rng, offset: int) -> dict:
    edge_case_starts = [
        "2024-02-29T01:45:00+02:00",
        "2024-02-28T23:45:30Z",
        "2024-02-28T23:45:00",
        5,
    ]
    counter_id = rng.choice(COUNTERS)
    min_value = rng.randrange(4)
    body = {
        "window": {
            "start": _maybe_edge_case(
                rng, "2024-02-28T23:45:00.000Z", edge_case_starts, 0.3
            ),
            "end": _maybe_edge_case(
                rng, "2024-02-29T00:00:00Z", [None, "2024-02-29T01:00:00Z"]
            ),
        },
        "core_id": 1,
        "ne_id": rng.choice(ELEMENTS),
        "counter_id": counter_id,
        "avg_counter_value": rng.choice([min_value, min_value + 0.5, 1e30, None]),
    }
    for name, value in {"min": min_value, "max": min_value + 1, "sum": 2**40}.items():
        body[f"{name}_counter_value"] = value
        body[f"{name}_kpi_name_value"] = counter_id and f"{counter_id}^{value}"
    schema_mismatches = [
        *({"core_id": value} for value in (2**31, 1.0, "1")),
        *({"ne_id": value} for value in (7, {})),
        {"avg_counter_value": "1"},
        {"sum_counter_value": True},
        {"NE_ID": 1},
        {"window": []},
    ]
    text = json.dumps(body | _maybe_edge_case(rng, {}, schema_mismatches, 0.2))
    edge_cases = [
        None,
        "",
        "null",
        f"[{text}]",
        text[:-1],
        text + " x",
        text + text,
        f" {text} ",
    ]
    return {
        "topic_partition": rng.randrange(2),
        "topic_offset": offset,
        "sent_at": parse_utc("2024-02-29") + timedelta(seconds=rng.randrange(3)),
        "msg_value": _maybe_edge_case(rng, text, edge_cases, 0.15),
    }


def _random_sighting(rng) -> dict:
    event_time = parse_utc("2024-02-27 23:59:40") + timedelta(
        milliseconds=2500 * rng.randrange(16)
    )
    return {
        "arrived_at": event_time,
        "event_time": _maybe_edge_case(rng, event_time, [None]),
        "animal": rng.choice(["cat", "Cat", "cat ", "", None]),
        "numbers": rng.choice([1, -4, 2**31 - 1, None]),
    }
