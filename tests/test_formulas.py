"""Test both formula evaluators against Python arithmetic."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countermill.functions.formulas import FormulaError, get_formula_inputs, translate
from countermill.functions.packed import register_formula_functions
from countermill.operators.counters import MAX_PIVOTED_INPUTS
from countermill.operators.encodings import evaluate_sets
from countermill.operators.formula_history import (
    effective_edit_id,
    build_formula_versions,
    compute_versioned_kpis,
)
from countermill.operators.kpis import evaluate, compute_minute_kpis
from countermill.schemas import (
    COUNTER_READINGS_SCHEMA,
    COUNTER_SETS_SCHEMA,
    FORMULA_EDITS_SCHEMA,
    FORMULA_SHEET_SCHEMA,
)
from countermill.sources import sheets
from tests.support import (
    parse_utc,
    create_df,
    make_counter_reading,
    collect_sorted_rows,
)

COUNTERS = {"1": 7.0, "2": -2.5, "3": 0.0, "100": 4.0}
PACKED_COUNTERS = "# 1^7 # 2^-2.5 # 3^0 # 100^4 #"

operands = st.sampled_from([*COUNTERS, "9", "0.5", "100.0"]).map(lambda token: [token])
token_lists = st.recursive(
    operands,
    lambda inner: st.one_of(
        inner.map(lambda tokens: ["-", *tokens]),
        inner.map(lambda tokens: ["(", *tokens, ")"]),
        st.builds(
            lambda left, op, right: [*left, op, *right],
            inner,
            st.sampled_from("+-*/"),
            inner,
        ),
    ),
    max_leaves=10,
)


def evaluate_in_python(tokens: list[str]) -> float | None:
    expression = " ".join(
        f"({COUNTERS.get(t, 0.0)})" if t.isdigit() else t for t in tokens
    )
    try:
        return eval(expression)
    except ZeroDivisionError:
        return None


def evaluate_in_spark(spark, texts: list[str]) -> list[float | None]:
    formulas = [translate(kpi_id, None, text) for kpi_id, text in enumerate(texts)]
    inputs = {
        i.column: F.lit(COUNTERS.get(str(i.counter_id)))
        for i in get_formula_inputs(formulas)
    }
    kpis = evaluate(spark.range(1).withColumns(inputs), formulas)
    return [value for _, value in collect_sorted_rows(kpis, "kpi_id", "value")]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(token_lists, min_size=30, max_size=30), st.sampled_from(["", " "]))
def test_arithmetic_matches_python(spark, formulas, separator):
    texts = [separator.join(t) for t in formulas]
    expected = [evaluate_in_python(t) for t in formulas]
    assert evaluate_in_spark(spark, texts) == expected
    counter_sets = [
        {"set_id": n, "packed": PACKED_COUNTERS, "raw_formula": text}
        for n, text in enumerate(texts)
    ]
    result = evaluate_sets(create_df(spark, COUNTER_SETS_SCHEMA, counter_sets))
    assert collect_sorted_rows(result, "set_id", "value") == list(enumerate(expected))


def test_evaluates_javascript_style_expressions(spark):
    expected = {
        "1 > 0.0 ? 2 / 100 : 1.0": -0.625,
        "3 > 0.0 ? 1 / 3 : 1.0": 1.0,
        "3 ? 1.0 : 2 < 0.0 ? 2.0 : 3.0": 2.0,
        "1 % 100 + 2 % 2.0": 2.5,
        "2.0 ** 3.0 ** 2.0": 512.0,
        "(1 >= 7.0) + (1 != 7.0) + (3 === 9) + !3": 3.0,
        "3 || 2 && 100": 4.0,
        "Math.max(1, 2, 100) - Math.min(1, 2)": 9.5,
        "Math.round(2) + Math.floor(2) + Math.ceil(2) + Math.abs(2)": -4.5,
        "Math.sqrt(100) * Math.pow(100, 0.5)": 4.0,
        "Math.sqrt(2)": None,
        "1 % 3": None,
        "Math.max(1, 1 / 3)": None,
    }
    assert dict(zip(expected, evaluate_in_spark(spark, list(expected)))) == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        "1 +",
        "(1",
        "1 2",
        "1 ? 2",
        "Math.pow(1)",
        "exit()",
        "1; 2",
        "SUM(Counter_1)",
    ],
)
def test_rejects_invalid_formulas(text):
    with pytest.raises(FormulaError):
        translate(1, None, text)


def test_formulas_are_callable_from_sql(spark):
    register_formula_functions(spark)
    sql_args = [
        "# calls^1 # drops^2 # retries^3 #",
        "calls + ( drops * retries ) + absent",
    ]
    assert spark.sql("SELECT evaluate_formula(?, ?)", sql_args).first()[0] == 7


def test_evaluates_formula_exceeding_pivot_limit(spark):
    counter_ids = range(1, 3 * MAX_PIVOTED_INPUTS)
    readings = create_df(
        spark,
        COUNTER_READINGS_SCHEMA,
        [make_counter_reading("2024-02-27", n, n) for n in counter_ids],
    )
    formula = translate(1, None, "+".join(map(str, counter_ids)))
    assert collect_sorted_rows(compute_minute_kpis(readings, [formula]), "value") == [
        (sum(counter_ids),)
    ]


def test_invalid_formulas_are_logged_and_skipped(work, caplog):
    formulas = sheets.load_minute_formulas(work.read("formula_sheet"))
    assert [formula.kpi_id for formula in formulas] == [7001, 7002, 7003]
    assert "7006 brackets (malformed)" in caplog.text
    assert len(sheets.formula_edits(work.read("formula_edits"))) == 5
    assert "Edit 6 is malformed" in caplog.text


def test_handles_large_formula_sheets_and_change_logs(spark):
    ids = range(6000)
    nested_formula = f"{'(-' * 300}1 * 2.5{')' * 300}"
    rows = [
        {"kpi_id": str(n), "raw_formula": f"1 + {n}.0" if n else nested_formula}
        for n in ids
    ]
    formulas = sheets.load_minute_formulas(create_df(spark, FORMULA_SHEET_SCHEMA, rows))
    readings = create_df(
        spark, COUNTER_READINGS_SCHEMA, [make_counter_reading("2024-02-27", 1, 2)]
    )
    values = collect_sorted_rows(
        compute_minute_kpis(readings, formulas), "kpi_id", "value"
    )
    assert values == [(n, 2.0 + n if n else 5.0) for n in ids]

    timestamps = [parse_utc("2024-02-26") + timedelta(minutes=n) for n in ids]
    edits = [
        row | {"edit_id": n, "kpi_id": 7, "valid_from": timestamps[n]}
        for n, row in enumerate(rows)
    ]
    versions = build_formula_versions(
        [], sheets.formula_edits(create_df(spark, FORMULA_EDITS_SCHEMA, edits))
    )
    edit_id = effective_edit_id(versions, F.lit(parse_utc("2024-02-27")))
    assert collect_sorted_rows(
        compute_versioned_kpis(readings, versions), "value", edit_id
    ) == [(1442.0, 1440)]


def test_nested_functions_avoid_exponential_sql_growth(spark):
    text = f"{'Math.round(Math.max(3, 9 || ' * 13}1 / 100{'))' * 13}"
    assert len(translate(1, None, text).sql) < 10_000
    assert evaluate_in_spark(spark, [text]) == [2.0]
