"""The regex-free fast path for lines with one quoted field matches the regex-based split."""

from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from countermill.sources import csv_lines
from tests.support import collect_sorted_rows


def test_fast_path_matches_regex_split_for_all_short_lines(spark, monkeypatch):
    # These lines are synthetic, and most are deliberately malformed.
    lines = ["".join(chars) for n in range(7) for chars in product('é,"\\\n', repeat=n)]
    lines_df = spark.createDataFrame(pa.table({"line": lines}))
    line_col = F.col("line")
    uses_fast_path, _ = csv_lines._split_around_one_quoted(line_col)
    assert {('é,","',), ('"",é',), (',"é",',)} <= set(
        collect_sorted_rows(lines_df.filter(uses_fast_path))
    )

    fast_split = csv_lines._split(line_col)
    monkeypatch.setattr(
        csv_lines, "_split_around_one_quoted", lambda _: (F.lit(False), None)
    )
    assert (
        collect_sorted_rows(
            lines_df.filter(~fast_split.eqNullSafe(csv_lines._split(line_col)))
        )
        == []
    )
