"""A large Parquet row group is split across tasks, and every row is still read exactly once."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from countermill import session
from countermill.sources.archive import Archive
from tests.support import make_counter_reading, write_archive


@pytest.mark.parametrize("table", ["counter_readings", "kpi_records"])
def test_large_row_group_is_split_across_tasks(spark, tmp_path, table):
    ids = np.random.default_rng(1).integers(2**40, size=3_000_100)
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    for file_name, chunk in {"small": ids[:100], "large": ids[100:]}.items():
        pq.write_table(
            pa.table({"file_id": chunk}),
            table_dir / file_name,
            row_group_size=len(chunk),
        )

    by_partition = (
        Archive(spark, str(tmp_path)).read(table).groupBy(F.spark_partition_id())
    )
    _, counts, sums = zip(*by_partition.agg(F.count("*"), F.sum("file_id")).collect())
    assert max(counts) <= 2_000_000
    assert (sum(counts), sum(sums)) == (len(ids), ids.sum())


@pytest.fixture(scope="module")
def archive(tmp_path_factory, awkward_tables) -> str:
    """An archive with a single 10 MB row group of readings, padded with synthetic strings."""
    payloads = (random.Random(n).randbytes(5000).hex() for n in range(1000))
    rows = [
        make_counter_reading("2024-02-27 10:00:00", 1, n, counter_string=payload)
        for n, payload in enumerate(payloads)
    ]
    tables = awkward_tables | {
        "counter_readings": awkward_tables["counter_readings"] + rows
    }
    tables["formula_scripts"] = [
        {"kpi_id": 1, "kpi_name": "total", "raw_formula": "1 + 2"}
    ]
    return write_archive(tmp_path_factory.mktemp("one_group"), **tables)
