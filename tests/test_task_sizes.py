"""Task input size is bounded regardless of table size, and the session config is restored."""

import random

import pytest

from countermill.schemas import COUNTER_READINGS_SCHEMA
from countermill.session import small_tasks
from countermill.sources.archive import Archive
from countermill.sources.csv_lines import COUNTER_LINE_FORMAT
from countermill.sources.files import FileSource
from tests.support import write_landing_file, make_counter_reading

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    """A session that uses maximum-size input splits, as Spark does for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def archive(session, tmp_path) -> Archive:
    """An archive with 20 MB of readings, padded with synthetic strings."""
    payloads = (random.Random(n).randbytes(10_000).hex() for n in range(1000))
    rows = [
        make_counter_reading("2024-02-27 10:00:00", 1, 1, counter_string=payload)
        for payload in payloads
    ]
    write_landing_file(
        tmp_path / "counter_readings.parquet", COUNTER_READINGS_SCHEMA, rows
    )
    return Archive(session, str(tmp_path))


def test_archive_read_uses_small_input_splits(archive):
    readings_df = archive.read("counter_readings")
    assert (readings_df.rdd.getNumPartitions(), readings_df.count()) == (3, 1000)
    assert archive.spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_streaming_read_uses_small_input_splits(archive, tmp_path):
    source = FileSource(archive.path("counter_readings"), "parquet")
    batch_stats = []
    writer = source.watch(archive.spark, COUNTER_LINE_FORMAT).writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch_df, _: batch_stats.append(
            (batch_df.rdd.getNumPartitions(), batch_df.count())
        )
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert batch_stats == [(3, 1000)]


@pytest.mark.parametrize(
    ("own", "bounded"), [("1GB", 8 * 2**20), ("1m", 2**20), ("500", 500)]
)
def test_config_is_restored_when_last_overlapping_context_exits(session, own, bounded):
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    original_conf = session.conf.getAll
    first_context = small_tasks(session)
    second_context = small_tasks(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(bounded)
    assert session.conf.getAll == original_conf
