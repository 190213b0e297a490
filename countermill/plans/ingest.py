"""Plans for ingesting raw input: CSV lines, formula sheets and packed counter sets."""

from pyspark.sql import DataFrame, SparkSession

from countermill.maintenance.ingest import (
    QUARANTINE_SCHEMA,
    ingest_counter_lines,
    quarantine_lines,
)
from countermill.operators import encodings
from countermill.plans.workspace import Workspace
from countermill.sinks.batch import Batch
from countermill.sources.archive import Archive
from countermill.sources.sheets import validate_sheet


def counter_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the counter files and return the typed readings parsed from valid lines."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.read("counter_lines")
    ingest_counter_lines(
        lines, workspace.table("readings"), workspace.table("rejected"), Batch("ingest")
    )
    return workspace.result("readings").drop("arrived_at", "arrival_date")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid counter and KPI lines and return each with its position and reason."""
    workspace = Workspace(spark, data_dir)
    feeds = {
        "counter": workspace.read("counter_lines"),
        "kpi": workspace.read("kpi_lines"),
    }
    quarantine_lines(feeds, workspace.table("rejected"), Batch("ingest"))
    return workspace.result("rejected").select(*QUARANTINE_SCHEMA.names)


def formula_sheet_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned formula sheet, with each formula marked usable or given a rejection reason."""
    return validate_sheet(Archive(spark, data_dir).read("formula_sheet"))


def counter_keys_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the keys of each object and minute as a JSON message."""
    return encodings.minute_keys_as_json(
        Archive(spark, data_dir).read("counter_readings")
    )


def counter_packed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the readings of each object and minute into one counter set."""
    return encodings.pack_minutes(Archive(spark, data_dir).read("counter_readings"))


def counter_sets_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack counter sets into one numeric row per set and counter name."""
    return encodings.unpack_sets(Archive(spark, data_dir).read("counter_sets"))


def formula_eval_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the formula attached to each packed counter set."""
    return encodings.evaluate_sets(Archive(spark, data_dir).read("counter_sets"))
