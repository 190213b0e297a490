"""Command-line interface. Each command wraps a function and exposes its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from countermill.maintenance import (
    backfill,
    closing,
    compaction,
    late_repair,
    retention,
)
from countermill.operators.kpis import LEVEL_KEYS
from countermill.plans.catalogue import plans
from countermill.session import configure
from countermill.sinks.export import export_table
from countermill.sources.files import FILE_FORMATS
from countermill.sources.sheets import validate_sheet, read_sheet
from countermill.streaming import (
    alarms,
    breach_context,
    counter_tables,
    health,
    loader,
    minute_kpis,
    second_stage,
    statistics,
    windows,
)
from countermill.streaming.runner import Job


def show_sheet(spark: SparkSession, sheet: str) -> None:
    """Print a formula sheet with the validation status of each formula."""
    validated_df = validate_sheet(read_sheet(spark, sheet)).orderBy("kpi_id")
    validated_df.show(validated_df.count(), truncate=False)


def run_plan(
    spark: SparkSession, plan: str, archive: str, output: str | None = None
) -> None:
    """Run a report or replay a job over an archive, and print or save the result."""
    result_df = plans()[plan](spark, archive)
    if output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output)


COMMANDS: dict[str, Callable] = {
    "minute-kpis": minute_kpis.start_minute_kpis,
    "reloading-kpis": minute_kpis.start_reloading_kpis,
    "complete-kpis": minute_kpis.start_complete_kpis,
    "kpi-log": minute_kpis.start_kpi_log,
    "preaggregate": windows.start_preaggregation,
    "window-kpis": second_stage.start_window_kpis,
    "closed-window-kpis": windows.start_closed_window_kpis,
    "window-statistics": statistics.start_window_statistics,
    "latest-statistics": second_stage.start_latest_statistics,
    "decode-messages": second_stage.start_message_decoding,
    "sighting-windows": windows.start_sighting_windows,
    "monitored-kpis": health.run_monitored_kpis,
    "load-kpis": loader.start_kpi_loader,
    "upsert-kpis": loader.start_kpi_upserts,
    "fan-out-kpis": loader.start_kpi_fanout,
    "alarms": alarms.start_alarms,
    "breach-context": breach_context.start_breach_context,
    "deduplicate": counter_tables.start_deduplication,
    "minute-values": counter_tables.start_minute_values,
    "last-values": counter_tables.start_last_values,
    "element-sessions": counter_tables.start_element_sessions,
    "backfill": backfill.backfill_table,
    "apply-edits": backfill.edit_table,
    "repair-late": late_repair.repair_table,
    "fold": closing.fold_table,
    "close-days": closing.close_days,
    "drop-days": closing.drop_days,
    "compact": compaction.compact_table,
    "age-out": retention.age_out_table,
    "export": export_table,
    "check-sheet": show_sheet,
    "run": run_plan,
}


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# argparse settings, keyed by command function parameter name.
_OPTIONS = {
    "path": {"help": "folder in which the input files land"},
    "file_format": {"choices": FILE_FORMATS, "help": "format of the input files"},
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "topic": {"help": "kafka://host:port/name, or a folder that stands in for a topic"},
    "sheet": {"help": "formula sheet: CSV with header, or *.parquet"},
    "edits": {"help": "change log of the sheet: CSV with header, or *.parquet"},
    "inventory": {"help": "element inventory: CSV with header, or *.parquet"},
    "limits": {"help": "KPI limits: CSV with header, or *.parquet"},
    "table": {"help": "catalog table, as [database.]name"},
    "checkpoint": {
        "help": "the job's own folder on shared storage, from which it resumes"
    },
    "trigger": {
        "help": "time between batches, such as '1 minute'; else run once and end"
    },
    "console": {"action": "store_true", "help": "print what each batch wrote"},
    "compact_every": {"type": int, "help": "batches between compactions; 0 for none"},
    "fold_at_end": {
        "action": "store_true",
        "help": "on ending, fold all versions into the table",
    },
    "writer": {"help": "name under which the rows are written"},
    "report_landing": {
        "action": "store_true",
        "help": "add file times to progress reports",
    },
    "level": {
        "choices": list(LEVEL_KEYS),
        "help": "compute KPIs per object or per element",
    },
    "scripts": {
        "action": "store_true",
        "help": "also run formulas that go beyond arithmetic",
    },
    "length": {"help": "length of a window"},
    "slide": {"help": "time between the starts of windows; else their length"},
    "lateness": {"help": "how long a window stays open after its end"},
    "min_points": {"type": int, "help": "breaches in a row that raise an alarm"},
    "minutes_before": {"type": int, "help": "how far to look back from a breach"},
    "gap_minutes": {"type": int, "help": "longest silence within a session"},
    "cutoff": {
        "type": _parse_utc_timestamp,
        "help": "recompute only days with arrivals from this time on",
    },
    "before": {"type": date.fromisoformat, "help": "first day to leave as it is"},
    "since": {"type": date.fromisoformat, "help": "first day to look at"},
    "day": {"help": "the ne_date to export"},
    "plan": {
        "choices": sorted(plans()),
        "metavar": "PLAN",
        "help": "one of %(choices)s",
    },
    "archive": {"help": "folder with one Parquet table per feed and lookup table"},
    "output": {"help": "folder to write to"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion, propagating any streaming query failure."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("countermill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"countermill {options['command']}"
    ).getOrCreate()
    result = _call(COMMANDS[options["command"]], options | {"spark": configure(spark)})
    if isinstance(result, Job):
        result.wait()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "countermill", description="Counter and KPI jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), function
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser,
    function: Callable,
    defaults: object = None,
    prefix: str = "",
) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for name, parameter in _get_parameters(function):
        default = getattr(defaults, name, parameter.default)
        if is_dataclass(parameter.annotation):
            _add_options(
                parser, parameter.annotation, default, _get_option_prefix(name)
            )
        elif name != "spark":
            flag = f"--{prefix}{name}".replace("_", "-")
            required = default is parameter.empty
            parser.add_argument(
                flag, required=required, default=default, **_OPTIONS[name]
            )


def _call(
    function: Callable, options: Mapping[str, object], prefix: str = ""
) -> object:
    kwargs = {}
    for name, parameter in _get_parameters(function):
        if is_dataclass(parameter.annotation):
            kwargs[name] = _call(
                parameter.annotation, options, _get_option_prefix(name)
            )
        else:
            kwargs[name] = options[prefix + name]
    return function(**kwargs)


def _get_parameters(function: Callable) -> Iterable[tuple[str, inspect.Parameter]]:
    return inspect.signature(function, eval_str=True).parameters.items()


def _get_option_prefix(parameter_name: str) -> str:
    """Return the option prefix that distinguishes parameters of the same dataclass type.

    For example, ``kpi_source`` has the prefix ``kpi_``, which produces ``--kpi-path``.
    """
    return parameter_name[: parameter_name.rfind("_") + 1]
