"""Look up plans and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from countermill.plans import (
    counter_feed,
    ingest,
    kpi_loading,
    kpi_reports,
    minute_kpis,
    window_kpis,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    minute_kpis,
    window_kpis,
    kpi_loading,
    ingest,
    counter_feed,
    kpi_reports,
)
_SQL_DIR = resources.files("countermill.plans") / "sql"


def plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference query for each plan that can be expressed in SQL.

    The queries read the archive's tables and are written independently of the Spark code to test
    it. A ``${name}`` placeholder expands to the subquery in ``shared/<name>.sql``.
    """
    files = sorted(
        (file for file in _SQL_DIR.iterdir() if file.is_file()),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): _expand_sql_template(file.read_text())
        for file in files
    }


def _expand_sql_template(sql: str) -> str:
    template = Template(sql)
    subquery_files = {
        name: _SQL_DIR / "shared" / f"{name}.sql" for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {
            name: f"(\n{_expand_sql_template(file.read_text())})"
            for name, file in subquery_files.items()
        }
    )
