"""Entry points for KPI reports, alarms and breach predictions."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from countermill.models.breach_risk import build_breach_features, predict_breaches
from countermill.operators.points import get_latest_kpi_points
from countermill.plans.workspace import Workspace
from countermill.reports import (
    kpi_audit,
    kpi_series,
    network,
    rollups,
    volumes,
    what_if,
)
from countermill.reports.correlation import compute_kpi_correlations
from countermill.reports.incidents import group_alarms_into_incidents
from countermill.schemas import KPI_SERIES_KEY
from countermill.sources.archive import Archive
from countermill.sources.sheets import (
    formula_edits,
    load_minute_formulas,
    load_window_formulas,
)
from countermill.streaming.alarms import find_alarms, start_alarms
from countermill.streaming.breach_context import start_breach_context


def kpi_daily_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the window formulas per element and day."""
    archive = Archive(spark, data_dir)
    formulas = load_window_formulas(archive.read("formula_sheet"))
    return rollups.compute_daily_element_kpis(
        archive.read("counter_readings"), formulas
    )


def kpi_network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs for the whole network and by core, vendor, element type and region."""
    archive = Archive(spark, data_dir)
    readings = archive.read("counter_readings")
    inventory = archive.read("network_elements")
    return rollups.compute_network_kpis(
        readings, load_window_formulas(archive.read("formula_sheet")), inventory
    )


def kpi_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy-hour KPIs per element and day for capacity planning."""
    archive = Archive(spark, data_dir)
    formulas = load_window_formulas(archive.read("formula_sheet"))
    return rollups.compute_busy_hour_kpis(archive.read("counter_readings"), formulas)


def kpi_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten elements per day and KPI by leave-one-out impact on the network value."""
    archive = Archive(spark, data_dir)
    formulas = load_window_formulas(archive.read("formula_sheet"))
    return what_if.rank_top_contributors(archive.read("counter_readings"), formulas)


def kpi_lateness_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count window KPIs that are missing or incorrect because late readings were dropped."""
    archive = Archive(spark, data_dir)
    formulas = load_window_formulas(archive.read("formula_sheet"))
    return what_if.compute_lateness_errors(archive.read("counter_readings"), formulas)


def formula_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of each formula edit on the stored KPIs without applying it."""
    archive = Archive(spark, data_dir)
    formulas = load_minute_formulas(archive.read("formula_sheet"))
    edits = formula_edits(archive.read("formula_edits"))
    return what_if.compute_edit_impact(
        archive.read("counter_readings"), formulas, edits
    )


def kpi_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each per-minute KPI uses missing counters that defaulted to zero."""
    archive = Archive(spark, data_dir)
    formulas = load_minute_formulas(archive.read("formula_sheet"))
    return kpi_audit.compute_input_coverage(archive.read("counter_readings"), formulas)


def formula_counter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the KPIs that depend on each counter and flag unused or never-reported counters."""
    archive = Archive(spark, data_dir)
    sheet = archive.read("formula_sheet")
    formulas = load_minute_formulas(sheet) + load_window_formulas(sheet)
    return kpi_audit.compute_counter_usage(archive.read("counter_readings"), formulas)


def kpi_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile KPIs computed from counters with those delivered in KPI files."""
    archive = Archive(spark, data_dir)
    readings = archive.read("counter_readings")
    records = archive.read("kpi_records")
    return kpi_audit.reconcile_kpis(
        readings, load_minute_formulas(archive.read("formula_sheet")), records
    )


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a previously delivered KPI value."""
    return kpi_audit.find_restatements(Archive(spark, data_dir).read("kpi_records"))


def kpi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily median and tail percentiles per KPI and vendor."""
    return volumes.compute_approx_percentiles(
        Archive(spark, data_dir).read("kpi_records")
    )


def kpi_worst_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten objects with the highest breach rate per KPI and day."""
    return kpi_series.rank_worst_objects(
        _read_kpi_points(spark, data_dir), _read_kpi_limits(spark, data_dir)
    )


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each KPI value with the same object's value one day earlier."""
    return kpi_series.compare_day_over_day(_read_kpi_points(spark, data_dir))


def kpi_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trailing three-hour average, minimum and maximum to each KPI series."""
    return kpi_series.with_moving_statistics(_read_kpi_points(spark, data_dir))


def kpi_wide_report(
    spark: SparkSession,
    data_dir: str,
    kpi_ids: Sequence[int] = (7001, 7002, 8101, 8102, 8103, 8104),
) -> DataFrame:
    """Build an hourly dashboard table with one column per KPI."""
    return kpi_series.build_wide_report(_read_kpi_points(spark, data_dir), kpi_ids)


def kpi_service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily compliance, mean and p95 per customer, service, service class and KPI."""
    points = _read_kpi_points(
        spark, data_dir, (*kpi_series.SERVICE_KEY, *KPI_SERIES_KEY)
    )
    return kpi_series.compute_service_levels(points, _read_kpi_limits(spark, data_dir))


def kpi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise KPI correlations for each element."""
    return compute_kpi_correlations(_read_kpi_points(spark, data_dir))


def kpi_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect KPI values that deviate strongly from their series' hour-of-day baseline."""
    return kpi_series.detect_anomalies(_read_kpi_points(spark, data_dir))


def kpi_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect objects whose daily KPI is an outlier among objects of the same element type."""
    return kpi_series.detect_peer_outliers(
        _read_kpi_points(spark, data_dir, ("ne_type_id", *KPI_SERIES_KEY))
    )


def kpi_trend_to_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each KPI series and estimate the days until it reaches its limit."""
    return kpi_series.fit_trends(
        _read_kpi_points(spark, data_dir), _read_kpi_limits(spark, data_dir)
    )


def kpi_breach_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each hour's impaired elements along their uplinks to the topmost impaired element."""
    inventory = Archive(spark, data_dir).read("network_elements")
    return network.find_breach_root_causes(
        _read_kpi_points(spark, data_dir), _read_kpi_limits(spark, data_dir), inventory
    )


def kpi_breach_prediction(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict hourly breach probability per series from ``start`` on, training on earlier data."""
    features = build_breach_features(
        _read_kpi_points(spark, data_dir), _read_kpi_limits(spark, data_dir)
    )
    return predict_breaches(features, start)


def kpi_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all KPI records and return the alarms, each raised by three consecutive breaches."""
    workspace = Workspace(spark, data_dir)
    source = workspace.backlog("kpi_records")
    limits_path = workspace.path("kpi_limits")
    start_alarms(
        spark, source, limits_path, workspace.table("alarms"), workspace.options()
    ).wait()
    return workspace.result("alarms").drop("cleared_date")


def kpi_alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alarms that overlap in time on connected elements into incidents."""
    archive = Archive(spark, data_dir)
    alarms = find_alarms(archive.read("kpi_records"), archive.read("kpi_limits"))
    return group_alarms_into_incidents(alarms, archive.read("network_elements"))


def kpi_breach_context_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and join each breach to its object's readings from the prior 15 minutes."""
    workspace = Workspace(spark, data_dir)
    start_breach_context(
        spark,
        workspace.backlog("kpi_records"),
        workspace.backlog("counter_readings"),
        workspace.path("kpi_limits"),
        workspace.table("context"),
        workspace.options(),
    ).wait()
    return workspace.result("context").drop("slice_no", "slice_date")


def _read_kpi_points(
    spark: SparkSession, data_dir: str, series: Sequence[str] = KPI_SERIES_KEY
) -> DataFrame:
    return get_latest_kpi_points(Archive(spark, data_dir).read("kpi_records"), series)


def _read_kpi_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).read("kpi_limits")
