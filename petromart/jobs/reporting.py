"""Reporting jobs: the three views, dashboard measures, sorted listings and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petromart.jobs.common import read, tables
from petromart.plans import reports


def _kpi_view(spark: SparkSession, folder: str) -> DataFrame:
    kpi, dd, da, df = read(spark, folder, "kpi_daily_asset", "dim_date", "dim_asset", "dim_field")
    return reports.kpi_daily_view(kpi, dd, da, df)


def _reason_view(spark: SparkSession, folder: str) -> DataFrame:
    fact, da = read(spark, folder, "fact_downtime_events", "dim_asset")
    return reports.downtime_reason_daily_view(fact, da)


def vw_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stored KPI rows labelled with calendar date, asset and field."""
    return _kpi_view(spark, folder)


def vw_downtime_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime hours per start day, asset name, reason code and description."""
    return _reason_view(spark, folder)


def vw_production_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly readings labelled with asset name, type and calendar date."""
    fact, da, dd = read(spark, folder, "fact_production_hourly", "dim_asset", "dim_date")
    return reports.production_hourly_view(fact, da, dd)


def total_oil(spark: SparkSession, folder: str) -> DataFrame:
    """Total oil over all labelled KPI rows."""
    return reports.total_measure(_kpi_view(spark, folder), "oil_bbl_day", "total_oil")


def total_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Total gas over all labelled KPI rows."""
    return reports.total_measure(_kpi_view(spark, folder), "gas_mcf_day", "total_gas")


def total_water(spark: SparkSession, folder: str) -> DataFrame:
    """Total water over all labelled KPI rows."""
    return reports.total_measure(_kpi_view(spark, folder), "water_bbl_day", "total_water")


def average_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Mean uptime percentage over labelled asset-days, each day weighing the same."""
    return reports.average_uptime(_kpi_view(spark, folder))


def daily_oil_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily oil per asset name from the labelled KPI rows."""
    return reports.daily_oil_trend(_kpi_view(spark, folder))


def daily_downtime_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily downtime hours per asset name, as the KPI table charges them."""
    return reports.daily_downtime_trend(_kpi_view(spark, folder))


def downtime_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime hours per reason code (NULL and empty codes are their own groups)."""
    return reports.downtime_by_reason(_reason_view(spark, folder))


def filter_by_asset(spark: SparkSession, folder: str,
                    asset_names: list[str] | None = None) -> DataFrame:
    """The labelled KPI report restricted to chosen assets (the dashboard's asset filter)."""
    names = reports.DASHBOARD_ASSET_FILTER if asset_names is None else asset_names
    return reports.filter_by_asset(_kpi_view(spark, folder), names)


def kpi_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The stored KPI table ordered by date key, then asset id."""
    (kpi,) = read(spark, folder, "kpi_daily_asset")
    return reports.kpi_sorted(kpi)


def kpi_report_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled KPI report ordered by date, then asset name in code-point order."""
    return reports.kpi_report_sorted(_kpi_view(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation counts of staging, facts, calendar and KPI tables."""
    frames = read(spark, folder, *reports.RECONCILED_TABLES)
    return reports.table_counts(dict(zip(reports.RECONCILED_TABLES, frames)))


def asset_day_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Oil, readings and main downtime reason of every asset-day, asked in SQL of the three views."""
    reports.register_views(tables(spark, folder).read)
    return spark.sql(reports.ASSET_DAY_SHEET)
