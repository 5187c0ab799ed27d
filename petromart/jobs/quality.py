"""Data-quality jobs: key, referential, domain and length checks, master-data loading, KPI drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart import schemas
from petromart.jobs.common import fresh_warehouse, read
from petromart.operators.keys import freeze
from petromart.plans import kpi_refresh, quality
from petromart.plans.etl import log_errors
from petromart.sources.warehouse import Warehouse


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values of every declared unique key held by more than one row."""
    names = sorted({t for t, _, _ in quality.UNIQUE_KEYS})
    return quality.duplicate_key_report(dict(zip(names, read(spark, folder, *names))))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values in dimensions, facts and KPI table with no parent row."""
    names = sorted({t for fk in quality.FOREIGN_KEYS for t in (fk[1], fk[3])})
    return quality.orphan_key_report(dict(zip(names, read(spark, folder, *names))))


def domain_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Asset types, statuses and planned flags outside their allowed values."""
    da, fd = read(spark, folder, "dim_asset", "fact_downtime_events")
    return quality.domain_violation_report(da, fd)


def check_lengths(wh: Warehouse, run_ts: str | None = None) -> DataFrame:
    """Find over-long staged text and log each violation in the error log; returns the violations."""
    violations = quality.length_violation_report(wh.read("stg_production_hourly"), wh.read("stg_downtime_events"))
    violations = freeze(violations)
    log_errors(wh, quality.length_violation_log(violations), run_ts=run_ts)
    return violations


def length_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long staged text, one row per row and column, each also logged as an error."""
    wh = fresh_warehouse(spark, folder, "length_violation_report")
    return check_lengths(wh)


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Check the master extracts, load fields and passing assets, quarantine the rest."""
    wh = fresh_warehouse(spark, folder, "load_dimensions")
    fields, assets = wh.read("dim_field"), wh.read("dim_asset")
    checked = freeze(quality.check_assets(fields, assets))
    wh.replace("dim_field", fields)
    wh.replace("dim_asset", checked.where(F.col("reject_reason").isNull()).select(*schemas.columns("dim_asset")))
    wh.replace_batch("asset_quarantine", checked.where(F.col("reject_reason").isNotNull()), "latest")
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason")


def kpi_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored KPI rows that are missing, extra or stale against a recomputation from the facts."""
    wh = fresh_warehouse(spark, folder, "kpi_drift_audit")
    return quality.kpi_drift_audit(wh.read("kpi_daily_asset"), kpi_refresh.compute_kpi(wh))


def column_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required values and over-long text in every column of all tables."""
    return quality.column_constraint_audit(dict(zip(schemas.TEXT_LIMITS, read(spark, folder, *schemas.TEXT_LIMITS))))


def log_impossible_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Log every stored KPI row with an impossible uptime; the logged rows."""
    wh = fresh_warehouse(spark, folder, "log_impossible_uptime")
    log_errors(wh, quality.impossible_uptimes(wh.read("kpi_daily_asset")))
    return wh.read("etl_error_log").where(F.col("process_name") == "check_kpi")
