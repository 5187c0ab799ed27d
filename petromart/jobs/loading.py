"""Loading and KPI maintenance jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart import schemas
from petromart.jobs.common import fresh_warehouse, read
from petromart.operators.validation import classify_readings
from petromart.plans import corrections, etl, history, incremental, kpi_refresh, summary, wells
from petromart.session import scratch_dir
from petromart.sources.warehouse import Warehouse

INCIDENT_ROW_COLUMNS = ["load_id", *schemas.columns("fact_downtime_events")]


def load_production(spark: SparkSession, folder: str) -> DataFrame:
    """Validate staged readings, log rejects, upsert valid readings; the fact afterwards."""
    wh = fresh_warehouse(spark, folder, "load_production")
    etl.load_production(wh)
    return wh.read("fact_production_hourly")


def load_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Validate staged incidents, log rejects, append valid ones; the fact afterwards."""
    wh = fresh_warehouse(spark, folder, "load_downtime")
    etl.load_downtime(wh)
    return wh.read("fact_downtime_events")


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """The error-log rows of everything both loads reject of the given staging (the log starting empty)."""
    wh = fresh_warehouse(spark, folder, "reject_log")
    etl.log_rejects(wh)
    return wh.read("etl_error_log")


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Both loads in order, then the row counts of the tables they touch."""
    wh = fresh_warehouse(spark, folder, "run_etl")
    etl.run_etl(wh)
    return etl.row_counts(wh, etl.ETL_TABLES)


# The range refreshed by the sample KPI refresh: September and October 2025.
SAMPLE_REFRESH_FROM = "2025-09-01"
SAMPLE_REFRESH_TO = "2025-10-31"


def refresh_kpi_range(spark: SparkSession, folder: str, from_date: str = SAMPLE_REFRESH_FROM,
                      to_date: str = SAMPLE_REFRESH_TO) -> DataFrame:
    """Replace the KPI rows of an inclusive date range; the KPI table afterwards."""
    wh = fresh_warehouse(spark, folder, "refresh_kpi_range")
    kpi_refresh.refresh_kpi_range(wh, from_date, to_date)
    return wh.read("kpi_daily_asset")


def rebuild_kpi_full(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the whole KPI table from the facts."""
    wh = fresh_warehouse(spark, folder, "rebuild_kpi_full")
    kpi_refresh.rebuild_kpi_full(wh)
    return wh.read("kpi_daily_asset")


def refresh_kpi_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run both loads, then refresh the KPI rows of exactly the days they touched."""
    wh = fresh_warehouse(spark, folder, "refresh_kpi_touched_days")
    result = etl.run_etl(wh)
    kpi_refresh.refresh_kpi_days(wh, result.touched_days)
    return wh.read("kpi_daily_asset")


def daily_asset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled daily KPIs computed from the staged feeds alone, writing nothing."""
    sp, sd, da, dd, dfl = read(spark, folder, "stg_production_hourly", "stg_downtime_events",
                               "dim_asset", "dim_date", "dim_field")
    return summary.daily_asset_summary(sp, sd, da, dd, dfl)


def export_kpi_by_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuilt KPI rows written to a month-partitioned folder (only written months replaced)."""
    wh = fresh_warehouse(spark, folder, "export_kpi_by_month")
    rows = kpi_refresh.compute_kpi(wh)
    return kpi_refresh.export_kpi_by_month(rows, target or scratch_dir(spark, "kpi_by_month"))


def restart_production_load(spark: SparkSession, folder: str) -> DataFrame:
    """A production load stopped after logging its rejects, run again, then run once more.

    The rerun replaces the stopped attempt's log rows and the second full run
    changes nothing, so the fact and log equal those of one clean run.
    """
    wh = fresh_warehouse(spark, folder, "restart_production_load")
    staged = wh.read("stg_production_hourly")
    batch = etl.batch_name("production", staged)
    # First attempt: stopped after its reject rows were logged.
    from petromart.operators.validation import classify_readings, production_reject_log

    classified = classify_readings(staged, wh.read("dim_asset"), wh.read("dim_date"))
    etl.write_rejects(wh, production_reject_log(classified), batch, None)
    etl.load_production(wh, staged, batch=batch)
    etl.load_production(wh, staged, batch=batch)
    return wh.read("fact_production_hourly")


# Arrival mark from which the incremental downtime load starts.
INCREMENTAL_START_MARK = datetime(2025, 12, 1, 0, 0, 0)


def incremental_load_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents appended by one incremental run after the stored arrival mark."""
    wh = fresh_warehouse(spark, folder, "incremental_load_downtime")
    rows = incremental.load_downtime_incremental(wh, INCREMENTAL_START_MARK)
    if rows is None:
        return spark.createDataFrame([], wh.read("fact_downtime_events").withColumn(
            "load_id", F.lit(0).cast("long")).select(*INCIDENT_ROW_COLUMNS).schema)
    return rows.select(*INCIDENT_ROW_COLUMNS)


def stage_production_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed production CSV lines parsed into staged readings with new load ids."""
    from petromart.plans import feeds

    wh = fresh_warehouse(spark, folder, "stage_production_feed")
    result = feeds.stage_feed(wh, wh.read("feed_lines"), "production")
    return result.rows


def stage_downtime_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed downtime CSV lines parsed into staged incidents with new load ids."""
    from petromart.plans import feeds

    wh = fresh_warehouse(spark, folder, "stage_downtime_feed")
    result = feeds.stage_feed(wh, wh.read("feed_lines"), "downtime")
    return result.rows


def feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files to labelled KPI rows of the days the load touched."""
    from petromart.plans import feeds

    wh = fresh_warehouse(spark, folder, "feed_to_report")
    report, _ = feeds.feed_to_report(wh, wh.read("feed_lines"))
    return report


def production_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored asset-days whose totals a production load changes, before and after it."""
    wh = fresh_warehouse(spark, folder, "production_restatements")
    before = wh.read("fact_production_hourly")
    etl.load_production(wh)
    return etl.production_restatements(before, wh.read("fact_production_hourly"))


def fill_shut_in_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Zero readings added for hours in which an asset was shut in, so that they do not pass for missing data."""
    return etl.fill_shut_in_hours(fresh_warehouse(spark, folder, "fill_shut_in_hours"))


def migrate_history(spark: SparkSession, folder: str) -> DataFrame:
    """All stored readings moved through staging into a new warehouse, reconciled by month."""
    from petromart.plans import migration

    old = fresh_warehouse(spark, folder, "migrate_history_from")
    return migration.migrate_history(old, Warehouse(spark, scratch_dir(spark, "migrate_history")))


def production_as_known_on(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily total that was ever known, kept with its period, so that any past report can be repeated."""
    wh = fresh_warehouse(spark, folder, "production_as_known_on")
    classified = classify_readings(wh.read("stg_production_hourly"), wh.read("dim_asset"), wh.read("dim_date"))
    wh.replace(history.HISTORY, history.production_as_known_on(classified))
    return wh.read(history.HISTORY)


def hub_volume_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Hub volumes dealt to the wells of their field; those of days without a well go to a table of their own."""
    wh = fresh_warehouse(spark, folder, "hub_volume_allocation")
    shares, apart = wells.hub_volume_allocation(wh.read("fact_production_hourly"), wh.read("dim_asset"))
    with wh.together():
        wh.replace(wells.ALLOCATED, shares)
        wh.replace(wells.UNALLOCATED, apart)
    return wh.read(wells.ALLOCATED)


# The faulty source taken back by the sample withdrawal, and when it arrived.
FAULTY_SOURCE = "upper(trim(source_system)) = 'SCADA_B' and load_dtm >= timestamp_ntz'2025-10-01' and load_dtm < timestamp_ntz'2025-10-15'"


def withdraw_faulty_source(spark: SparkSession, folder: str, faulty: str = FAULTY_SOURCE) -> DataFrame:
    """Readings of a faulty source taken back after a load, with what stands in their place."""
    wh = fresh_warehouse(spark, folder, "withdraw_faulty_source")
    before = wh.read("fact_production_hourly")
    etl.load_production(wh)
    return corrections.withdraw_readings(wh, F.expr(faulty), before)


def replay_rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that a load rejected, loaded once names and calendar are repaired."""
    wh = fresh_warehouse(spark, folder, "replay_rejected_readings")
    return corrections.replay_rejected_readings(wh, etl.load_production(wh).classified)


def archive_loaded_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Both loads, then what they processed moved to the archive; rows moved per feed and month."""
    wh = fresh_warehouse(spark, folder, "archive_loaded_staging")
    return corrections.archive_loaded_staging(wh, etl.run_etl(wh))
