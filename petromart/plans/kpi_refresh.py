"""Maintaining the daily KPI table from the two facts.

* :func:`refresh_kpi_range` replaces the rows of an inclusive date range,
  including days that no longer produce a row.
* :func:`refresh_kpi_days` does the same for an explicit set of days (the
  days a load touched).
* :func:`rebuild_kpi_full` recomputes every day.

New rows are computed and written before they take the place of the old ones,
so a value that does not fit its column (an overflow raises under ANSI mode)
fails the refresh and leaves the table as it was.  Other days are not touched.  Only the chosen days of both facts are read: readings by their
``date_key`` partition, incidents by start day.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.functions.expressions import date_key, run_time_text
from petromart.operators.kpi import KPI_COLUMNS, day_key, filter_date_range, kpi_rows, started_between
from petromart.session import described
from petromart.sources.warehouse import Warehouse


def compute_kpi(wh: Warehouse, days: list[int] | None = None, run_ts: str | None = None) -> DataFrame:
    """KPI rows computed from the facts, for the given days or for all days."""
    prod = wh.read("fact_production_hourly")
    down = wh.read("fact_downtime_events")
    if days is not None:
        prod = prod.where(F.col("date_key").isin(days))
        first, last = (datetime.strptime(str(d), "%Y%m%d").date() for d in (min(days), max(days)))
        down = started_between(down, first, last).where(date_key(F.col("start_dt").cast("date")).isin(days))
    return kpi_rows(prod, down, run_ts).select(*KPI_COLUMNS)


def refresh_kpi_range(wh: Warehouse, from_date: date | str, to_date: date | str,
                      run_ts: str | None = None) -> bool:
    """Replace the KPI rows of [from_date, to_date]; a reversed range changes nothing."""
    lo, hi = day_key(from_date), day_key(to_date)
    if lo > hi:
        return False
    prod, down = filter_date_range(wh.read("fact_production_hourly"), wh.read("fact_downtime_events"),
                                   from_date, to_date)
    new = kpi_rows(prod, down, run_time_text(run_ts)).select(*KPI_COLUMNS)
    with described(wh.spark, f"KPI refresh {lo}-{hi}"):
        stored = wh.read("kpi_daily_asset").where(F.col("date_key").between(lo, hi)).select("date_key").distinct()
        wh.replace_days("kpi_daily_asset", new, [r["date_key"] for r in stored.collect()])  # a row for each day at most
    return True


def refresh_kpi_days(wh: Warehouse, days: list[int], run_ts: str | None = None) -> bool:
    """Replace the KPI rows of the given days (all stored rows of those days go)."""
    if not days:
        return False
    new = compute_kpi(wh, days, run_time_text(run_ts))
    with described(wh.spark, f"KPI refresh of {len(days)} days"):
        wh.replace_days("kpi_daily_asset", new, days)
    return True


def rebuild_kpi_full(wh: Warehouse, run_ts: str | None = None) -> None:
    """Recompute the KPI table over all dates; nothing of the previous table survives."""
    with described(wh.spark, "KPI rebuild"):
        wh.replace("kpi_daily_asset", compute_kpi(wh, None, run_time_text(run_ts)))


def export_kpi_by_month(kpi: DataFrame, folder: str) -> DataFrame:
    """Write KPI rows to ``folder`` partitioned by yyyyMM month, replacing only the months written.

    Returns the folder's rows as read back.
    """
    spark = kpi.sparkSession
    rows = kpi.withColumn("month", F.expr("cast(date_key div 100 as int)"))
    (rows.hint("rebalance", F.col("month"))
     .sortWithinPartitions("month", "date_key", "asset_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(folder))
    back = spark.read.option("basePath", folder).parquet(folder)
    return back.select(*[back[c].cast(t).alias(c) for c, t in
                         [(f.name, f.dataType) for f in kpi.schema.fields]],
                       back["month"].cast("int").alias("month"))
