"""Staging landed CSV files, and the end-to-end run from landed files to the KPI report.

Each staging run takes the files not staged before, parses their lines,
gives the rows new load ids after the largest in the staging table, and
writes them as one batch.  The staged rows, the quarantined lines and the list
of staged files appear together, so they never disagree; a run stopped before
that is simply run again (the batch name depends only on which files it stages).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart import schemas
from petromart.operators.quality import apply_defaults
from petromart.plans import etl, kpi_refresh
from petromart.plans.reports import kpi_daily_view
from petromart.sources import feeds
from petromart.sources.warehouse import Warehouse

FEEDS = {
    "production": ("stg_production_hourly", feeds.PRODUCTION_PREFIX, feeds.PRODUCTION_FIELDS),
    "downtime": ("stg_downtime_events", feeds.DOWNTIME_PREFIX, feeds.DOWNTIME_FIELDS),
}

STAGED_COLUMNS_EXTRA = ["file_path", "line_no"]


def staged_files(wh: Warehouse) -> DataFrame:
    """Paths of the files already staged, also of those without a good line."""
    if not wh.has("staged_files"):
        return wh.spark.createDataFrame([], "file_path string")
    return wh.read("staged_files").select("file_path")


@dataclass
class StageResult:
    rows: DataFrame | None
    quarantined: DataFrame | None
    batch: str | None


def stage_feed(wh: Warehouse, lines: DataFrame, kind: str) -> StageResult:
    """Stage the not-yet-staged files of one feed; returns the staged rows and the quarantined lines."""
    table, prefix, fields = FEEDS[kind]
    fresh = lines.join(staged_files(wh), "file_path", "left_anti")
    parsed, quarantined = feeds.parse_lines(fresh, prefix, fields)
    files = fresh.where(F.col("file_path").startswith(prefix)).select("file_path").distinct()
    summary = files.agg(F.count(F.lit(1)).alias("n"),
                        F.bit_xor(F.xxhash64("file_path")).alias("h")).collect()[0]
    if not summary["n"]:
        empty = (wh.read(table).withColumn("file_path", F.lit(None).cast("string"))
                 .withColumn("line_no", F.lit(None).cast("int")).limit(0))
        return StageResult(empty, quarantined, None)
    batch = f"feed-{kind}-{summary['n']}-{summary['h'] & 0xFFFFFFFFFFFFFFFF:016x}"
    rows = parsed.withColumn("source_file", F.col("file_path"))
    with wh.together():
        numbered = etl.write_batch(wh, table, rows, batch, "load_id")
        wh.replace_batch("feed_quarantine", quarantined.withColumn("feed", F.lit(kind)), batch)
        wh.replace_batch("staged_files", files, batch)
    return StageResult(numbered.select(*schemas.columns(table), *STAGED_COLUMNS_EXTRA), quarantined, batch)


def stage_csv_folder(wh: Warehouse, folder: str, run_ts: str | None = None) -> DataFrame:
    """Stage the CSV files of both feeds below ``folder``; per file, what was staged and what was quarantined.

    ``n_chars`` sums the lengths of the staged fields.  A file without new lines, such as one staged before, has zeros.
    """
    lines = feeds.csv_folder_lines(wh.spark, folder, run_ts)
    zero = F.lit(0).cast("long")
    reports = []
    for kind, (_, prefix, fields) in FEEDS.items():
        result = stage_feed(wh, lines, kind)
        chars = sum((F.coalesce(F.length(c), F.lit(0)) for c in fields), zero)
        reports += [
            lines.where(F.col("file_path").startswith(prefix) & (F.col("line_no") == 1)).select("file_path", zero, zero, zero),
            result.rows.select("file_path", F.lit(1), zero, chars), result.quarantined.select("file_path", zero, F.lit(1), zero)]
    counts = ("n_staged", "n_quarantined", "n_chars")
    found = reduce(DataFrame.union, (r.toDF("file_path", *counts) for r in reports))
    return found.groupBy("file_path").agg(*(F.sum(c).alias(c) for c in counts))


def stage_rows(wh: Warehouse, rows: DataFrame, kind: str, batch: str, run_ts: str | None = None) -> DataFrame:
    """Stage plain rows of text as one batch with new load ids; columns that are left out take their defaults."""
    table = FEEDS[kind][0]
    full = apply_defaults(rows.drop("load_id"), schemas.SCHEMAS[table], schemas.DEFAULTS[table], run_ts).drop("load_id")
    return etl.write_batch(wh, table, full, batch, "load_id").select(*schemas.columns(table))


def feed_to_report(wh: Warehouse, lines: DataFrame, run_ts: str | None = None) -> tuple[DataFrame, list[int]]:
    """Stage both feeds, load both facts, refresh the touched KPI days and report them labelled."""
    stage_feed(wh, lines, "production")
    stage_feed(wh, lines, "downtime")
    result = etl.run_etl(wh, run_ts)
    days = result.touched_days
    kpi_refresh.refresh_kpi_days(wh, days, run_ts)
    kpi = wh.read("kpi_daily_asset").where(F.col("date_key").isin(days))
    report = kpi_daily_view(kpi, wh.read("dim_date"), wh.read("dim_asset"), wh.read("dim_field"))
    return report, days
