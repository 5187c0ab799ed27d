"""Moving the stored readings of one warehouse into a new one by way of staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.functions.expressions import format_timestamp, name_key
from petromart.operators.joins import sized_broadcast
from petromart.operators.keys import freeze
from petromart.operators.validation import classify_readings
from petromart.plans import etl, feeds
from petromart.sources.warehouse import Warehouse

BATCH = "history"


def unambiguous_names(dim_asset: DataFrame) -> DataFrame:
    """(asset_id, asset_name) of the assets whose name the loaders match to no other."""
    names = dim_asset.groupBy(name_key("asset_name").alias("key")).agg(
        F.count("*").alias("n"), F.min("asset_id").alias("asset_id"), F.min("asset_name").alias("asset_name"))
    return names.where((F.col("n") == 1) & F.col("key").isNotNull()).select("asset_id", "asset_name")


def migrate_history(old: Warehouse, new: Warehouse, run_ts: str | None = None) -> DataFrame:
    """Stage all stored readings of ``old`` as plain text rows in the empty warehouse ``new``, load them, and reconcile by month.

    Readings of unknown assets, and of assets that share a name, cannot be
    told by name: they are left out and listed in ``left_out_readings``.  Per
    month, ``n_source`` = ``n_left_out`` + ``n_rejected`` + ``n_loaded``.
    """
    for dimension in ("dim_field", "dim_asset", "dim_date"):
        new.replace(dimension, old.read(dimension))
    stored = old.read("fact_production_hourly")
    named = freeze(stored.join(sized_broadcast(unambiguous_names(old.read("dim_asset"))), "asset_id", "left"))
    left_out = named.where("asset_name is null")
    new.replace_batch("left_out_readings", left_out.select(*stored.columns), BATCH)
    plain = named.where("asset_name is not null").select(
        "asset_name", format_timestamp("prod_dt").alias("prod_ts"), *(F.col(c).cast("string").alias(c) for c in ("oil_bbl", "gas_mcf", "water_bbl")))
    staged = feeds.stage_rows(new, plain, "production", BATCH, run_ts)
    etl.load_production(new, staged, run_ts, BATCH)
    rejected = classify_readings(staged, new.read("dim_asset"), new.read("dim_date")).where("err_code is not null")

    def monthly(rows: DataFrame, count: str, oil: str | None = None) -> DataFrame:
        sums = [F.count("*").alias(count)] + ([F.sum("oil_bbl").cast("decimal(22,2)").alias(oil)] if oil else [])
        return rows.groupBy(F.trunc(F.col("prod_dt").cast("date"), "month").alias("month")).agg(*sums)

    parts = [monthly(stored, "n_source", "oil_source"), monthly(left_out, "n_left_out"), monthly(rejected, "n_rejected"),
             monthly(new.read("fact_production_hourly"), "n_loaded", "oil_loaded")]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)" if c.startswith("oil") else "long").alias(c)
    return months.groupBy("month").agg(*map(total, ("n_source", "n_left_out", "n_rejected", "n_loaded", "oil_source", "oil_loaded")))


MIGRATED_MONTHS_SQL = """
WITH named AS (
  SELECT f.*, d.date_key IS NOT NULL AS dated, a.asset_id IS NULL OR a.n > 1 AS left_out
  FROM fact_production_hourly f
  LEFT JOIN (SELECT asset_id, COUNT(*) OVER (PARTITION BY upper(trim(asset_name, ' '))) AS n FROM dim_asset) a ON a.asset_id = f.asset_id
  LEFT JOIN dim_date d ON d.date_key = CAST(strftime(f.prod_dt, '%Y%m%d') AS INTEGER)
), judged AS (
  SELECT *, NOT left_out AND dated AND oil_bbl >= 0 AND gas_mcf >= 0 AND water_bbl >= 0 AS loaded FROM named)
SELECT CAST(date_trunc('month', prod_dt) AS DATE) AS month, COUNT(*) AS n_source, COUNT(*) FILTER (left_out) AS n_left_out,
       COUNT(*) FILTER (NOT left_out AND NOT loaded) AS n_rejected, COUNT(*) FILTER (loaded) AS n_loaded,
       CAST(SUM(oil_bbl) AS DECIMAL(22,2)) AS oil_source,
       CAST(coalesce(SUM(oil_bbl) FILTER (loaded), 0) AS DECIMAL(22,2)) AS oil_loaded
FROM judged GROUP BY 1
"""
