"""Production totals as they were known on any past day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petromart.operators.validation import CLASSIFIED_READINGS_SQL

HISTORY = "production_history"
_TOTALS = ("n_readings", "oil_bbl", "gas_mcf", "water_bbl")


def production_as_known_on(classified: DataFrame) -> DataFrame:
    """Every total that an asset-day has had, with the first and last day on which it was what the arrived readings gave.

    Of several readings for one time the highest ``load_id`` counts, once it has
    arrived.  ``known_to`` is NULL for totals that still hold.  Each reading is
    turned into what its arrival changed, so no day's readings are added up twice.
    """
    valid = classified.where("err_code is null").select(
        "asset_id", "date_key", "prod_dt", F.col("load_dtm").cast("date").alias("known_from"),
        F.struct("load_id", F.col("oil_n").alias("oil_bbl"), F.col("gas_n").alias("gas_mcf"), F.col("water_n").alias("water_bbl")).alias("_new"))
    arrived = valid.groupBy("asset_id", "date_key", "prod_dt", "known_from").agg(F.max("_new").alias("_new"))
    earlier = Window.partitionBy("asset_id", "prod_dt").orderBy("known_from").rowsBetween(Window.unboundedPreceding, -1)
    changed = arrived.withColumn("_old", F.max("_new").over(earlier)).where("_old is null or _new.load_id > _old.load_id")
    by_day = changed.groupBy("asset_id", "date_key", "known_from").agg(
        F.count_if(F.col("_old").isNull()).alias("n_readings"),
        *(F.sum(F.col(f"_new.{c}") - F.coalesce(f"_old.{c}", F.lit(0))).alias(c) for c in _TOTALS[1:]))
    real = by_day.where(" or ".join(f"{c} <> 0" for c in _TOTALS))
    days = Window.partitionBy("asset_id", "date_key").orderBy("known_from")  # arrival days of one asset-day
    return real.select(
        "asset_id", "date_key", "known_from", F.date_sub(F.lead("known_from").over(days), 1).alias("known_to"),
        F.sum("n_readings").over(days).alias("n_readings"), *(F.sum(c).over(days).cast("decimal(22,2)").alias(c) for c in _TOTALS[1:]))


def totals_known_on(history: DataFrame, day: date) -> DataFrame:
    """The daily totals as a report on ``day`` would have shown them at its end."""
    return history.where((F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") >= F.lit(day)))).select(
        "asset_id", "date_key", *_TOTALS)


# The same by adding up every asset-day anew for each day on which something arrived for it.
PRODUCTION_AS_KNOWN_ON_SQL = f"""
WITH valid AS (SELECT *, CAST(load_dtm AS DATE) AS k FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NULL
), arrival_days AS (SELECT DISTINCT asset_id, date_key, k FROM valid
), latest AS (
  SELECT a.asset_id, a.date_key, a.k, v.prod_dt, arg_max(oil_n, load_id) AS oil, arg_max(gas_n, load_id) AS gas, arg_max(water_n, load_id) AS water
  FROM arrival_days a JOIN valid v ON v.asset_id = a.asset_id AND v.date_key = a.date_key AND v.k <= a.k GROUP BY ALL
), totals AS (
  SELECT asset_id, date_key, k, COUNT(*) AS n_readings, SUM(oil) AS oil_bbl, SUM(gas) AS gas_mcf, SUM(water) AS water_bbl FROM latest GROUP BY ALL
), marked AS (
  SELECT *, lag((n_readings, oil_bbl, gas_mcf, water_bbl)) OVER (PARTITION BY asset_id, date_key ORDER BY k) AS old FROM totals
)
SELECT asset_id, date_key, k AS known_from, CAST(lead(k) OVER (PARTITION BY asset_id, date_key ORDER BY k) - 1 AS DATE) AS known_to,
       n_readings, oil_bbl, gas_mcf, water_bbl
FROM marked WHERE old IS NULL OR old <> (n_readings, oil_bbl, gas_mcf, water_bbl)
"""
