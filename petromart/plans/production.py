"""Production analytics over the hourly fact: ratios, rolling sums, coverage, roll-ups.

All are grouped aggregates: Spark sums map-side before shuffling, so even
an asset reporting many times an hour costs one partial row per task.
Distinct counts are written as two aggregation levels (first per asset,
then per group) instead of a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petromart.operators.joins import join_group_facts, sized_broadcast, with_asset


def _daily(fact: DataFrame, *volumes: str) -> DataFrame:
    return fact.groupBy("asset_id", "date_key").agg(
        *[F.sum(v).cast("decimal(22,2)").alias(v) for v in volumes])


def water_cut_daily(fact: DataFrame) -> DataFrame:
    """Water as a share of total liquid per asset-day (NULL when no liquid)."""
    d = _daily(fact, "oil_bbl", "water_bbl")
    liquid = F.col("oil_bbl") + F.col("water_bbl")
    return d.withColumn("water_cut", F.when(liquid != 0, F.col("water_bbl").cast("double") / liquid.cast("double")))


WATER_CUT_DAILY_SQL = """
SELECT asset_id, date_key, CAST(SUM(oil_bbl) AS DECIMAL(22,2)) AS oil_bbl, CAST(SUM(water_bbl) AS DECIMAL(22,2)) AS water_bbl,
  CASE WHEN SUM(oil_bbl) + SUM(water_bbl) <> 0
       THEN CAST(SUM(water_bbl) AS DOUBLE) / CAST(SUM(oil_bbl) + SUM(water_bbl) AS DOUBLE) END AS water_cut
FROM fact_production_hourly GROUP BY 1, 2
"""


def gas_oil_ratio_daily(fact: DataFrame) -> DataFrame:
    """Gas-oil ratio per asset-day in standard cubic feet per barrel (NULL without oil)."""
    d = _daily(fact, "oil_bbl", "gas_mcf")
    return d.withColumn("gor_scf_per_bbl", F.when(
        F.col("oil_bbl") != 0, F.col("gas_mcf").cast("double") * 1000.0 / F.col("oil_bbl").cast("double")))


GAS_OIL_RATIO_DAILY_SQL = """
SELECT asset_id, date_key, CAST(SUM(oil_bbl) AS DECIMAL(22,2)) AS oil_bbl, CAST(SUM(gas_mcf) AS DECIMAL(22,2)) AS gas_mcf,
  CASE WHEN SUM(oil_bbl) <> 0 THEN CAST(SUM(gas_mcf) AS DOUBLE) * 1000.0 / CAST(SUM(oil_bbl) AS DOUBLE) END
    AS gor_scf_per_bbl
FROM fact_production_hourly GROUP BY 1, 2
"""


def rolling_7day_oil(fact: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day oil per asset for each day with readings.

    The window runs over one row per asset-day (bounded by the calendar),
    ordered by day number, spanning the day and the six before it.
    """
    daily = (fact.groupBy("asset_id", F.col("prod_dt").cast("date").alias("day"))
             .agg(F.sum("oil_bbl").cast("decimal(22,2)").alias("oil_bbl_day")))
    daynum = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("asset_id").orderBy(daynum).rangeBetween(-6, 0)
    return daily.select(
        "asset_id", "day", "oil_bbl_day",
        F.sum("oil_bbl_day").over(w).cast("decimal(32,2)").alias("oil_bbl_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"))


ROLLING_7DAY_OIL_SQL = """
WITH daily AS (
  SELECT asset_id, CAST(prod_dt AS DATE) AS day, CAST(SUM(oil_bbl) AS DECIMAL(22,2)) AS oil_bbl_day
  FROM fact_production_hourly GROUP BY 1, 2)
SELECT d.asset_id, d.day, d.oil_bbl_day, CAST(SUM(p.oil_bbl_day) AS DECIMAL(32,2)) AS oil_bbl_7d,
       CAST(COUNT(*) AS INTEGER) AS days_with_data
FROM daily d JOIN daily p ON p.asset_id = d.asset_id AND p.day BETWEEN d.day - 6 AND d.day
GROUP BY 1, 2, 3
"""


def hourly_coverage(fact: DataFrame) -> DataFrame:
    """Per asset-day: readings, distinct clock hours covered and missing, first and last reading.

    Hours are folded into a 24-bit mask (bitwise OR), which aggregates
    map-side like a sum, and counted at the end.
    """
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("prod_dt")))
    agg = fact.groupBy("asset_id", "date_key").agg(
        F.count(F.lit(1)).alias("n_readings"), mask.alias("_mask"),
        F.min("prod_dt").alias("first_reading"), F.max("prod_dt").alias("last_reading"))
    covered = F.bit_count("_mask").cast("int")
    return agg.select("asset_id", "date_key", "n_readings", covered.alias("hours_covered"),
                      (F.lit(24) - covered).cast("int").alias("hours_missing"),
                      "first_reading", "last_reading")


HOURLY_COVERAGE_SQL = """
SELECT asset_id, date_key, COUNT(*) AS n_readings, CAST(COUNT(DISTINCT hour(prod_dt)) AS INTEGER) AS hours_covered,
       CAST(24 - COUNT(DISTINCT hour(prod_dt)) AS INTEGER) AS hours_missing,
       MIN(prod_dt) AS first_reading, MAX(prod_dt) AS last_reading
FROM fact_production_hourly GROUP BY 1, 2
"""


def source_system_mix(fact: DataFrame) -> DataFrame:
    """Share of each day's readings per source system (NULL is its own system)."""
    per = fact.groupBy("date_key", "source_system").agg(F.count(F.lit(1)).alias("n_readings"))
    totals = per.groupBy("date_key").agg(F.sum("n_readings").alias("_day"))
    return (per.join(totals, "date_key")
            .select("date_key", "source_system", "n_readings",
                    (F.col("n_readings") / F.col("_day")).cast("double").alias("share")))


SOURCE_SYSTEM_MIX_SQL = """
SELECT date_key, source_system, COUNT(*) AS n_readings,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY date_key) AS share
FROM fact_production_hourly GROUP BY 1, 2
"""


def _asset_rollup(fact: DataFrame, dim_asset: DataFrame, dim_field: DataFrame) -> DataFrame:
    """Readings with the asset's field (inner to assets, left to fields)."""
    with_a = with_asset(fact, dim_asset, ("field_id",))
    fields = sized_broadcast(dim_field.select("field_id", "field_name", "operator_name"))
    return with_a.join(fields, "field_id", "left")


def field_daily_production(fact: DataFrame, dim_asset: DataFrame, dim_field: DataFrame) -> DataFrame:
    """Daily oil, gas and water per field, with reporting asset and reading counts."""
    rows = _asset_rollup(fact, dim_asset, dim_field)
    per_asset = rows.groupBy("date_key", "field_id", "field_name", "asset_id").agg(
        F.sum("oil_bbl").alias("oil"), F.sum("gas_mcf").alias("gas"), F.sum("water_bbl").alias("water"),
        F.count(F.lit(1)).alias("n"))
    return per_asset.groupBy("date_key", "field_id", "field_name").agg(
        F.sum("oil").cast("decimal(22,2)").alias("oil_bbl"),
        F.sum("gas").cast("decimal(22,2)").alias("gas_mcf"),
        F.sum("water").cast("decimal(22,2)").alias("water_bbl"),
        F.count(F.lit(1)).alias("n_assets"), F.sum("n").cast("long").alias("n_readings"))


FIELD_DAILY_PRODUCTION_SQL = """
SELECT p.date_key, a.field_id, f.field_name, CAST(SUM(p.oil_bbl) AS DECIMAL(22,2)) AS oil_bbl,
       CAST(SUM(p.gas_mcf) AS DECIMAL(22,2)) AS gas_mcf, CAST(SUM(p.water_bbl) AS DECIMAL(22,2)) AS water_bbl,
       COUNT(DISTINCT p.asset_id) AS n_assets, COUNT(*) AS n_readings
FROM fact_production_hourly p JOIN dim_asset a ON a.asset_id = p.asset_id
LEFT JOIN dim_field f ON f.field_id = a.field_id
GROUP BY 1, 2, 3
"""


def operator_monthly_production(fact: DataFrame, dim_asset: DataFrame, dim_field: DataFrame) -> DataFrame:
    """Monthly volumes and reporting asset count per operator (NULL operator is one group)."""
    rows = _asset_rollup(fact, dim_asset, dim_field).withColumn(
        "month", F.trunc(F.col("prod_dt").cast("date"), "month"))
    per_asset = rows.groupBy("month", "operator_name", "asset_id").agg(
        F.sum("oil_bbl").alias("oil"), F.sum("gas_mcf").alias("gas"), F.sum("water_bbl").alias("water"))
    return per_asset.groupBy("month", "operator_name").agg(
        F.sum("oil").cast("decimal(22,2)").alias("oil_bbl"),
        F.sum("gas").cast("decimal(22,2)").alias("gas_mcf"),
        F.sum("water").cast("decimal(22,2)").alias("water_bbl"),
        F.count(F.lit(1)).alias("n_assets"))


OPERATOR_MONTHLY_PRODUCTION_SQL = """
SELECT CAST(date_trunc('month', p.prod_dt) AS DATE) AS month, f.operator_name,
       CAST(SUM(p.oil_bbl) AS DECIMAL(22,2)) AS oil_bbl, CAST(SUM(p.gas_mcf) AS DECIMAL(22,2)) AS gas_mcf,
       CAST(SUM(p.water_bbl) AS DECIMAL(22,2)) AS water_bbl, COUNT(DISTINCT p.asset_id) AS n_assets
FROM fact_production_hourly p JOIN dim_asset a ON a.asset_id = p.asset_id
LEFT JOIN dim_field f ON f.field_id = a.field_id
GROUP BY 1, 2
"""


def inactive_assets_reporting(fact: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Readings recorded against assets whose master status is exactly INACTIVE."""
    inactive = dim_asset.where(F.col("status") == "INACTIVE").select("asset_id", "asset_name")
    per = fact.join(sized_broadcast(inactive.select("asset_id")), "asset_id", "left_semi").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("prod_dt").alias("first_reading"),
        F.max("prod_dt").alias("last_reading"),
        F.sum("oil_bbl").cast("decimal(22,2)").alias("oil_bbl"),
        F.sum("gas_mcf").cast("decimal(22,2)").alias("gas_mcf"),
        F.sum("water_bbl").cast("decimal(22,2)").alias("water_bbl"))
    return per.join(inactive, "asset_id").select(
        "asset_id", "asset_name", "n_readings", "first_reading", "last_reading", "oil_bbl", "gas_mcf", "water_bbl")


INACTIVE_ASSETS_REPORTING_SQL = """
SELECT p.asset_id, a.asset_name, COUNT(*) AS n_readings, MIN(p.prod_dt) AS first_reading,
       MAX(p.prod_dt) AS last_reading, CAST(SUM(p.oil_bbl) AS DECIMAL(22,2)) AS oil_bbl,
       CAST(SUM(p.gas_mcf) AS DECIMAL(22,2)) AS gas_mcf, CAST(SUM(p.water_bbl) AS DECIMAL(22,2)) AS water_bbl
FROM fact_production_hourly p JOIN dim_asset a ON a.asset_id = p.asset_id
WHERE a.status = 'INACTIVE'
GROUP BY 1, 2
"""


def readings_before_start(fact: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Per asset, readings dated before its recorded start date."""
    starts = dim_asset.where(F.col("start_date").isNotNull()).select("asset_id", "start_date")
    early = fact.join(sized_broadcast(starts), "asset_id").where(F.col("prod_dt").cast("date") < F.col("start_date"))
    return early.groupBy("asset_id", "start_date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("prod_dt").alias("first_reading"))


READINGS_BEFORE_START_SQL = """
SELECT p.asset_id, a.start_date, COUNT(*) AS n_readings, MIN(p.prod_dt) AS first_reading
FROM fact_production_hourly p JOIN dim_asset a ON a.asset_id = p.asset_id
WHERE a.start_date IS NOT NULL AND CAST(p.prod_dt AS DATE) < a.start_date
GROUP BY 1, 2
"""


def reading_outliers(fact: DataFrame) -> DataFrame:
    """Readings whose oil lies more than three population standard deviations from the asset mean.

    Assets with fewer than 24 readings or no spread are skipped.  The
    per-asset statistics are one aggregate; readings are then joined back
    to them (the statistics table has one row per asset).
    """
    stats = (fact.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("oil_bbl").cast("double")).alias("asset_mean"),
        F.stddev_pop(F.col("oil_bbl").cast("double")).alias("asset_stddev"))
        .where((F.col("_n") >= 24) & (F.col("asset_stddev") > 0)).drop("_n"))
    joined = join_group_facts(fact.select("asset_id", "prod_dt", "oil_bbl"), stats, "asset_id", "prod_dt")
    z = (F.col("oil_bbl").cast("double") - F.col("asset_mean")) / F.col("asset_stddev")
    return (joined.withColumn("z", z).where(F.abs(F.col("z")) > 3)
            .select("asset_id", "prod_dt", "oil_bbl", "asset_mean", "asset_stddev", "z"))


READING_OUTLIERS_SQL = """
WITH stats AS (
  SELECT asset_id, COUNT(*) AS n, AVG(CAST(oil_bbl AS DOUBLE)) AS asset_mean,
         STDDEV_POP(CAST(oil_bbl AS DOUBLE)) AS asset_stddev
  FROM fact_production_hourly GROUP BY 1)
SELECT p.asset_id, p.prod_dt, p.oil_bbl, s.asset_mean, s.asset_stddev,
       (CAST(p.oil_bbl AS DOUBLE) - s.asset_mean) / s.asset_stddev AS z
FROM fact_production_hourly p JOIN stats s ON s.asset_id = p.asset_id
WHERE s.n >= 24 AND s.asset_stddev > 0
  AND abs(CAST(p.oil_bbl AS DOUBLE) - s.asset_mean) > 3 * s.asset_stddev
"""


def decline_curve_fit(fact: DataFrame, dim_asset: DataFrame, min_days: int = 10) -> DataFrame:
    """Exponential decline ln q = a - D t per well, fitted by least squares over producing days.

    Daily oil is summed per well; Spark's built-in regression aggregates
    give slope and fit quality in one pass.  t counts days from the well's
    first producing day, so a is the fitted log-rate on that day.
    """
    wells = dim_asset.where(F.col("asset_type") == "WELL").select("asset_id")
    daily = (fact.join(sized_broadcast(wells), "asset_id", "left_semi")
             .groupBy("asset_id", F.col("prod_dt").cast("date").alias("day"))
             .agg(F.sum("oil_bbl").alias("q")).where(F.col("q") > 0))
    x = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("double")
    y = F.ln(F.col("q").cast("double"))
    pts = daily.select("asset_id", x.alias("x"), y.alias("y"))
    fit = pts.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("x").alias("x0"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2_raw"), F.var_pop("y").alias("var_y"))
    return fit.where(F.col("n_days") >= min_days).select(
        "asset_id",
        F.exp(F.col("intercept") + F.col("slope") * F.col("x0")).alias("qi_bbl_day"),
        (-F.col("slope")).alias("decline_per_day"),
        "n_days",
        F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2"))


DECLINE_CURVE_FIT_SQL = """
WITH daily AS (
  SELECT p.asset_id, CAST(p.prod_dt AS DATE) AS day, SUM(p.oil_bbl) AS q
  FROM fact_production_hourly p JOIN dim_asset a ON a.asset_id = p.asset_id AND a.asset_type = 'WELL'
  GROUP BY 1, 2 HAVING SUM(p.oil_bbl) > 0
), pts AS (
  SELECT asset_id, CAST(date_diff('day', MIN(day) OVER (PARTITION BY asset_id), day) AS DOUBLE) AS t,
         ln(CAST(q AS DOUBLE)) AS y
  FROM daily
), fit AS (
  SELECT asset_id, COUNT(*) AS n_days, regr_slope(y, t) AS b, regr_intercept(y, t) AS a,
         var_pop(y) AS var_y, regr_r2(y, t) AS r2
  FROM pts GROUP BY 1
)
SELECT asset_id, exp(a) AS qi_bbl_day, -b AS decline_per_day, n_days,
       CASE WHEN var_y > 0 THEN r2 END AS r2
FROM fit WHERE n_days >= 10
"""


def reading_gap_runs(fact: DataFrame, min_hours: int = 1) -> DataFrame:
    """Runs of consecutive clock hours without any reading, inside each asset's reporting span.

    Readings are first reduced to distinct (asset, hour) stamps, so a
    busy asset contributes at most one row per hour of its span however
    often it reports; a window over those stamps finds each next reported
    hour.  A run starts one hour after a reported hour and ends one hour
    before the next; ``min_hours`` drops shorter runs.
    """
    hour = F.make_timestamp_ntz(F.year("prod_dt"), F.month("prod_dt"), F.dayofmonth("prod_dt"),
                                F.hour("prod_dt"), F.lit(0), F.lit(0))
    stamps = fact.select("asset_id", hour.alias("hour")).distinct()
    w = Window.partitionBy("asset_id").orderBy("hour")
    nxt = stamps.withColumn("_next", F.lead("hour").over(w))
    missing = (F.timestamp_diff("HOUR", F.col("hour"), F.col("_next")) - 1).cast("long")
    return (nxt.where(F.col("_next").isNotNull()).withColumn("missing_hours", missing)
            .where(F.col("missing_hours") >= min_hours)
            .select("asset_id",
                    (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    "missing_hours"))


READING_GAP_RUNS_SQL = """
WITH stamps AS (SELECT DISTINCT asset_id, date_trunc('hour', prod_dt) AS hour FROM fact_production_hourly),
nxt AS (SELECT asset_id, hour, lead(hour) OVER (PARTITION BY asset_id ORDER BY hour) AS nxt FROM stamps)
SELECT asset_id, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, nxt) - 1 AS missing_hours
FROM nxt WHERE nxt IS NOT NULL AND date_diff('hour', hour, nxt) - 1 >= 1
"""
