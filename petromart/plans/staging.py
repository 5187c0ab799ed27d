"""Analyses of the staged feeds: resends, duplicates, lateness, rejects and name problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.functions.expressions import name_key
from petromart.operators.joins import sized_broadcast
from petromart.operators.validation import (
    CLASSIFIED_INCIDENTS_SQL,
    CLASSIFIED_READINGS_SQL,
    MISSING_DIM_DATE,
    UNKNOWN_ASSET,
    downtime_reject_log,
    latest_per_key,
    production_reject_log,
    valid_readings,
)

CONTENT = ["asset_name", "prod_ts", "oil_bbl", "gas_mcf", "water_bbl", "source_system"]


def duplicate_resends(staged: DataFrame) -> DataFrame:
    """Staged readings sent more than once with identical raw content (NULL equals NULL).

    Few rows repeat, so nothing is gained by counting within the tasks that read
    them: each would hold the content of all its rows, and staged text is many
    times larger in memory than in its files.
    """
    grouped = staged.repartition(*CONTENT).groupBy(*CONTENT).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
        F.timestamp_diff("SECOND", F.min("load_dtm"), F.max("load_dtm")).alias("spread_seconds"))
    return grouped.where(F.col("n_copies") >= 2).select(
        "asset_name", "prod_ts", "n_copies", "first_load_id", "last_load_id", "spread_seconds")


DUPLICATE_RESENDS_SQL = """
SELECT asset_name, prod_ts, COUNT(*) AS n_copies, MIN(load_id) AS first_load_id, MAX(load_id) AS last_load_id,
       date_diff('second', MIN(load_dtm), MAX(load_dtm)) AS spread_seconds
FROM stg_production_hourly
GROUP BY asset_name, prod_ts, oil_bbl, gas_mcf, water_bbl, source_system
HAVING COUNT(*) >= 2
"""


def calendar_gaps(classified: DataFrame) -> DataFrame:
    """Days of otherwise valid readings that have no calendar row."""
    gaps = classified.where(F.col("err_code") == MISSING_DIM_DATE)
    per_asset = gaps.groupBy(F.col("prod_dt").cast("date").alias("missing_date"), "date_key", "asset_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_asset.groupBy("missing_date", "date_key").agg(
        F.sum("n").cast("long").alias("n_readings"), F.count(F.lit(1)).alias("n_assets"))


CALENDAR_GAPS_SQL = f"""
SELECT CAST(prod_dt AS DATE) AS missing_date, date_key, COUNT(*) AS n_readings, COUNT(DISTINCT asset_id) AS n_assets
FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code = 'MISSING_DIM_DATE' GROUP BY 1, 2
"""


def reject_summary(classified_readings: DataFrame, classified_incidents: DataFrame) -> DataFrame:
    """Rejected staged rows per loader, reason and arrival day."""
    rejects = (production_reject_log(classified_readings)
               .unionByName(downtime_reject_log(classified_incidents)))
    return rejects.groupBy("process_name", "err_code", F.col("load_dtm").cast("date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_rows"))


REJECT_SUMMARY_SQL = f"""
SELECT 'sp_load_production_hourly' AS process_name, err_code, CAST(load_dtm AS DATE) AS arrival_date,
       COUNT(*) AS n_rows
FROM ({CLASSIFIED_READINGS_SQL}) r WHERE err_code IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'sp_load_downtime_events', err_code, CAST(load_dtm AS DATE), COUNT(*)
FROM ({CLASSIFIED_INCIDENTS_SQL}) i WHERE err_code IS NOT NULL GROUP BY 1, 2, 3
"""


def duplicate_reading_keys(classified: DataFrame) -> DataFrame:
    """Keys held by two or more valid readings: which load wins and how many versions differ."""
    valid = valid_readings(classified)
    versions = valid.groupBy("asset_id", "prod_dt", "oil_bbl", "gas_mcf", "water_bbl", "source_system").agg(
        F.count(F.lit(1)).alias("n"), F.max("load_id").alias("m"))
    out = versions.groupBy("asset_id", "prod_dt").agg(
        F.sum("n").cast("long").alias("n_rows"), F.max("m").alias("kept_load_id"),
        F.count(F.lit(1)).alias("n_versions"))
    return out.where(F.col("n_rows") >= 2)


DUPLICATE_READING_KEYS_SQL = f"""
WITH v AS (SELECT * FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NULL),
versions AS (
  SELECT asset_id, prod_dt, oil_n, gas_n, water_n, source_system, COUNT(*) AS n, MAX(load_id) AS m
  FROM v GROUP BY 1, 2, 3, 4, 5, 6)
SELECT asset_id, prod_dt, SUM(n)::BIGINT AS n_rows, MAX(m) AS kept_load_id, COUNT(*) AS n_versions
FROM versions GROUP BY 1, 2 HAVING SUM(n) >= 2
"""


def ambiguous_asset_names(dim_asset: DataFrame, stg_production: DataFrame, stg_downtime: DataFrame) -> DataFrame:
    """Normalised names shared by several master assets, and the staged rows they affect."""
    shared = (dim_asset.groupBy(name_key("asset_name").alias("name_key"))
              .agg(F.count(F.lit(1)).alias("n_assets"), F.array_sort(F.collect_list("asset_id")).alias("asset_ids"))
              .where(F.col("n_assets") >= 2))
    staged = (stg_production.select(name_key("asset_name").alias("name_key"))
              .unionByName(stg_downtime.select(name_key("asset_name").alias("name_key")))
              .where(F.col("name_key").isNotNull())
              .join(sized_broadcast(shared.select("name_key")), "name_key", "left_semi")
              .groupBy("name_key").agg(F.count(F.lit(1)).alias("n_staged_rows")))
    return (shared.join(staged, "name_key", "left")
            .select("name_key", "n_assets", "asset_ids",
                    F.coalesce(F.col("n_staged_rows"), F.lit(0)).cast("long").alias("n_staged_rows")))


AMBIGUOUS_ASSET_NAMES_SQL = """
WITH shared AS (
  SELECT upper(trim(asset_name)) AS name_key, COUNT(*) AS n_assets, list_sort(list(asset_id)) AS asset_ids
  FROM dim_asset GROUP BY 1 HAVING COUNT(*) >= 2
), staged AS (
  SELECT upper(trim(asset_name)) AS name_key FROM stg_production_hourly WHERE asset_name IS NOT NULL
  UNION ALL
  SELECT upper(trim(asset_name)) FROM stg_downtime_events WHERE asset_name IS NOT NULL
)
SELECT s.name_key, s.n_assets, s.asset_ids,
       (SELECT COUNT(*) FROM staged t WHERE t.name_key = s.name_key) AS n_staged_rows
FROM shared s
"""

# Arrival-lag buckets: label and upper bound in seconds (exclusive).
LAG_BUCKETS = [("early", 0), ("under_1h", 3600), ("1h_to_1d", 86400), ("1d_to_7d", 604800)]
LAG_OVER = "over_7d"


def late_arrival_profile(classified: DataFrame) -> DataFrame:
    """Counts of valid readings per reading day and arrival-lag bucket."""
    valid = classified.where(F.col("err_code").isNull())
    lag = F.timestamp_diff("SECOND", F.col("prod_dt"), F.col("load_dtm"))
    bucket = F.lit(LAG_OVER)
    for label, bound in reversed(LAG_BUCKETS):
        bucket = F.when(F.col("lag") < bound, F.lit(label)).otherwise(bucket)
    return (valid.withColumn("lag", lag).withColumn("lag_bucket", bucket)
            .groupBy("date_key", "lag_bucket")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.max("lag").alias("max_lag_seconds")))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH v AS (
  SELECT date_key, date_diff('second', prod_dt, load_dtm) AS lag
  FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NULL)
SELECT date_key,
  CASE WHEN lag < 0 THEN 'early' WHEN lag < 3600 THEN 'under_1h' WHEN lag < 86400 THEN '1h_to_1d'
       WHEN lag < 604800 THEN '1d_to_7d' ELSE 'over_7d' END AS lag_bucket,
  COUNT(*) AS n_readings, MAX(lag) AS max_lag_seconds
FROM v GROUP BY 1, 2
"""

# Readings count for their day only if they arrive within this many hours
# after the midnight that ends the day.
LATE_CUTOFF_HOURS = 48


def late_reading_cutoff_daily(classified: DataFrame, cutoff_hours: int = LATE_CUTOFF_HOURS) -> DataFrame:
    """Daily volumes per asset counting only readings that arrived before the cutoff."""
    valid = classified.where(F.col("err_code").isNull()).select(
        "load_id", "asset_id", "date_key", "prod_dt", F.col("oil_n").alias("oil_bbl"),
        F.col("gas_n").alias("gas_mcf"), F.col("water_n").alias("water_bbl"), "load_dtm")
    deadline = (F.date_add(F.col("prod_dt").cast("date"), 1).cast("timestamp_ntz")
                + F.expr(f"INTERVAL {int(cutoff_hours)} HOURS"))
    flagged = valid.withColumn("_on_time", F.col("load_dtm") <= deadline)
    kept = latest_per_key(flagged.where("_on_time").drop("_on_time", "load_dtm"), ["asset_id", "prod_dt"])

    sums = kept.groupBy("asset_id", "date_key").agg(
        F.sum("oil_bbl").alias("oil_bbl"), F.sum("gas_mcf").alias("gas_mcf"), F.sum("water_bbl").alias("water_bbl"),
        F.count(F.lit(1)).alias("n_kept"))
    late = flagged.groupBy("asset_id", "date_key").agg(
        F.sum(F.when(~F.col("_on_time"), 1).otherwise(0)).cast("long").alias("n_late"))
    zero = F.lit(0).cast("decimal(22,2)")
    out = late.join(sums, ["asset_id", "date_key"], "left")
    return out.select(
        "asset_id", "date_key",
        F.coalesce(F.col("oil_bbl").cast("decimal(22,2)"), zero).alias("oil_bbl"),
        F.coalesce(F.col("gas_mcf").cast("decimal(22,2)"), zero).alias("gas_mcf"),
        F.coalesce(F.col("water_bbl").cast("decimal(22,2)"), zero).alias("water_bbl"),
        F.coalesce(F.col("n_kept"), F.lit(0)).cast("long").alias("n_kept"), "n_late")


LATE_READING_CUTOFF_DAILY_SQL = f"""
WITH v AS (
  SELECT *, load_dtm <= CAST(CAST(prod_dt AS DATE) + 1 AS TIMESTAMP) + INTERVAL 48 HOUR AS on_time
  FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NULL
), kept AS (
  SELECT * FROM v WHERE on_time
  QUALIFY row_number() OVER (PARTITION BY asset_id, prod_dt ORDER BY load_id DESC) = 1
), sums AS (
  SELECT asset_id, date_key, SUM(oil_n) AS oil, SUM(gas_n) AS gas, SUM(water_n) AS water, COUNT(*) AS n_kept
  FROM kept GROUP BY 1, 2
), late AS (
  SELECT asset_id, date_key, SUM(CASE WHEN on_time THEN 0 ELSE 1 END)::BIGINT AS n_late FROM v GROUP BY 1, 2
)
SELECT l.asset_id, l.date_key, CAST(coalesce(s.oil, 0) AS DECIMAL(22,2)) AS oil_bbl,
       CAST(coalesce(s.gas, 0) AS DECIMAL(22,2)) AS gas_mcf, CAST(coalesce(s.water, 0) AS DECIMAL(22,2)) AS water_bbl,
       coalesce(s.n_kept, 0)::BIGINT AS n_kept, l.n_late
FROM late l LEFT JOIN sums s ON s.asset_id = l.asset_id AND s.date_key = l.date_key
"""

# Characters stripped from both ends of a name when proposing a repair:
# Unicode whitespace (White_Space property) and control characters.
REPAIR_STRIP_CLASS = (r"[\t\n\x0B\f\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                      r"\x{202F}\x{205F}\x{3000}\p{Cc}]")


def repaired_key(c: F.Column) -> F.Column:
    pattern = f"^{REPAIR_STRIP_CLASS}+|{REPAIR_STRIP_CLASS}+$"
    return F.upper(F.regexp_replace(c, pattern, ""))


def unknown_asset_name_repair(dim_asset: DataFrame, stg_production: DataFrame,
                              stg_downtime: DataFrame) -> DataFrame:
    """Master assets proposed for staged names unknown only because of stray whitespace or controls."""
    names = (stg_production.select("asset_name").unionByName(stg_downtime.select("asset_name"))
             .where(F.col("asset_name").isNotNull())
             .groupBy("asset_name").agg(F.count(F.lit(1)).alias("n_rows")))
    known = sized_broadcast(dim_asset.select(name_key("asset_name").alias("_k")).distinct())
    unknown = names.join(known, name_key(F.col("asset_name")) == F.col("_k"), "left_anti")
    repaired_master = (dim_asset.groupBy(repaired_key(F.col("asset_name")).alias("_rk"))
                       .agg(F.count(F.lit(1)).alias("_n"), F.min("asset_id").alias("asset_id"))
                       .where(F.col("_n") == 1).drop("_n"))
    return (unknown.withColumn("_rk", repaired_key(F.col("asset_name")))
            .join(sized_broadcast(repaired_master), "_rk")
            .select("asset_name", "asset_id", "n_rows"))


UNKNOWN_ASSET_NAME_REPAIR_SQL = """
WITH names AS (
  SELECT asset_name, COUNT(*) AS n_rows FROM (
    SELECT asset_name FROM stg_production_hourly UNION ALL SELECT asset_name FROM stg_downtime_events) s
  WHERE asset_name IS NOT NULL GROUP BY 1
), unknown AS (
  SELECT * FROM names n
  WHERE NOT EXISTS (SELECT 1 FROM dim_asset a WHERE upper(trim(a.asset_name)) = upper(trim(n.asset_name)))
), master AS (
  SELECT upper(regexp_replace(asset_name, '^[\\t\\n\\x0B\\f\\r\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\p{Cc}]+|[\\t\\n\\x0B\\f\\r\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\p{Cc}]+$', '', 'g')) AS rk,
         COUNT(*) AS n, MIN(asset_id) AS asset_id
  FROM dim_asset GROUP BY 1 HAVING COUNT(*) = 1
)
SELECT u.asset_name, m.asset_id, u.n_rows
FROM unknown u JOIN master m
  ON m.rk = upper(regexp_replace(u.asset_name, '^[\\t\\n\\x0B\\f\\r\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\p{Cc}]+|[\\t\\n\\x0B\\f\\r\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\p{Cc}]+$', '', 'g'))
"""

# Number of names returned by the heavy-hitter report.
HEAVY_HITTERS = 20


def unknown_name_heavy_hitters(classified: DataFrame, k: int = HEAVY_HITTERS) -> DataFrame:
    """The k most frequent raw names among readings rejected as unknown assets.

    Counts are exact: a grouped count combines map-side, so memory per task
    is bounded by the distinct names it sees, and the top k is taken with
    a per-partition top-k before the final merge.
    """
    rejected = classified.where((F.col("err_code") == UNKNOWN_ASSET) & F.col("asset_name").isNotNull())
    counts = rejected.groupBy("asset_name").agg(F.count(F.lit(1)).alias("n_rows_approx"))
    return counts.orderBy(F.col("n_rows_approx").desc(), F.col("asset_name")).limit(k)


def approx_distinct_reporting_assets(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting assets per day (HyperLogLog++), exact reading counts."""
    return fact.groupBy("date_key").agg(
        F.approx_count_distinct("asset_id", rsd).cast("long").alias("n_assets_approx"),
        F.count(F.lit(1)).alias("n_readings"))
