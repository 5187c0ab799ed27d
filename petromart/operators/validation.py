"""Validation of staged readings and incidents, and the text of their error-log rows.

Each staged row is matched to the asset master by normalised name (a name
matching several assets yields one row per asset), parsed, and given at most
one reject code: the first rule it breaks.

Readings, in rule order: UNKNOWN_ASSET, BAD_TIMESTAMP, BAD_NUMERIC (a volume
NULL or not a number), NEGATIVE_VOLUME (a volume below zero after rounding
to hundredths), MISSING_DIM_DATE (the day has no calendar row).
Incidents: UNKNOWN_ASSET, BAD_TIMESTAMP (start or end), END_BEFORE_START
(end not after start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart import schemas
from petromart.functions.expressions import (
    concat_text,
    date_key,
    duration_hours,
    format_timestamp,
    parse_timestamp,
    parse_volume,
    planned_flag,
)
from petromart.operators.joins import resolve_asset, with_calendar

UNKNOWN_ASSET = "UNKNOWN_ASSET"
BAD_TIMESTAMP = "BAD_TIMESTAMP"
BAD_NUMERIC = "BAD_NUMERIC"
NEGATIVE_VOLUME = "NEGATIVE_VOLUME"
MISSING_DIM_DATE = "MISSING_DIM_DATE"
END_BEFORE_START = "END_BEFORE_START"

VOLUMES = ("oil_bbl", "gas_mcf", "water_bbl")


def classify_readings(staged: DataFrame, dim_asset: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Staged readings with ``asset_id``, parsed ``prod_dt``, ``date_key``, volumes and ``err_code``.

    Raw columns are kept for the error log; parsed volumes are ``oil_n``,
    ``gas_n`` and ``water_n``.  ``err_code`` is NULL for a valid reading.
    """
    return judge_readings(resolve_asset(staged, dim_asset), dim_date)


def judge_readings(matched: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The same for readings whose ``asset_id`` is known already (NULL where no asset was found)."""
    parsed = matched.withColumns({
        "prod_dt": parse_timestamp("prod_ts"),
        "oil_n": parse_volume("oil_bbl"),
        "gas_n": parse_volume("gas_mcf"),
        "water_n": parse_volume("water_bbl"),
    }).withColumn("date_key", date_key("prod_dt"))
    cal = dim_date.select("date_key", F.lit(True).alias("_in_calendar"))
    flagged = with_calendar(parsed, cal, how="left", cols=("_in_calendar",))
    parsed_volumes = [F.col(c) for c in ("oil_n", "gas_n", "water_n")]
    err = (F.when(F.col("asset_id").isNull(), F.lit(UNKNOWN_ASSET))
           .when(F.col("prod_dt").isNull(), F.lit(BAD_TIMESTAMP))
           .when(_any(v.isNull() for v in parsed_volumes), F.lit(BAD_NUMERIC))
           .when(_any(v < 0 for v in parsed_volumes), F.lit(NEGATIVE_VOLUME))
           .when(F.col("_in_calendar").isNull(), F.lit(MISSING_DIM_DATE)))
    return flagged.withColumn("err_code", err).drop("_in_calendar")


def valid_readings(classified: DataFrame) -> DataFrame:
    """Fact-shaped rows of valid readings, with ``load_id`` kept for choosing the latest."""
    return classified.where(F.col("err_code").isNull()).select(
        "load_id", "asset_id", "date_key", "prod_dt",
        F.col("oil_n").alias("oil_bbl"), F.col("gas_n").alias("gas_mcf"),
        F.col("water_n").alias("water_bbl"), "source_system")


def latest_per_key(rows: DataFrame, key: list[str], order_col: str = "load_id") -> DataFrame:
    """Keep, for each key, the row with the greatest ``order_col``.

    Written as an aggregate (max of a struct led by ``order_col``) so Spark
    combines map-side before the shuffle: a key repeated millions of times
    costs one row per task, not one task holding every copy.
    """
    others = [c for c in rows.columns if c not in key and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, f"_best.{order_col}", *[f"_best.{c}" for c in others])


def production_reject_log(classified: DataFrame) -> DataFrame:
    """Error-log text for rejected readings (process, record_key, err_msg, row_payload, err_code, load_id)."""
    rejected = classified.where(F.col("err_code").isNotNull())
    raw = F.col("err_code") != F.lit(MISSING_DIM_DATE)
    asset_id_text = F.col("asset_id").cast("string")
    prod_dt_text = format_timestamp("prod_dt")
    date_key_text = F.col("date_key").cast("string")
    record_key = F.when(raw, concat_text(F.col("asset_name"), "|", F.col("prod_ts"))).otherwise(
        concat_text(asset_id_text, "|", prod_dt_text))
    err_msg = F.when(raw, concat_text("Rejected row: ", F.col("err_code"))).otherwise(
        concat_text("Rejected row: MISSING_DIM_DATE date_key=", date_key_text))
    payload = F.when(raw, concat_text(
        "asset_name=", F.col("asset_name"), "; prod_ts=", F.col("prod_ts"),
        "; oil=", F.col("oil_bbl"), "; gas=", F.col("gas_mcf"), "; water=", F.col("water_bbl"),
    )).otherwise(concat_text(
        "asset_id=", asset_id_text, "; prod_dt=", prod_dt_text, "; date_key=", date_key_text))
    return rejected.select(
        F.lit(schemas.PRODUCTION_PROCESS).alias("process_name"),
        record_key.alias("record_key"), err_msg.alias("err_msg"), payload.alias("row_payload"),
        "err_code", "load_id", "asset_id", "load_dtm")


def classify_incidents(staged: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Staged incidents with ``asset_id``, parsed ``start_dt``/``end_dt`` and ``err_code``."""
    matched = resolve_asset(staged, dim_asset)
    parsed = matched.withColumns({
        "start_dt": parse_timestamp("start_ts"),
        "end_dt": parse_timestamp("end_ts"),
    })
    err = (F.when(F.col("asset_id").isNull(), F.lit(UNKNOWN_ASSET))
           .when(F.col("start_dt").isNull() | F.col("end_dt").isNull(), F.lit(BAD_TIMESTAMP))
           .when(F.col("end_dt") <= F.col("start_dt"), F.lit(END_BEFORE_START)))
    return parsed.withColumn("err_code", err)


def valid_incidents(classified: DataFrame) -> DataFrame:
    """Fact-shaped rows of valid incidents (no event id yet), with ``load_id``."""
    return classified.where(F.col("err_code").isNull()).select(
        "load_id", "asset_id", "start_dt", "end_dt",
        duration_hours("start_dt", "end_dt").alias("duration_hours"),
        "reason_code", "reason_desc", planned_flag("is_planned").alias("is_planned"))


def downtime_reject_log(classified: DataFrame) -> DataFrame:
    """Error-log text for rejected incidents."""
    rejected = classified.where(F.col("err_code").isNotNull())
    return rejected.select(
        F.lit(schemas.DOWNTIME_PROCESS).alias("process_name"),
        concat_text(F.col("asset_name"), "|", F.col("start_ts")).alias("record_key"),
        concat_text("Rejected row: ", F.col("err_code")).alias("err_msg"),
        concat_text("asset_name=", F.col("asset_name"), "; start_ts=", F.col("start_ts"),
                    "; end_ts=", F.col("end_ts"), "; reason=", F.col("reason_code")).alias("row_payload"),
        "err_code", "load_id", "asset_id", "load_dtm")


def _any(conditions) -> F.Column:
    conditions = list(conditions)
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


# The same rules in DuckDB SQL, for checking the Spark plans: staged rows
# after the name match, with parsed values and the reject code.
CLASSIFIED_READINGS_SQL = r"""
WITH asset_names AS (
  SELECT upper(trim(asset_name)) AS name_key, asset_id FROM dim_asset
), parsed AS (
  SELECT s.*, a.asset_id,
    CASE WHEN regexp_full_match(trim(s.prod_ts), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
         THEN try_strptime(trim(s.prod_ts), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M',
                                             '%Y-%m-%dT%H:%M', '%Y-%m-%d']) END AS prod_dt,
    CASE WHEN regexp_full_match(trim(s.oil_bbl), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN try_cast(trim(s.oil_bbl) AS DECIMAL(12,2)) END AS oil_n,
    CASE WHEN regexp_full_match(trim(s.gas_mcf), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN try_cast(trim(s.gas_mcf) AS DECIMAL(12,2)) END AS gas_n,
    CASE WHEN regexp_full_match(trim(s.water_bbl), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN try_cast(trim(s.water_bbl) AS DECIMAL(12,2)) END AS water_n
  FROM stg_production_hourly s
  LEFT JOIN asset_names a ON a.name_key = upper(trim(s.asset_name))
), keyed AS (
  SELECT p.*, CAST(strftime(p.prod_dt, '%Y%m%d') AS INTEGER) AS date_key FROM parsed p
)
SELECT k.*,
  CASE WHEN k.asset_id IS NULL THEN 'UNKNOWN_ASSET'
       WHEN k.prod_dt IS NULL THEN 'BAD_TIMESTAMP'
       WHEN k.oil_n IS NULL OR k.gas_n IS NULL OR k.water_n IS NULL THEN 'BAD_NUMERIC'
       WHEN k.oil_n < 0 OR k.gas_n < 0 OR k.water_n < 0 THEN 'NEGATIVE_VOLUME'
       WHEN k.date_key NOT IN (SELECT date_key FROM dim_date) THEN 'MISSING_DIM_DATE'
  END AS err_code
FROM keyed k
"""

# Valid readings, the latest load per (asset_id, prod_dt).
LATEST_VALID_READINGS_SQL = f"""
SELECT asset_id, date_key, prod_dt, oil_n AS oil_bbl, gas_n AS gas_mcf, water_n AS water_bbl,
       source_system, load_id
FROM ({CLASSIFIED_READINGS_SQL}) c
WHERE err_code IS NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, prod_dt ORDER BY load_id DESC) = 1
"""

CLASSIFIED_INCIDENTS_SQL = r"""
WITH asset_names AS (
  SELECT upper(trim(asset_name)) AS name_key, asset_id FROM dim_asset
), parsed AS (
  SELECT s.*, a.asset_id,
    CASE WHEN regexp_full_match(trim(s.start_ts), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
         THEN try_strptime(trim(s.start_ts), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M',
                                              '%Y-%m-%dT%H:%M', '%Y-%m-%d']) END AS start_dt,
    CASE WHEN regexp_full_match(trim(s.end_ts), '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
         THEN try_strptime(trim(s.end_ts), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M',
                                            '%Y-%m-%dT%H:%M', '%Y-%m-%d']) END AS end_dt
  FROM stg_downtime_events s
  LEFT JOIN asset_names a ON a.name_key = upper(trim(s.asset_name))
)
SELECT p.*,
  CASE WHEN p.asset_id IS NULL THEN 'UNKNOWN_ASSET'
       WHEN p.start_dt IS NULL OR p.end_dt IS NULL THEN 'BAD_TIMESTAMP'
       WHEN p.end_dt <= p.start_dt THEN 'END_BEFORE_START'
  END AS err_code
FROM parsed p
"""

# Valid incidents as the fact stores them (duration rounded half up with
# integer arithmetic: hundredths = (seconds + 18) // 36).
VALID_INCIDENTS_SQL = f"""
SELECT load_id, asset_id, start_dt, end_dt,
  CAST(((date_diff('second', start_dt, end_dt) + 18) // 36) AS DECIMAL(18,0)) / 100 AS duration_hours,
  reason_code, reason_desc,
  CASE WHEN upper(trim(coalesce(is_planned, ''))) IN ('Y', 'YES', 'TRUE', '1') THEN 'Y' ELSE 'N' END AS is_planned
FROM ({CLASSIFIED_INCIDENTS_SQL}) c
WHERE err_code IS NULL
"""

# Error-log text of every rejected reading and incident.
REJECT_LOG_TEXT_SQL = f"""
SELECT 'sp_load_production_hourly' AS process_name,
  CASE WHEN err_code <> 'MISSING_DIM_DATE'
       THEN concat(coalesce(asset_name, ''), '|', coalesce(prod_ts, ''))
       ELSE concat(CAST(asset_id AS VARCHAR), '|', strftime(prod_dt, '%Y-%m-%d %H:%M:%S')) END AS record_key,
  CASE WHEN err_code <> 'MISSING_DIM_DATE' THEN concat('Rejected row: ', err_code)
       ELSE concat('Rejected row: MISSING_DIM_DATE date_key=', CAST(date_key AS VARCHAR)) END AS err_msg,
  CASE WHEN err_code <> 'MISSING_DIM_DATE'
       THEN concat('asset_name=', coalesce(asset_name, ''), '; prod_ts=', coalesce(prod_ts, ''),
                   '; oil=', coalesce(oil_bbl, ''), '; gas=', coalesce(gas_mcf, ''),
                   '; water=', coalesce(water_bbl, ''))
       ELSE concat('asset_id=', CAST(asset_id AS VARCHAR), '; prod_dt=', strftime(prod_dt, '%Y-%m-%d %H:%M:%S'),
                   '; date_key=', CAST(date_key AS VARCHAR)) END AS row_payload
FROM ({CLASSIFIED_READINGS_SQL}) r
WHERE err_code IS NOT NULL
UNION ALL
SELECT 'sp_load_downtime_events',
  concat(coalesce(asset_name, ''), '|', coalesce(start_ts, '')),
  concat('Rejected row: ', err_code),
  concat('asset_name=', coalesce(asset_name, ''), '; start_ts=', coalesce(start_ts, ''),
         '; end_ts=', coalesce(end_ts, ''), '; reason=', coalesce(reason_code, ''))
FROM ({CLASSIFIED_INCIDENTS_SQL}) i
WHERE err_code IS NOT NULL
"""

MISSING_DIM_DATE_SQL = f"""
SELECT load_id, asset_id, prod_dt, date_key FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code = 'MISSING_DIM_DATE'
"""

MERGE_MATCH_SQL = f"""
SELECT l.asset_id, l.prod_dt, l.load_id, f.oil_bbl AS stored_oil_bbl, l.oil_bbl AS new_oil_bbl,
       f.gas_mcf AS stored_gas_mcf, l.gas_mcf AS new_gas_mcf, f.water_bbl AS stored_water_bbl,
       l.water_bbl AS new_water_bbl, f.source_system AS stored_source_system, l.source_system AS new_source_system
FROM ({LATEST_VALID_READINGS_SQL}) l
JOIN fact_production_hourly f ON f.asset_id = l.asset_id AND f.prod_dt = l.prod_dt
"""

NUMBERED_INCIDENTS_SQL = f"""
SELECT load_id, (SELECT coalesce(max(event_id), 0) FROM fact_downtime_events)
         + row_number() OVER (ORDER BY load_id, asset_id) AS event_id,
       asset_id, start_dt, end_dt, CAST(duration_hours AS DECIMAL(8,2)) AS duration_hours, reason_code,
       reason_desc, is_planned
FROM ({VALID_INCIDENTS_SQL}) v
"""
