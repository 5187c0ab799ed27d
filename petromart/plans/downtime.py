"""Downtime analytics over the incident fact: day splits, overlaps, outages, reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petromart.functions.expressions import date_key
from petromart.operators.intervals import daily_outages, hours_half_up, merge_chains, overlapping_pairs, split_by_day
from petromart.operators.joins import sized_broadcast, with_asset, with_calendar, with_field
from petromart.operators.ranking import top_k_per_group


def downtime_split_by_day(fact: DataFrame) -> DataFrame:
    """Downtime per asset and calendar day, each incident split at midnight."""
    segs = split_by_day(fact)
    out = segs.groupBy("asset_id", "day").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.sum("seconds").alias("downtime_seconds"))
    return (out.where(F.col("downtime_seconds") > 0)
            .withColumn("downtime_hours", hours_half_up(F.col("downtime_seconds"))))


DOWNTIME_SPLIT_BY_DAY_SQL = """
WITH segs AS (
  SELECT asset_id, start_dt, end_dt,
         unnest(generate_series(date_trunc('day', start_dt), end_dt - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d
  FROM fact_downtime_events WHERE end_dt > start_dt
), per AS (
  SELECT asset_id, CAST(d AS DATE) AS day, COUNT(*) AS n_incidents,
         SUM(date_diff('second', greatest(start_dt, d), least(end_dt, d + INTERVAL 1 DAY))) AS downtime_seconds
  FROM segs GROUP BY 1, 2
)
SELECT asset_id, day, n_incidents, CAST(downtime_seconds AS BIGINT) AS downtime_seconds,
       CAST((downtime_seconds + 18) // 36 AS DECIMAL(18,0)) / 100 AS downtime_hours
FROM per WHERE downtime_seconds > 0
"""


def overlapping_incidents(fact: DataFrame) -> DataFrame:
    return overlapping_pairs(fact)


OVERLAPPING_INCIDENTS_SQL = """
SELECT a.asset_id, a.event_id AS event_id_a, b.event_id AS event_id_b,
       greatest(a.start_dt, b.start_dt) AS overlap_start, least(a.end_dt, b.end_dt) AS overlap_end,
       date_diff('second', greatest(a.start_dt, b.start_dt), least(a.end_dt, b.end_dt)) AS overlap_seconds
FROM fact_downtime_events a JOIN fact_downtime_events b
  ON a.asset_id = b.asset_id AND a.event_id < b.event_id AND a.start_dt < b.end_dt AND b.start_dt < a.end_dt
"""


def outage_chain_merge(fact: DataFrame) -> DataFrame:
    """Continuous outages per asset: overlapping or touching incidents merged transitively."""
    merged = merge_chains(fact)
    return merged.select(
        "asset_id", "outage_start", "outage_end", "n_incidents", "first_event_id",
        hours_half_up(F.timestamp_diff("SECOND", F.col("outage_start"), F.col("outage_end"))).alias("outage_hours"))


OUTAGE_CHAIN_MERGE_SQL = """
WITH o AS (
  SELECT *, max(end_dt) OVER (PARTITION BY asset_id ORDER BY start_dt, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM fact_downtime_events
), h AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR start_dt > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id ORDER BY start_dt, event_id ROWS UNBOUNDED PRECEDING) AS g
  FROM o
)
SELECT asset_id, MIN(start_dt) AS outage_start, MAX(end_dt) AS outage_end, COUNT(*) AS n_incidents,
       MIN(event_id) AS first_event_id,
       CAST((date_diff('second', MIN(start_dt), MAX(end_dt)) + 18) // 36 AS DECIMAL(18,0)) / 100 AS outage_hours
FROM h GROUP BY asset_id, g
"""


def mtbf_mttr_by_asset(fact: DataFrame) -> DataFrame:
    """Unplanned failures per asset, mean time to repair and mean time between failures (hours)."""
    unplanned = fact.where(F.col("is_planned") == "N")
    agg = unplanned.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_failures"), (F.sum("duration_hours").cast("double") / F.count("duration_hours")).alias("mttr_hours"),
        F.min("start_dt").alias("_first"), F.max("start_dt").alias("_last"))
    span = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).cast("double")
    return agg.select("asset_id", "n_failures", "mttr_hours",
                      F.when(F.col("n_failures") > 1, span / 3600.0 / (F.col("n_failures") - 1)).alias("mtbf_hours"))


MTBF_MTTR_BY_ASSET_SQL = """
SELECT asset_id, COUNT(*) AS n_failures, CAST(AVG(duration_hours) AS DOUBLE) AS mttr_hours,
       CASE WHEN COUNT(*) > 1
            THEN CAST(date_diff('second', MIN(start_dt), MAX(start_dt)) AS DOUBLE) / 3600.0 / (COUNT(*) - 1) END
         AS mtbf_hours
FROM fact_downtime_events WHERE is_planned = 'N' GROUP BY 1
"""


def planned_vs_unplanned_monthly(fact: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Incidents and hours per start month, asset type and planned flag."""
    typed = with_asset(fact, dim_asset, ("asset_type",), how="left")
    return typed.groupBy(F.trunc(F.col("start_dt").cast("date"), "month").alias("month"), "asset_type",
                         "is_planned").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.coalesce(F.sum("duration_hours"), F.lit(0)).cast("decimal(18,2)").alias("downtime_hours"))


PLANNED_VS_UNPLANNED_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', e.start_dt) AS DATE) AS month, a.asset_type, e.is_planned,
       COUNT(*) AS n_incidents, CAST(coalesce(SUM(e.duration_hours), 0) AS DECIMAL(18,2)) AS downtime_hours
FROM fact_downtime_events e LEFT JOIN dim_asset a ON a.asset_id = e.asset_id
GROUP BY 1, 2, 3
"""


def top_downtime_assets(fact: DataFrame, dim_asset: DataFrame, k: int = 5) -> DataFrame:
    """The k assets with the most downtime hours in each field (ties by asset id)."""
    per_asset = fact.groupBy("asset_id").agg(
        F.sum("duration_hours").cast("decimal(18,2)").alias("total_hours"),
        F.count(F.lit(1)).alias("n_incidents"))
    named = with_asset(per_asset, dim_asset, ("field_id", "asset_name"))
    ranked = top_k_per_group(named, ["field_id"], [F.col("total_hours").desc_nulls_last(), F.col("asset_id")],
                             k, spread_by="asset_id")
    return ranked.select("field_id", "rank", "asset_id", "asset_name", "total_hours", "n_incidents")


TOP_DOWNTIME_ASSETS_SQL = """
WITH per AS (
  SELECT a.field_id, e.asset_id, a.asset_name, CAST(SUM(e.duration_hours) AS DECIMAL(18,2)) AS total_hours,
         COUNT(*) AS n_incidents
  FROM fact_downtime_events e JOIN dim_asset a ON a.asset_id = e.asset_id GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY field_id ORDER BY total_hours DESC NULLS LAST, asset_id) AS INTEGER)
              AS rank
  FROM per
)
SELECT field_id, rank, asset_id, asset_name, total_hours, n_incidents FROM ranked WHERE rank <= 5
"""


def downtime_without_production(fact_downtime: DataFrame, fact_production: DataFrame) -> DataFrame:
    """Asset-days (start day of incidents) with downtime but no production reading."""
    per = (fact_downtime.withColumn("date_key", date_key(F.col("start_dt").cast("date")))
           .groupBy("date_key", "asset_id").agg(
               F.count(F.lit(1)).alias("n_incidents"),
               F.coalesce(F.sum("duration_hours"), F.lit(0)).cast("decimal(18,2)").alias("downtime_hours")))
    producing = fact_production.select("date_key", "asset_id").distinct()
    return per.join(producing, ["date_key", "asset_id"], "left_anti")


DOWNTIME_WITHOUT_PRODUCTION_SQL = """
WITH per AS (
  SELECT CAST(strftime(CAST(start_dt AS DATE), '%Y%m%d') AS INTEGER) AS date_key, asset_id, COUNT(*) AS n_incidents,
         CAST(coalesce(SUM(duration_hours), 0) AS DECIMAL(18,2)) AS downtime_hours
  FROM fact_downtime_events GROUP BY 1, 2)
SELECT * FROM per p
WHERE NOT EXISTS (SELECT 1 FROM fact_production_hourly f WHERE f.date_key = p.date_key AND f.asset_id = p.asset_id)
"""


def approx_duration_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile durations per reason code (exact counts).

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches across tasks; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("duration_hours", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("reason_code").agg(F.count(F.lit(1)).alias("n_incidents"), q.alias("_q"))
    return agg.select("reason_code", "n_incidents",
                      F.col("_q")[0].cast("decimal(8,2)").alias("p50_hours"),
                      F.col("_q")[1].cast("decimal(8,2)").alias("p90_hours"),
                      F.col("_q")[2].cast("decimal(8,2)").alias("p99_hours"))




def uptime_split_daily(fact_production: DataFrame, fact_downtime: DataFrame) -> DataFrame:
    """Daily uptime per asset with incidents split at midnight instead of charged to their start day.

    One row per asset-day with production, like the KPI table; downtime is
    the seconds incidents spend inside that day (overlaps not merged), so a
    30-hour outage costs 24 hours on one day and 6 on the next rather than
    30 on its first day.
    """
    producing = fact_production.select("date_key", "asset_id").distinct()
    split = (split_by_day(fact_downtime)
             .withColumn("date_key", date_key(F.col("day")))
             .groupBy("date_key", "asset_id").agg(F.sum("seconds").alias("downtime_seconds")))
    seconds = F.coalesce(F.col("downtime_seconds"), F.lit(0)).cast("long")
    hours = hours_half_up(seconds, "decimal(10,2)")
    uptime = ((F.lit(86400) - seconds).cast("decimal(20,0)") * F.lit(100).cast("decimal(4,0)")
              / F.lit(86400).cast("decimal(6,0)")).cast("decimal(6,2)")
    return producing.join(split, ["date_key", "asset_id"], "left").select(
        "date_key", "asset_id", seconds.alias("downtime_seconds"), hours.alias("downtime_hours"),
        uptime.alias("uptime_pct"))


UPTIME_SPLIT_DAILY_SQL = """
WITH segs AS (
  SELECT asset_id, start_dt, end_dt,
         unnest(generate_series(date_trunc('day', start_dt), end_dt - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d
  FROM fact_downtime_events WHERE end_dt > start_dt
), split AS (
  SELECT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key, asset_id,
         SUM(date_diff('second', greatest(start_dt, d), least(end_dt, d + INTERVAL 1 DAY))) AS s
  FROM segs GROUP BY 1, 2
), producing AS (SELECT DISTINCT date_key, asset_id FROM fact_production_hourly)
SELECT p.date_key, p.asset_id, CAST(coalesce(s.s, 0) AS BIGINT) AS downtime_seconds,
       CAST((coalesce(s.s, 0) + 18) // 36 AS DECIMAL(18,0)) / 100 AS downtime_hours,
       CAST(sign(86400 - coalesce(s.s, 0)) * ((abs(86400 - coalesce(s.s, 0)) * 100 + 432) // 864) AS DECIMAL(18,0))
         / 100 AS uptime_pct
FROM producing p LEFT JOIN split s ON s.date_key = p.date_key AND s.asset_id = p.asset_id
"""


def asset_type_availability_monthly(fact_production: DataFrame, fact_downtime: DataFrame, dim_asset: DataFrame,
                                    dim_field: DataFrame) -> DataFrame:
    """Availability per month, asset type and field: hours not down, of 24 for each day with production.

    Downtime counts on the days it spans; on days without production it is left out.
    """
    days = uptime_split_daily(fact_production, fact_downtime).select("date_key", "asset_id", "downtime_seconds")
    known = with_field(with_asset(days, dim_asset, ("asset_type", "field_id")), dim_field, ("field_name",))
    month = F.to_date((F.expr("date_key div 100") * 100 + 1).cast("string"), "yyyyMMdd")
    sums = known.groupBy(month.alias("month"), "asset_type", "field_id", "field_name").agg(
        F.count(F.lit(1)).alias("n_asset_days"), F.sum("downtime_seconds").alias("downtime_seconds"))
    up = (F.lit(86400) * F.col("n_asset_days") - F.col("downtime_seconds")).cast("decimal(18,0)")
    return sums.withColumn("availability_pct", F.round(up * 100 / (F.col("n_asset_days") * 86400).cast("decimal(16,0)"), 2).cast("decimal(12,2)"))


def lost_production_by_reason(fact_production: DataFrame, fact_downtime: DataFrame) -> DataFrame:
    """Oil and gas that downtime cost per reason code: each incident's hours times its asset's usual hourly output.

    The usual output is an asset's total over the clock hours in which it
    reported.  An asset that never reported loses nothing.  Both facts are
    reduced to a few rows per asset before they meet.
    """
    hourly = fact_production.groupBy("asset_id", F.col("prod_dt").cast("date").alias("day"), F.hour("prod_dt").alias("hour")).agg(
        F.sum("oil_bbl").alias("oil"), F.sum("gas_mcf").alias("gas"))
    usual = hourly.groupBy("asset_id").agg(*((F.sum(v).cast("double") / F.count("*")).alias(v) for v in ("oil", "gas")))
    down = fact_downtime.groupBy("asset_id", "reason_code").agg(
        F.count("*").alias("n"), (F.sum(F.timestamp_diff("MICROSECOND", "start_dt", "end_dt")) / 3.6e9).alias("hours"))
    lost = lambda v: F.sum(F.col("hours") * F.coalesce(v, F.lit(0.0)))
    return down.join(usual, "asset_id", "left").groupBy("reason_code").agg(
        F.sum("n").alias("n_incidents"), lost("oil").alias("lost_oil_bbl"), lost("gas").alias("lost_gas_mcf"))


LOST_PRODUCTION_BY_REASON_SQL = """
WITH usual AS (
  SELECT asset_id, CAST(SUM(oil_bbl) AS DOUBLE) / COUNT(DISTINCT date_trunc('hour', prod_dt)) AS oil,
         CAST(SUM(gas_mcf) AS DOUBLE) / COUNT(DISTINCT date_trunc('hour', prod_dt)) AS gas
  FROM fact_production_hourly GROUP BY 1)
SELECT reason_code, COUNT(*) AS n_incidents,
       SUM(date_diff('microsecond', start_dt, end_dt) / 3.6e9 * coalesce(oil, 0)) AS lost_oil_bbl,
       SUM(date_diff('microsecond', start_dt, end_dt) / 3.6e9 * coalesce(gas, 0)) AS lost_gas_mcf
FROM fact_downtime_events LEFT JOIN usual USING (asset_id) GROUP BY 1
"""


def field_outage_peaks(fact: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """The most assets of each field that were down at one moment of each day, and when that was first so.

    An asset goes down and comes up as one step each; steps at one moment are
    summed before the running count, so a day has at most as many rows as moments.
    """
    down = with_asset(daily_outages(fact), dim_asset, ("field_id",))
    steps = down.select("field_id", "day", F.explode(F.array(
        F.struct(F.col("seg_start").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("seg_end").alias("moment"), F.lit(-1).alias("step")))).alias("s"))
    moments = steps.groupBy("field_id", "day", "s.moment").agg(F.sum("s.step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("field_id", "day").orderBy("moment"))
    first_peak = F.min(F.struct((-F.col("n")).alias("n"), "moment"))
    return (moments.withColumn("n", running).groupBy("field_id", "day").agg(first_peak.alias("p"))
            .select("field_id", "day", (-F.col("p.n")).alias("peak_assets"), F.col("p.moment").alias("peak_start")))


FIELD_OUTAGE_PEAKS_SQL = """
WITH spans AS (
  SELECT a.field_id, e.asset_id, CAST(d AS DATE) AS day, greatest(start_dt, d) AS s, least(end_dt, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start_dt), end_dt - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
        FROM fact_downtime_events WHERE end_dt > start_dt) e JOIN dim_asset a ON a.asset_id = e.asset_id
), counted AS (
  SELECT m.field_id, m.day, m.s AS moment, COUNT(DISTINCT o.asset_id) AS n
  FROM (SELECT DISTINCT field_id, day, s FROM spans) m
  JOIN spans o ON o.field_id = m.field_id AND o.day = m.day AND o.s <= m.s AND m.s < o.e
  GROUP BY 1, 2, 3)
SELECT field_id, day, MAX(n) AS peak_assets, arg_min(moment, (-n, moment)) AS peak_start FROM counted GROUP BY 1, 2
"""


def shut_in_hours(fact_production: DataFrame, fact_downtime: DataFrame, dim_asset: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(asset_id, date_key, prod_dt): clock hours in which an asset was down throughout and sent no reading.

    Hours of unknown assets, and of days missing from the calendar, are left out.
    """
    of_day = lambda c: F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), c) / F.lit(3_600_000_000)
    first, end = F.ceil(of_day("seg_start")).cast("int"), F.floor(of_day("seg_end")).cast("int")
    hours = (daily_outages(fact_downtime).where(first < end)
             .select("asset_id", "day", F.explode(F.sequence(first, end - 1)).alias("hour")))
    known = with_calendar(with_asset(hours.withColumn("date_key", date_key(F.col("day"))), dim_asset, ()), dim_date, cols=())
    reported = fact_production.select("asset_id", F.col("prod_dt").cast("date").alias("day"), F.hour("prod_dt").alias("hour")).distinct()
    at = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), "hour", F.lit(0), F.lit(0))
    return known.join(reported, ["asset_id", "day", "hour"], "left_anti").select("asset_id", "date_key", at.alias("prod_dt"))


SHUT_IN_HOURS_SQL = """
WITH days AS (
  SELECT asset_id, date_key, full_date FROM dim_asset, dim_date
), hours AS (
  SELECT asset_id, date_key, CAST(full_date AS TIMESTAMP) + to_hours(h) AS h FROM days, range(24) r(h)
), seconds AS (
  SELECT h.asset_id, h.date_key, h.h, greatest(h.h, e.start_dt) AS s, least(h.h + INTERVAL 1 HOUR, e.end_dt) AS e
  FROM hours h JOIN fact_downtime_events e
    ON e.asset_id = h.asset_id AND e.start_dt < h.h + INTERVAL 1 HOUR AND e.end_dt > h.h AND e.end_dt > e.start_dt
), reach AS (
  SELECT *, coalesce(max(e) OVER (PARTITION BY asset_id, h ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), h) AS upto
  FROM seconds)
SELECT asset_id, date_key, h AS prod_dt, CAST(0 AS DECIMAL(12,2)) AS oil_bbl, CAST(0 AS DECIMAL(12,2)) AS gas_mcf,
       CAST(0 AS DECIMAL(12,2)) AS water_bbl, CAST(NULL AS VARCHAR) AS source_system
FROM reach r GROUP BY asset_id, date_key, h
HAVING bool_and(s <= upto) AND max(e) = h + INTERVAL 1 HOUR
   AND NOT EXISTS (SELECT 1 FROM fact_production_hourly f
                   WHERE f.asset_id = r.asset_id AND f.prod_dt >= r.h AND f.prod_dt < r.h + INTERVAL 1 HOUR)
"""
