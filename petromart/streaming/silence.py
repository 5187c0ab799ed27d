"""Alerts for assets that stop sending, raised while they are silent.

Every staged row of a known asset is a sign of life.  The stream keeps, for
each asset, the periods in which it sent something at least once a day; what
lies between two periods is a silence.  New arrivals are merged into the
periods, so the result does not depend on how rows are dealt to micro-batches
or in which order they come.  The latest arrival of any asset is the clock:
once it has moved on by more than the limit, an asset without newer rows is
silent and an alert is written.  Periods, clock and alerts of a micro-batch
appear together, and one that Spark repeats after a stop writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petromart import schemas
from petromart.operators.intervals import merge_chains
from petromart.operators.joins import resolve_asset
from petromart.operators.keys import freeze
from petromart.sources.warehouse import Warehouse
from petromart.streaming.loads import MAX_FILES, batch_label, staged_stream, start_stream

PERIODS = "reporting_periods"
CLOCK = "arrival_clock"
ALERTS = "silence_alerts"
LIMIT_HOURS = 24


def _merged_periods(arrivals: DataFrame, hours: int) -> DataFrame:
    """(asset_id, first_seen, last_seen) with periods that lie at most ``hours`` apart joined."""
    reach = F.expr(f"INTERVAL {hours} HOURS")
    ranges = arrivals.select(F.xxhash64("first_seen", "last_seen").alias("event_id"), "asset_id", F.col("first_seen").alias("start_dt"),
                             (F.col("last_seen") + reach).alias("end_dt"))
    return merge_chains(ranges).select("asset_id", F.col("outage_start").alias("first_seen"), (F.col("outage_end") - reach).alias("last_seen"))


def silences(periods: DataFrame, clock: DataFrame, hours: int = LIMIT_HOURS) -> DataFrame:
    """(asset_id, silent_since, resumed_at): every silence so far; ``resumed_at`` is NULL while it lasts."""
    now = F.lit(str(clock.agg(F.max("now")).first()[0] or "1970-01-01")).cast("timestamp_ntz")
    following = F.lead("first_seen").over(Window.partitionBy("asset_id").orderBy("first_seen"))
    return periods.select("asset_id", F.col("last_seen").alias("silent_since"), following.alias("resumed_at")).where(
        F.col("resumed_at").isNotNull() | (F.col("silent_since") + F.expr(f"INTERVAL {hours} HOURS") < now))


def start_silence_alerts(wh: Warehouse, source: str, hours: int = LIMIT_HOURS, max_files: int = MAX_FILES,
                         checkpoint: str | None = None, name: str = "silent_assets") -> StreamingQuery:
    """Watch staged readings as they land; each silence gives one row of ``silence_alerts``, raised as soon as it shows."""

    def each(batch: DataFrame, epoch: int) -> None:
        # Arrivals of one asset within an hour are one period, so a busy asset sends on few rows.
        known = resolve_asset(batch.select("asset_name", "load_dtm"), wh.read("dim_asset")).where("asset_id is not null")
        arrived = known.groupBy("asset_id", F.date_trunc("hour", "load_dtm")).agg(
            F.min("load_dtm").alias("first_seen"), F.max("load_dtm").alias("last_seen")).select("asset_id", "first_seen", "last_seen")
        now = batch.agg(F.max("load_dtm").alias("now")).where("now is not null")
        if wh.owns(PERIODS):
            arrived, now = arrived.unionByName(wh.read(PERIODS)), now.unionByName(wh.read(CLOCK))
        periods, now = freeze(_merged_periods(arrived, hours)), freeze(now.agg(F.max("now").alias("now")))
        found, label = silences(periods, now, hours).select("asset_id", "silent_since"), batch_label(name, epoch)
        if wh.owns(ALERTS):
            raised = wh.read(ALERTS).where(F.col("raised_in") != label)
            found = found.join(raised, ["asset_id", "silent_since"], "left_anti")
        with wh.together():
            wh.replace(PERIODS, periods)
            wh.replace(CLOCK, now)
            wh.replace_batch(ALERTS, found.withColumn("raised_in", F.lit(label)), label)

    return start_stream(staged_stream(wh, source, schemas.STG_PRODUCTION, max_files), wh, name, each, checkpoint)


def silent_assets(wh: Warehouse, hours: int = LIMIT_HOURS) -> DataFrame:
    """Every silence found so far, with the time at which the asset reported again."""
    return silences(wh.read(PERIODS), wh.read(CLOCK), hours)


SILENT_ASSETS_SQL = f"""
WITH arrivals AS (
  SELECT DISTINCT a.asset_id, s.load_dtm FROM stg_production_hourly s JOIN dim_asset a ON upper(trim(a.asset_name)) = upper(trim(s.asset_name))
), gaps AS (SELECT asset_id, load_dtm AS silent_since, lead(load_dtm) OVER (PARTITION BY asset_id ORDER BY load_dtm) AS resumed_at FROM arrivals)
SELECT * FROM gaps
WHERE coalesce(resumed_at, (SELECT MAX(load_dtm) FROM stg_production_hourly)) > silent_since + INTERVAL {LIMIT_HOURS} HOUR
"""
