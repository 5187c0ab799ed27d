"""Operators on incident intervals: splitting at midnight, overlapping pairs, merging chains.

Incidents of one asset are never gathered into a single task.  Each
operator works on buckets of (asset, day) or (asset, hour), whose size is
bounded by how many incidents really run at the same time, plus small
per-asset tables with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _day_start(c: F.Column) -> F.Column:
    return c.cast("date").cast("timestamp_ntz")


def split_by_day(incidents: DataFrame) -> DataFrame:
    """One row per incident and calendar day it overlaps: from when to when in that day, and for how many seconds.

    Intervals are half-open [start_dt, end_dt); an incident ending exactly
    at midnight does not touch the next day.
    """
    last_day = F.date_sub(F.col("end_dt").cast("date"),
                          F.when(F.col("end_dt") == _day_start(F.col("end_dt")), 1).otherwise(0))
    days = (incidents.where(F.col("end_dt") > F.col("start_dt"))
            .withColumn("day", F.explode(F.sequence(F.col("start_dt").cast("date"), last_day))))
    seg_start = F.greatest(F.col("start_dt"), F.col("day").cast("timestamp_ntz"))
    seg_end = F.least(F.col("end_dt"), F.date_add(F.col("day"), 1).cast("timestamp_ntz"))
    return days.withColumns({"seg_start": seg_start, "seg_end": seg_end,
                             "seconds": F.timestamp_diff("SECOND", seg_start, seg_end)})


def overlapping_pairs(incidents: DataFrame) -> DataFrame:
    """Pairs of incidents of one asset whose half-open intervals overlap.

    Each pair is found once, on the start day of the later-starting incident
    (ties broken by event id): an overlapping earlier incident is still
    running that day, so the join only compares incidents of the same asset
    that run on the same day, never all incidents of an asset.
    """
    inc = incidents.select("event_id", "asset_id", "start_dt", "end_dt")
    covering = inc.select(
        F.col("asset_id"), F.col("event_id").alias("a_id"), F.col("start_dt").alias("a_start"),
        F.col("end_dt").alias("a_end"),
        F.explode(F.sequence(F.col("start_dt").cast("date"), F.col("end_dt").cast("date"))).alias("day"))
    starting = inc.select(
        F.col("asset_id"), F.col("event_id").alias("b_id"), F.col("start_dt").alias("b_start"),
        F.col("end_dt").alias("b_end"), F.col("start_dt").cast("date").alias("day"))
    earlier = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id")))
    overlap = (F.col("a_start") < F.col("b_end")) & (F.col("b_start") < F.col("a_end"))
    pairs = covering.join(starting, ["asset_id", "day"]).where(earlier & overlap)
    o_start = F.col("b_start")
    o_end = F.least(F.col("a_end"), F.col("b_end"))
    return pairs.select(
        "asset_id",
        F.least("a_id", "b_id").alias("event_id_a"), F.greatest("a_id", "b_id").alias("event_id_b"),
        o_start.alias("overlap_start"), o_end.alias("overlap_end"),
        F.timestamp_diff("SECOND", o_start, o_end).alias("overlap_seconds"))


def number_chains(incidents: DataFrame) -> DataFrame:
    """Each asset's closed intervals with ``outage_no``, equal for those that overlap or touch, directly or through others.

    Gaps-and-islands with a running maximum of end times, computed without
    a window over a whole asset: incidents are bucketed by (asset, start
    hour); the maximum end of all earlier buckets comes from a small
    per-asset table (one row per bucket), and the running maximum within a
    bucket from a window over that bucket.  An incident starting after every
    earlier end opens a new outage; outages are numbered per asset the same
    way (head counts of earlier buckets plus a running count in the bucket).
    """
    inc = incidents.select("event_id", "asset_id", "start_dt", "end_dt").withColumn(
        "bucket", F.date_trunc("hour", F.col("start_dt")).cast("timestamp_ntz"))
    order = [F.col("start_dt"), F.col("event_id")]
    per_bucket = inc.groupBy("asset_id", "bucket").agg(F.max("end_dt").alias("_bmax"))
    prior = Window.partitionBy("asset_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("asset_id", "bucket", F.max("_bmax").over(prior).alias("_carry"))
    in_bucket = Window.partitionBy("asset_id", "bucket").orderBy(*order)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (inc.join(carry, ["asset_id", "bucket"])
               .withColumn("_prev_end", F.greatest(F.col("_carry"), F.max("end_dt").over(before)))
               .withColumn("_head", F.when(F.col("_prev_end").isNull() | (F.col("start_dt") > F.col("_prev_end")), 1)
                           .otherwise(0)))
    heads = flagged.groupBy("asset_id", "bucket").agg(F.sum("_head").alias("_bheads"))
    heads_before = heads.select("asset_id", "bucket", F.coalesce(F.sum("_bheads").over(prior), F.lit(0)).alias("_hb"))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    return (flagged.join(heads_before, ["asset_id", "bucket"])
            .select("event_id", "asset_id", "start_dt", "end_dt", (F.col("_hb") + F.sum("_head").over(upto)).alias("outage_no")))


def merge_chains(incidents: DataFrame) -> DataFrame:
    """Each asset's overlapping or touching closed intervals merged into outages."""
    return number_chains(incidents).groupBy("asset_id", "outage_no").agg(
        F.min("start_dt").alias("outage_start"), F.max("end_dt").alias("outage_end"),
        F.count(F.lit(1)).alias("n_incidents"), F.min("event_id").alias("first_event_id"))


def daily_outages(incidents: DataFrame) -> DataFrame:
    """(asset_id, day, seg_start, seg_end): when each asset was down within each day, incidents that overlap or touch merged."""
    merged = merge_chains(incidents.where(F.col("end_dt") > F.col("start_dt")))
    outages = merged.select("asset_id", F.col("outage_start").alias("start_dt"), F.col("outage_end").alias("end_dt"))
    return split_by_day(outages).select("asset_id", "day", "seg_start", "seg_end")


def hours_half_up(seconds: F.Column, scale_type: str = "decimal(12,2)") -> F.Column:
    """Seconds as hours rounded half up to hundredths."""
    return (seconds.cast("decimal(20,0)") / F.lit(3600).cast("decimal(4,0)")).cast(scale_type)
