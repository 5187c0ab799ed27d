"""Putting loads right afterwards: withdrawing a source, replaying rejects, archiving what was loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petromart import schemas
from petromart.operators.joins import join_group_facts
from petromart.operators.keys import freeze
from petromart.operators.validation import (
    MISSING_DIM_DATE, UNKNOWN_ASSET, VOLUMES, classify_readings, judge_readings, latest_per_key, valid_readings)
from petromart.plans.dimensions import calendar_rows
from petromart.plans.etl import (
    FACT_COLUMNS, PRODUCTION_KEY, SOURCE_LOAD, EtlResult, batch_name, batches_named, of_batches, take_out, upsert_production)
from petromart.plans.staging import unknown_asset_name_repair
from petromart.sources.warehouse import Warehouse

WITHDRAWN = "withdrawn_readings"
ARCHIVES = {"production": ("stg_production_hourly", "archived_readings"), "downtime": ("stg_downtime_events", "archived_incidents")}


def withdraw_readings(wh: Warehouse, faulty: Column, before: DataFrame) -> DataFrame:
    """Take staged readings back after a load, and put what they had replaced in their place.

    ``faulty`` says which staged rows go, and ``before`` holds the stored
    readings from before the load.  A reading that came from a withdrawn row
    gets the values of the valid staged row with the next highest ``load_id``,
    else the stored ones, else it is removed.  The withdrawn rows move from
    staging to a table of their own, so no later load brings them back.
    Returns the corrected readings: key, action, volumes and source.
    """
    staged = wh.read_storage("stg_production_hourly")
    withdrawn = freeze(staged.where(F.coalesce(faulty, F.lit(False))))
    fact = wh.read_storage("fact_production_hourly")
    hit = freeze(fact.join(withdrawn.select(F.col("load_id").alias(SOURCE_LOAD)), SOURCE_LOAD, "left_semi").select("date_key", *PRODUCTION_KEY))
    days = [r["date_key"] for r in hit.select("date_key").distinct().collect()]  # bounded by the calendar
    if not days:
        return _corrected(hit.join(before.select(*PRODUCTION_KEY, *VOLUMES, "source_system"), PRODUCTION_KEY))

    left = staged.join(withdrawn.select("load_id"), "load_id", "left_anti").select(*schemas.columns("stg_production_hourly"))
    valid = valid_readings(classify_readings(left, wh.read("dim_asset"), wh.read("dim_date"))).where(F.col("date_key").isin(days))
    # Readings stored before the load rank below every staged one.
    rows = valid.withColumnRenamed("load_id", SOURCE_LOAD).withColumn("_staged", F.lit(1)).unionByName(
        before.where(F.col("date_key").isin(days)).select(*FACT_COLUMNS).withColumns({SOURCE_LOAD: F.lit(None).cast("long"), "_staged": F.lit(0)}))
    rows = rows.join(hit.select(*PRODUCTION_KEY), PRODUCTION_KEY, "left_semi")
    ranked = rows.withColumn("_rank", F.struct("_staged", SOURCE_LOAD)).drop("_staged")
    restored = freeze(latest_per_key(ranked, PRODUCTION_KEY, "_rank").select(*FACT_COLUMNS, SOURCE_LOAD))
    others = fact.where(F.col("date_key").isin(days)).join(hit.select(*PRODUCTION_KEY), PRODUCTION_KEY, "left_anti")
    with wh.together():
        wh.replace_days("fact_production_hourly", others.select(*FACT_COLUMNS, SOURCE_LOAD).unionByName(restored), days)
        take_out(wh, "stg_production_hourly", withdrawn, "load_id")
        wh.replace_batch(WITHDRAWN, withdrawn.select(*schemas.columns("stg_production_hourly")), batch_name("withdrawn", withdrawn))
    return _corrected(hit.join(restored.select(*PRODUCTION_KEY, *VOLUMES, "source_system", F.lit(True).alias("_found")), PRODUCTION_KEY, "left"))


def _corrected(rows: DataFrame) -> DataFrame:
    found = F.col("_found") if "_found" in rows.columns else F.lit(True)
    return rows.select(*PRODUCTION_KEY, F.when(found, "restored").otherwise("removed").alias("action"), *VOLUMES, "source_system")


def replay_rejected_readings(wh: Warehouse, classified: DataFrame) -> DataFrame:
    """Load the readings that a load rejected for causes that can be repaired; returns those written, with their ``load_id``.

    ``classified`` is what the load made of its staged rows.  Names with stray
    white space stand for the asset they can only mean, and days that otherwise
    valid readings need are added to the calendar.  A replayed reading takes
    its place as if it had been valid in the first load, so it never replaces
    one with a higher ``load_id``, and a second replay writes nothing.
    """
    rejected = classified.where("err_code is not null").select(*schemas.columns("stg_production_hourly"), "asset_id", "err_code")
    names = unknown_asset_name_repair(wh.read("dim_asset"), wh.read("stg_production_hourly"), wh.read("stg_downtime_events")).drop("n_rows")
    unknown = F.col("err_code") == UNKNOWN_ASSET
    renamed = join_group_facts(rejected.where(unknown).drop("asset_id"), names, "asset_name", "load_id")
    judged = freeze(judge_readings(rejected.where(~unknown).unionByName(renamed).drop("err_code"), wh.read("dim_date")))
    missing = judged.where(F.col("err_code") == MISSING_DIM_DATE).select(F.col("prod_dt").cast("date").alias("full_date")).distinct()
    days = freeze(calendar_rows(missing))

    repaired = F.when(F.col("err_code") != MISSING_DIM_DATE, F.col("err_code"))
    valid = latest_per_key(valid_readings(judged.withColumn("err_code", repaired)), PRODUCTION_KEY)
    stored = wh.read_storage("fact_production_hourly").where(F.col(SOURCE_LOAD).isNotNull()).select(*PRODUCTION_KEY, SOURCE_LOAD)
    new = freeze(valid.join(stored, PRODUCTION_KEY, "left").where(F.col(SOURCE_LOAD).isNull() | (F.col(SOURCE_LOAD) < F.col("load_id"))).drop(SOURCE_LOAD))
    with wh.together():
        if not days.isEmpty():
            wh.replace("dim_date", wh.read("dim_date").unionByName(days))
        upsert_production(wh, new, latest_load_wins=True)
    return new.select(*PRODUCTION_KEY, "load_id", "date_key", *VOLUMES, "source_system")


def archive_loaded_staging(wh: Warehouse, loaded: EtlResult) -> DataFrame:
    """Move the staged rows that ``loaded`` processed to the archive, with their arrival month; what was moved, per feed and month.

    Rows staged since stay, and later ones get load ids above the archived ones.
    All of it appears at once: a stop leaves every row either in staging or in
    the archive.
    """
    reports = []
    with wh.together():
        for feed, (staging, archive) in ARCHIVES.items():
            # A row whose name matches several assets was judged once for each.  Ids hardly repeat, so they are brought together first.
            judged = getattr(loaded, feed).classified.select("load_id", F.col("err_code").isNotNull().alias("_rejected"))
            judged = judged.repartition("load_id").groupBy("load_id").agg(F.max("_rejected").alias("_rejected"))
            stored = wh.read_storage(staging).withColumn("month", F.trunc("load_dtm", "month"))
            moved = freeze(stored.select("load_id", "batch", "month").join(judged.hint("merge"), "load_id"))  # both sides are large
            reports.append(moved.groupBy("month").agg(
                F.count("*").alias("n_rows"), F.count_if(F.col("_rejected")).alias("n_rejected"), F.min("load_id").alias("first_load_id"),
                F.max("load_id").alias("last_load_id")).select(F.lit(feed).alias("feed"), "*"))
            if not moved.isEmpty():
                wh.reserve_ids(staging, wh.ids_before(staging, "load_id", "", 0))
                # Batches moved as a whole, as most are, need no look at their single rows.
                batches = batches_named(stored, moved, "load_id")
                rows = stored.where(of_batches([b for b, whole in batches.items() if whole]))
                partly = [b for b, whole in batches.items() if not whole]
                if partly:
                    rows = rows.unionByName(stored.where(of_batches(partly)).join(moved.select("load_id"), "load_id", "left_semi"))
                take_out(wh, staging, moved, "load_id")
                wh.replace_batch(archive, rows.select(*schemas.columns(staging), "month"), batch_name("archived", moved))
    return reports[0].unionByName(reports[1])
