"""Corrections after a load: the facts end up as if the fault had never been there."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petromart.jobs.common import fresh_warehouse
from petromart.jobs.loading import FAULTY_SOURCE
from petromart.plans import corrections, etl, feeds
from petromart.plans.dimensions import calendar_rows
from petromart.plans.staging import unknown_asset_name_repair
from tests.compare import assert_rows_equal

RUN = "2030-01-01 00:00:00"
FACT = "fact_production_hourly"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_withdrawn_rows_might_never_have_been_staged(spark, folder):
    wh, clean = (fresh_warehouse(spark, folder, f"withdraw-{n}") for n in "ab")
    before, staged = wh.read(FACT), wh.read("stg_production_hourly")
    faulty = F.expr(FAULTY_SOURCE)
    etl.load_production(wh, run_ts=RUN)
    got = corrections.withdraw_readings(wh, faulty, before).collect()
    etl.load_production(clean, staged.where(~F.coalesce(faulty, F.lit(False))), RUN)
    assert_rows_equal(rows(wh.read(FACT)), rows(clean.read(FACT)))
    assert len({(r.asset_id, r.prod_dt) for r in got}) == len(got) > 0
    stands = {(r.asset_id, r.prod_dt): r.oil_bbl for r in wh.read(FACT).collect()}
    assert all((r.action == "restored") == ((r.asset_id, r.prod_dt) in stands) and r.oil_bbl == stands.get((r.asset_id, r.prod_dt)) for r in got)
    assert corrections.withdraw_readings(wh, faulty, before).count() == 0
    assert wh.read("stg_production_hourly").count() + wh.read(corrections.WITHDRAWN).count() == staged.count()
    etl.load_production(wh, run_ts=RUN)
    assert_rows_equal(rows(wh.read(FACT)), rows(clean.read(FACT)))


def test_replay_equals_a_load_of_repaired_input(spark, folder):
    wh, clean = (fresh_warehouse(spark, folder, f"replay-{n}") for n in "ab")
    classified = etl.load_production(wh, run_ts=RUN).classified
    written = corrections.replay_rejected_readings(wh, classified)
    assert written.count() and corrections.replay_rejected_readings(wh, classified).count() == 0

    staged, assets = clean.read("stg_production_hourly"), clean.read("dim_asset")
    names = unknown_asset_name_repair(assets, staged, clean.read("stg_downtime_events")).join(
        assets.select("asset_id", F.col("asset_name").alias("_master")), "asset_id").select("asset_name", "_master")
    repaired = staged.join(names, "asset_name", "left").withColumn("asset_name", F.coalesce("_master", "asset_name")).drop("_master")
    known = clean.read("dim_date")
    every_day = calendar_rows(spark.sql("select explode(sequence(date'2025-01-01', date'2026-12-31')) as full_date"))
    clean.replace("dim_date", known.unionByName(every_day.join(known, "date_key", "left_anti")))
    etl.load_production(clean, repaired.select(*staged.columns), RUN)
    assert_rows_equal(rows(wh.read(FACT)), rows(clean.read(FACT)))
    calendar = wh.read("dim_date")
    assert calendar.count() > known.count() and calendar.where("day_name is null or year_num is null").count() == 0
    assert wh.read(FACT).join(calendar, "date_key", "left_anti").count() == 0


def test_archived_rows_are_never_loaded_again(spark, small, monkeypatch):
    from petromart.sources import fs

    wh = fresh_warehouse(spark, small, "archive-test")
    staged = {feed: rows(wh.read(table)) for feed, (table, _) in corrections.ARCHIVES.items()}
    loaded = etl.run_etl(wh, RUN)
    late = feeds.stage_rows(wh, wh.read("stg_downtime_events").limit(3), "downtime", "late", RUN).count()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):  # a stop before anything is published
        patched.setattr(fs, "publish_text", lambda *_: (_ for _ in ()).throw(InterruptedError))
        corrections.archive_loaded_staging(wh, loaded)
    assert wh.read("stg_production_hourly").count() == len(staged["production"]) and not wh.owns("archived_readings")

    report = corrections.archive_loaded_staging(wh, loaded).collect()
    for feed, (table, archive) in corrections.ARCHIVES.items():
        assert_rows_equal(rows(wh.read(archive).drop("month")), staged[feed])
        own = [r for r in report if r.feed == feed]
        assert sum(r.n_rows for r in own) == len(staged[feed]) and 0 < sum(r.n_rejected for r in own) < len(staged[feed])
    assert wh.read("stg_production_hourly").count() == 0 and wh.read("stg_downtime_events").count() == late
    facts, log = wh.read(FACT).count(), wh.read("etl_error_log").count()
    again = etl.load_production(wh, run_ts=RUN)
    assert again.touched_days == [] and (wh.read(FACT).count(), wh.read("etl_error_log").count()) == (facts, log)
    new = feeds.stage_rows(wh, spark.createDataFrame([("x",)], "asset_name string"), "production", "next", RUN).first()
    assert new.load_id > max(r[0] for r in staged["production"])


def test_archiving_a_whole_batch_writes_no_staging_anew(spark, small):
    from petromart.sources import fs

    wh = fresh_warehouse(spark, small, "archive-whole-test")
    staged = rows(wh.read("stg_production_hourly"))
    corrections.archive_loaded_staging(wh, etl.run_etl(wh, RUN))
    assert wh.read("stg_production_hourly").count() == 0 and not fs.list_dirs(spark, f"{wh.root}/stg_production_hourly")
    assert_rows_equal(rows(wh.read("archived_readings").drop("month")), staged)


def test_archiving_part_of_a_batch_leaves_the_rest(spark, small):
    wh = fresh_warehouse(spark, small, "archive-part-test")
    staged = wh.read("stg_production_hourly")
    loaded = etl.EtlResult(etl.load_production(wh, staged.where("load_id % 3 = 0"), RUN), etl.load_downtime(wh, run_ts=RUN))
    corrections.archive_loaded_staging(wh, loaded)
    assert_rows_equal(rows(wh.read("archived_readings").drop("month")), rows(staged.where("load_id % 3 = 0")))
    assert_rows_equal(rows(wh.read("stg_production_hourly")), rows(staged.where("load_id % 3 <> 0")))


def test_rows_left_in_staging_are_not_sorted_again(spark, small, tmp_path):
    """A sort would hold all rows of a task in memory; they are copied in the order they are stored in."""
    staged = spark.read.parquet(f"{small}/stg_production_hourly.parquet").orderBy(F.desc("load_id")).limit(100)
    staged.coalesce(1).write.parquet(str(tmp_path / "stg_production_hourly.parquet"))
    wh = fresh_warehouse(spark, str(tmp_path), "take-out-test")
    stored = wh.read_storage("stg_production_hourly")
    ids = [r.load_id for r in stored.select("load_id").collect()]
    etl.take_out(wh, "stg_production_hourly", stored.where(F.col("load_id") == ids[5]), "load_id")
    assert [r.load_id for r in wh.read("stg_production_hourly").select("load_id").collect()] == ids[:5] + ids[6:]
