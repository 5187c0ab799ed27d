"""Results do not depend on the session time zone or on how many partitions a shuffle uses."""

from __future__ import annotations

from petromart.jobs import analytics, loading, reporting
from tests.compare import assert_rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_ignore_session_time_zone(spark, odd):
    jobs = [loading.daily_asset_summary, analytics.downtime_split_by_day, analytics.outage_chain_merge,
            analytics.late_arrival_profile, reporting.vw_downtime_reason_daily]
    before = [_rows(job(spark, odd)) for job in jobs]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Jobs set the zone they are written for, so it changes between planning and running.
        plans = [job(spark, odd) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [_rows(plan) for plan in plans]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for b, a in zip(before, after):
        assert_rows_equal(a, b)


def test_results_ignore_shuffle_partitions(spark, odd):
    jobs = [loading.daily_asset_summary, analytics.overlapping_incidents, analytics.top_downtime_assets,
            analytics.duplicate_reading_keys]
    before = [_rows(job(spark, odd)) for job in jobs]
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [_rows(job(spark, odd)) for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [_rows(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    for b, x, y in zip(before, one, many):
        assert_rows_equal(x, b)
        assert_rows_equal(y, b)


def test_staged_rows_split_into_valid_and_rejected(spark, odd):
    from petromart.jobs.common import read
    from petromart.operators.validation import classify_readings

    stg, da, dd = read(spark, odd, "stg_production_hourly", "dim_asset", "dim_date")
    classified = classify_readings(stg, da, dd)
    matched = classified.count()
    valid = classified.where("err_code IS NULL").count()
    rejected = classified.where("err_code IS NOT NULL").count()
    assert valid + rejected == matched >= stg.count()


def test_results_same_without_broadcast(spark, odd):
    """With the broadcast limit at zero every dimension join shuffles; results must not change."""
    from petromart.jobs import steps

    jobs = [steps.classify_production, steps.classify_downtime, reporting.vw_kpi_daily,
            analytics.field_daily_production]
    before = [_rows(job(spark, odd)) for job in jobs]
    try:
        spark.conf.set("petromart.broadcast.maxRows", "0")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        after = [_rows(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.unset("petromart.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for b, a in zip(before, after):
        assert_rows_equal(a, b)
