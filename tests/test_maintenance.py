"""KPI refresh laws, rerun safety of the loaders and the incremental arrival mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from petromart.jobs import loading
from petromart.jobs.common import fresh_warehouse
from petromart.operators.validation import REJECT_LOG_TEXT_SQL
from petromart.plans import etl, feeds, incremental, kpi_refresh
from petromart.plans.downtime import SHUT_IN_HOURS_SQL
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.conftest import duck

RUN = "2030-01-01 00:00:00"


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_reversed_range_changes_nothing(spark, small):
    wh = fresh_warehouse(spark, small, "reversed-test")
    before = _rows(wh.read("kpi_daily_asset"))
    assert not kpi_refresh.refresh_kpi_range(wh, "2025-10-31", "2025-09-01", RUN)
    assert_rows_equal(_rows(wh.read("kpi_daily_asset")), before)


def test_touched_days_equal_rebuild_on_those_days(spark, folder):
    wh = fresh_warehouse(spark, folder, "touched-test")
    stored = wh.read("kpi_daily_asset").checkpoint(eager=True)
    result = etl.run_etl(wh, RUN)
    days = result.touched_days
    kpi_refresh.refresh_kpi_days(wh, days, RUN)
    after = wh.read("kpi_daily_asset")
    assert_rows_equal(_rows(after.where(~F.col("date_key").isin(days))),
                      _rows(stored.where(~F.col("date_key").isin(days))))
    rebuilt = kpi_refresh.compute_kpi(wh, None, RUN).where(F.col("date_key").isin(days))
    assert_rows_equal(_rows(after.where(F.col("date_key").isin(days))), _rows(rebuilt))


def test_production_load_is_idempotent_and_logs_once(spark, folder):
    wh = fresh_warehouse(spark, folder, "rerun-test")
    etl.load_production(wh, run_ts=RUN)
    fact_once = _rows(wh.read("fact_production_hourly"))
    log_once = wh.read("etl_error_log").count()
    etl.load_production(wh, run_ts=RUN)
    assert_rows_equal(_rows(wh.read("fact_production_hourly")), fact_once)
    assert wh.read("etl_error_log").count() == log_once
    expected = duck(folder).execute(
        f"SELECT COUNT(*) FROM ({REJECT_LOG_TEXT_SQL}) r WHERE process_name = 'sp_load_production_hourly'"
    ).fetchone()[0]
    assert log_once == expected


def test_restart_job_equals_one_load(spark, folder):
    assert_matches_sql(loading.restart_production_load(spark, folder), duck(folder), etl.LOADED_PRODUCTION_FACT_SQL)


def test_incremental_load_runs_once(spark, folder):
    wh = fresh_warehouse(spark, folder, "incremental-test")
    mark = datetime(2025, 12, 1)
    first = incremental.load_downtime_incremental(wh, mark, RUN)
    n_first = first.count()
    fact_after = wh.read("fact_downtime_events").count()
    log_after = wh.read("etl_error_log").count()
    assert incremental.load_downtime_incremental(wh, mark, RUN) is None
    assert wh.read("fact_downtime_events").count() == fact_after
    assert wh.read("etl_error_log").count() == log_after
    staged_after_mark = duck(folder).execute(
        "SELECT COUNT(*) FROM stg_downtime_events WHERE load_dtm > TIMESTAMP '2025-12-01 00:00:00'").fetchone()[0]
    assert n_first <= staged_after_mark * 2


def test_incremental_run_that_stops_leaves_neither_rows_nor_mark(spark, small, monkeypatch):
    import pytest

    wh = fresh_warehouse(spark, small, "incremental-restart")
    mark, stored = datetime(2025, 12, 1), wh.read("fact_downtime_events").count()
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        _stop_before_publishing(patched)
        incremental.load_downtime_incremental(wh, mark, RUN)
    assert incremental.read_mark(wh, "downtime") is None and wh.read("fact_downtime_events").count() == stored
    added = incremental.load_downtime_incremental(wh, mark, RUN).count()
    assert added and wh.read("fact_downtime_events").count() == stored + added
    assert incremental.load_downtime_incremental(wh, mark, RUN) is None


def _staged_incidents(spark, wh, load_ids, load_dtm="2025-12-02 10:00:00.5"):
    """Valid staged incidents of a known asset, made up for the test."""
    name = wh.read("dim_asset").where("asset_id = 1").first()["asset_name"]
    return spark.createDataFrame([(i, name) for i in load_ids], "load_id long, asset_name string").selectExpr(
        "load_id", "asset_name", "'2025-12-01 01:00:00' as start_ts", "'2025-12-01 02:00:00' as end_ts", "'TRIP' as reason_code",
        "concat('incident ', load_id) as reason_desc", "'N' as is_planned", f"cast('{load_dtm}' as timestamp_ntz) as load_dtm")


def test_arrivals_within_a_second_are_loaded_once(spark, small):
    wh = fresh_warehouse(spark, small, "fraction-test")
    wh.replace("stg_downtime_events", _staged_incidents(spark, wh, [1, 2]))
    assert incremental.load_downtime_incremental(wh, datetime(2025, 12, 1), RUN).count() == 2
    assert incremental.load_downtime_incremental(wh, datetime(2025, 12, 1), RUN) is None
    wh.replace("stg_downtime_events", _staged_incidents(spark, wh, [3], "2025-12-02 10:00:00.75"))
    assert [r.load_id for r in incremental.load_downtime_incremental(wh, datetime(2025, 12, 1), RUN).collect()] == [3]


def test_batches_with_equal_ends_keep_each_other_s_rows(spark, small):
    """Loading ids 1, 2, 5 and then 1, 3, 5 leaves both loads' incidents and rejects."""
    wh = fresh_warehouse(spark, small, "batch-name-test")
    stored = wh.read("fact_downtime_events").count()
    for ids in ([1, 2, 5], [1, 3, 5]):
        good = _staged_incidents(spark, wh, ids)
        bad = good.withColumns({"load_id": F.col("load_id") + 10, "end_ts": F.lit("never")})
        etl.load_downtime(wh, good.unionByName(bad), RUN)
    new = wh.read("fact_downtime_events").where("reason_desc like 'incident %'")
    assert sorted(r.reason_desc[-1] for r in new.collect()) == ["1", "1", "2", "3", "5", "5"]
    assert wh.read("fact_downtime_events").count() == stored + 6
    log = wh.read("etl_error_log")
    assert log.count() == 6 and log.select("err_id").distinct().count() == 6


def test_later_errors_leave_earlier_ones_in_the_log(spark, small):
    wh = fresh_warehouse(spark, small, "error-test")
    errors = lambda *keys: spark.createDataFrame([("check", k, "bad") for k in keys], "process_name string, record_key string, err_msg string")
    etl.log_errors(wh, errors("a", "b"))
    etl.log_errors(wh, errors("c"))
    etl.log_errors(wh, errors("b", "a"))  # the first errors again, as after a stop
    log = wh.read("etl_error_log").collect()
    assert sorted(r.record_key for r in log) == ["a", "b", "c"] and len({r.err_id for r in log}) == 3


def test_days_kept_by_several_writes_read_as_last_written(spark, small):
    wh = fresh_warehouse(spark, small, "days-test")
    row = lambda day, n: f"select {day} as date_key, {n}L as asset_id, 1.0 as oil_bbl_day, 1.0 as gas_mcf_day, 1.0 as water_bbl_day, 0.0 as downtime_hours, 100.0 as uptime_pct, timestamp_ntz'2030-01-01' as refresh_dtm"
    wh.replace("kpi_daily_asset", spark.sql(" union all ".join(row(20250900 + d, 1) for d in range(1, 29))))
    wh.replace_days("kpi_daily_asset", spark.sql(row(20250902, 2)), [20250902, 20250903])
    wh.replace_days("kpi_daily_asset", spark.sql(row(20250905, 3)))
    got = {r.date_key: r.asset_id for r in wh.read("kpi_daily_asset").collect()}
    assert got == {20250900 + d: {2: 2, 5: 3}.get(d, 1) for d in range(1, 29) if d != 3}
    files = wh.read("kpi_daily_asset").where("date_key = 20250905").inputFiles()
    assert len(files) >= 1


def test_export_by_month_replaces_only_written_months(spark, small):
    import tempfile

    wh = fresh_warehouse(spark, small, "export-test")
    rows = kpi_refresh.compute_kpi(wh, None, RUN)
    target = tempfile.mkdtemp(prefix="kpi-months-")
    first = _rows(kpi_refresh.export_kpi_by_month(rows, target))
    assert len(first) == rows.count()
    months = sorted({r[-1] for r in first})
    assert len(months) >= 2
    # Rewrite one month with a changed refresh time: that month is replaced, the others stay.
    later = "2031-01-01 00:00:00"
    one = kpi_refresh.compute_kpi(wh, None, later).where(F.expr(f"cast(date_key div 100 as int) = {months[0]}"))
    second = kpi_refresh.export_kpi_by_month(one, target).collect()
    back = {(r["date_key"], r["asset_id"]): r for r in second}
    assert len(back) == len(first)
    for r in back.values():
        expected = later if r["month"] == months[0] else RUN
        assert str(r["refresh_dtm"]) == expected
    # Writing the same rows again leaves the same contents.
    again = _rows(kpi_refresh.export_kpi_by_month(one, target))
    assert_rows_equal(again, [tuple(r) for r in second])


def test_load_dimensions_quarantines_with_first_failing_check(spark, odd):
    from petromart.jobs import quality as quality_jobs
    from petromart.plans import quality

    wh = fresh_warehouse(spark, odd, "dims-test")
    checked = quality.check_assets(wh.read("dim_field"), wh.read("dim_asset")).collect()
    rows = {r["asset_id"]: r for r in checked}
    con = duck(odd)
    for asset_id, asset_type, status, field_ok, name_len, n_same in con.execute("""
        SELECT a.asset_id, a.asset_type, a.status, f.field_id IS NOT NULL, length(a.asset_name),
               COUNT(*) OVER (PARTITION BY upper(trim(a.asset_name)))
        FROM dim_asset a LEFT JOIN (SELECT DISTINCT field_id FROM dim_field) f ON f.field_id = a.field_id
    """).fetchall():
        if asset_type not in ("WELL", "COMPRESSOR", "FACILITY"):
            expected = "BAD_ASSET_TYPE"
        elif status not in ("ACTIVE", "INACTIVE"):
            expected = "BAD_STATUS"
        elif not field_ok:
            expected = "UNKNOWN_FIELD"
        elif name_len > 100:
            expected = "NAME_TOO_LONG"
        elif n_same > 1:
            expected = "AMBIGUOUS_NAME"
        else:
            expected = None
        assert rows[asset_id]["reject_reason"] == expected, asset_id
    loaded = quality_jobs.load_dimensions(spark, odd).count()
    assert loaded == sum(1 for r in checked if r["reject_reason"] is None)


def test_load_stopped_during_fact_write_leaves_fact_then_rerun_completes(spark, small):
    """A task failure inside the fact write aborts the job: the stored fact is unchanged, a rerun completes."""
    import pytest
    from pyspark.sql import functions as F

    wh = fresh_warehouse(spark, small, "stop-test")
    etl.load_production(wh, run_ts=RUN)
    before = sorted(_rows(wh.read("fact_production_hourly")))
    stored = wh.read_storage("fact_production_hourly")
    stop_at = stored.agg(F.max("prod_dt")).collect()[0][0]
    # The stop is made up for the test: one row raises while the partition write runs.
    failing = stored.withColumn("oil_bbl", F.when(F.col("prod_dt") == F.lit(stop_at), F.raise_error(F.lit("stopped")))
                                .otherwise(F.col("oil_bbl")).cast("decimal(12,2)"))
    with pytest.raises(Exception):
        wh.replace_days("fact_production_hourly", failing)
    assert sorted(_rows(wh.read("fact_production_hourly"))) == before
    etl.load_production(wh, run_ts=RUN)
    assert_matches_sql(wh.read("fact_production_hourly"), duck(small), etl.LOADED_PRODUCTION_FACT_SQL)


class Stopped(Exception):
    """Stands for a driver that dies, made up for the tests."""


def _stop_before_publishing(monkeypatch):
    from petromart.sources import fs

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(fs, "publish_text", stop)


def test_load_stopped_before_it_is_published_loses_nothing(spark, small, monkeypatch):
    """All rows are written but the driver dies before the list is published: nothing changes, a rerun completes."""
    import pytest

    wh = fresh_warehouse(spark, small, "stop-first-write")
    stored = _rows(wh.read("fact_production_hourly"))
    for attempt in ("first write", "later write"):
        before = _rows(wh.read("fact_production_hourly")), wh.read("etl_error_log").count()
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            _stop_before_publishing(patched)
            etl.load_production(wh, run_ts=RUN)
        assert_rows_equal(_rows(wh.read("fact_production_hourly")), before[0])
        assert wh.read("etl_error_log").count() == before[1], attempt
        etl.load_production(wh, run_ts=RUN)
        assert_matches_sql(wh.read("fact_production_hourly"), duck(small), etl.LOADED_PRODUCTION_FACT_SQL)
    assert len(stored) <= wh.read("fact_production_hourly").count()


def test_rerun_of_an_earlier_batch_keeps_ids_and_clears_old_rejects(spark, small):
    wh = fresh_warehouse(spark, small, "rerun-ids")
    staged = wh.read("stg_downtime_events")
    early, late = staged.where("load_id % 2 = 0"), staged.where("load_id % 2 = 1")
    etl.load_downtime(wh, early, RUN, batch="early")
    etl.load_downtime(wh, late, RUN, batch="late")
    events, log = _rows(wh.read("fact_downtime_events")), wh.read("etl_error_log").count()
    etl.load_downtime(wh, early, RUN, batch="early")
    assert_rows_equal(_rows(wh.read("fact_downtime_events")), events)
    assert wh.read("etl_error_log").count() == log
    good = etl.valid_incidents(etl.classify_incidents(early, wh.read("dim_asset"))).select("load_id").distinct()
    etl.load_downtime(wh, early.join(good, "load_id", "left_semi"), RUN, batch="early")
    rest = wh.read_storage("etl_error_log").where("batch = 'early'").count()
    assert rest < log and rest == etl.downtime_reject_log(
        etl.classify_incidents(early.join(good, "load_id", "left_semi"), wh.read("dim_asset"))).count()


def test_second_writer_fails_instead_of_losing_rows(spark, small):
    import pytest

    wh = fresh_warehouse(spark, small, "two-writers")
    other = type(wh)(spark, wh.root)
    with pytest.raises(FileExistsError), wh.together():
        wh.replace_batch("feed_quarantine", spark.range(1), "mine")
        other.replace_batch("feed_quarantine", spark.range(2), "theirs")
    assert wh.read("feed_quarantine").count() == 2


def test_cluster_session_without_a_shared_folder_is_an_error():
    import pytest

    from petromart.session import checkpoint_root

    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_shut_in_hours_are_filled_once_and_stored_readings_stay(spark, folder):
    wh = fresh_warehouse(spark, folder, "shut-in-test")
    before = _rows(wh.read("fact_production_hourly"))
    added = etl.fill_shut_in_hours(wh)
    assert_matches_sql(added, duck(folder), SHUT_IN_HOURS_SQL)
    assert_rows_equal(_rows(wh.read("fact_production_hourly")), before + _rows(added))
    assert etl.fill_shut_in_hours(wh).count() == 0


def test_repeated_incidents_go_and_batches_stay_apart(spark, tmp_path):
    # Made up: incident 3 repeats 1, NULLs included; 2 differs in the case of its text.
    columns = "event_id long, asset_id long, start_dt timestamp_ntz, end_dt timestamp_ntz, duration_hours decimal(8,2), " \
              "reason_code string, reason_desc string, is_planned string"
    start, end = datetime(2025, 1, 1, 5), datetime(2025, 1, 1, 6)
    rows = [(1, 7, start, end, None, "ESD", None, "N"), (2, 7, start, end, None, "esd", None, "N"), (3, 7, start, end, None, "ESD", None, "N")]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "fact_downtime_events.parquet"))
    wh = fresh_warehouse(spark, str(tmp_path), "repeat-test")
    new = spark.createDataFrame([(1, 9, start, end, None, "PM", None, "Y")], columns.replace("event_id", "load_id"))
    etl.append_incidents(wh, new, "first")
    etl.append_incidents(wh, new, "second")
    assert {r["event_id"] for r in etl.remove_repeated_incidents(wh).collect()} == {3, 5}
    assert sorted(r["event_id"] for r in wh.read("fact_downtime_events").collect()) == [1, 2, 4]
    assert sorted(r["event_id"] for r in wh.read("removed_incidents").collect()) == [3, 5]
    assert etl.remove_repeated_incidents(wh).count() == 0
    etl.append_incidents(wh, new, "first")
    assert sorted(r["event_id"] for r in wh.read("fact_downtime_events").collect()) == [1, 2, 4]
