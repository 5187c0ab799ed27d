"""Streaming loaders over staged rows landing in several files, with a stop and restart.

The landed files are the test table split by load id, written newest first
so lower load ids arrive later; that split is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from petromart.jobs.common import fresh_warehouse
from petromart.operators.validation import CLASSIFIED_READINGS_SQL, VALID_INCIDENTS_SQL
from petromart.plans import etl
from petromart.sources import fs
from petromart.streaming import loads
from tests.compare import assert_matches_sql
from tests.conftest import duck

RUN = "2030-01-01 00:00:00"


def land_in_parts(folder: str, table: str, parts: int) -> list[str]:
    """Split a staged table into ``parts`` files by load id, newest rows first."""
    rows = pq.read_table(f"{folder}/{table}.parquet").sort_by([("load_id", "descending")])
    out = tempfile.mkdtemp(prefix="landed-parts-")
    size = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        paths.append(path)
    return paths


def stage_files(paths: list[str], upto: int) -> str:
    target = os.path.join(os.path.dirname(paths[0]), "landing")
    os.makedirs(target, exist_ok=True)
    for p in paths[:upto]:
        dest = os.path.join(target, os.path.basename(p))
        if not os.path.exists(dest):
            os.link(p, dest)
    return target


def test_production_stream_with_restart_equals_batch_load(spark, folder):
    paths = land_in_parts(folder, "stg_production_hourly", 5)
    wh = fresh_warehouse(spark, folder, "stream-prod-test")
    landing = stage_files(paths, 2)
    loads.start_production_load(wh, landing, max_files=1, run_ts=RUN).awaitTermination()
    landing = stage_files(paths, 5)
    loads.start_production_load(wh, landing, max_files=2, run_ts=RUN).awaitTermination()
    con = duck(folder)
    assert_matches_sql(wh.read("fact_production_hourly"), con, etl.LOADED_PRODUCTION_FACT_SQL)
    rejects = con.execute(f"SELECT COUNT(*) FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NOT NULL").fetchone()[0]
    assert wh.read("etl_error_log").count() == rejects
    # Running again over the same files changes nothing.
    loads.start_production_load(wh, landing, max_files=2, run_ts=RUN).awaitTermination()
    assert wh.read("etl_error_log").count() == rejects


def test_downtime_stream_appends_each_incident_once(spark, folder):
    paths = land_in_parts(folder, "stg_downtime_events", 4)
    wh = fresh_warehouse(spark, folder, "stream-down-test")
    loads.start_downtime_load(wh, stage_files(paths, 1), max_files=1, run_ts=RUN).awaitTermination()
    loads.start_downtime_load(wh, stage_files(paths, 4), max_files=1, run_ts=RUN).awaitTermination()
    appended = loads.appended_incidents(wh)
    assert_matches_sql(appended.drop("event_id"), duck(folder),
                       f"SELECT load_id, asset_id, start_dt, end_dt, CAST(duration_hours AS DECIMAL(8,2)) AS duration_hours,"
                       f" reason_code, reason_desc, is_planned FROM ({VALID_INCIDENTS_SQL}) v")
    ids = [r["event_id"] for r in appended.collect()]
    stored_max = max(pq.read_table(f"{folder}/fact_downtime_events.parquet", columns=["event_id"]).column(0).to_pylist())
    assert len(ids) == len(set(ids)) and min(ids) > stored_max


def test_reject_counts_stream_equals_batch_counts(spark, folder):
    paths = land_in_parts(folder, "stg_production_hourly", 4)
    wh = fresh_warehouse(spark, folder, "stream-counts-test")
    loads.start_reject_counts(wh, stage_files(paths, 2), max_files=1).awaitTermination()
    loads.start_reject_counts(wh, stage_files(paths, 4), max_files=1).awaitTermination()
    assert_matches_sql(wh.read(loads.REJECT_COUNTS), duck(folder),
                       f"SELECT date_trunc('hour', load_dtm) AS arrival_hour, err_code, COUNT(*) AS n_rows "
                       f"FROM ({CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NOT NULL GROUP BY 1, 2")


def test_a_backlog_of_many_files_writes_the_fact_once(spark, small):
    """Every batch writes the days it touches anew, so more files must not mean more batches."""
    wh = fresh_warehouse(spark, small, "stream-backlog-test")
    paths = land_in_parts(small, "stg_production_hourly", loads.MAX_FILES + 6)
    loads.start_production_load(wh, stage_files(paths, len(paths)), run_ts=RUN).awaitTermination()
    assert len(fs.list_dirs(spark, f"{wh.root}/fact_production_hourly")) == 1
    assert_matches_sql(wh.read("fact_production_hourly"), duck(small), etl.LOADED_PRODUCTION_FACT_SQL)
