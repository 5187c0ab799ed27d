"""Staging landed CSV lines, checked against Python's csv module line by line."""

from __future__ import annotations

import csv

import pyarrow.parquet as pq
import pytest

from petromart.jobs import loading
from petromart.jobs.common import fresh_warehouse
from petromart.plans import feeds
from petromart.sources.feeds import DOWNTIME_FIELDS, PRODUCTION_FIELDS


def expected_rows(folder: str, prefix: str, n_fields: int):
    table = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    seen, good, bad = set(), [], []
    for r in table:
        if not r["file_path"].startswith(prefix) or (r["file_path"], r["line_no"]) in seen:
            continue
        seen.add((r["file_path"], r["line_no"]))
        text = r["line"]
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if r["line_no"] == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != n_fields:
            bad.append((r["file_path"], r["line_no"]))
            continue
        good.append((r["file_path"], r["line_no"], *[f if f != "" else None for f in fields], r["landed_at"]))
    return good, bad


@pytest.mark.parametrize("job,prefix,fields,table", [
    (loading.stage_production_feed, feeds.feeds.PRODUCTION_PREFIX, PRODUCTION_FIELDS, "stg_production_hourly"),
    (loading.stage_downtime_feed, feeds.feeds.DOWNTIME_PREFIX, DOWNTIME_FIELDS, "stg_downtime_events"),
])
def test_stage_feed_matches_csv_module(spark, folder, job, prefix, fields, table):
    good, _ = expected_rows(folder, prefix, len(fields))
    rows = job(spark, folder).collect()
    got = sorted((r["file_path"], r["line_no"], *[r[f] for f in fields], r["load_dtm"]) for r in rows)
    assert got == sorted(good)
    ids = [r["load_id"] for r in rows]
    assert len(set(ids)) == len(ids)
    stored_max = max(pq.read_table(f"{folder}/{table}.parquet", columns=["load_id"]).column(0).to_pylist())
    assert min(ids, default=stored_max + 1) > stored_max


def test_rerun_does_not_stage_again_and_quarantines(spark, small):
    wh = fresh_warehouse(spark, small, "feeds-test")
    lines = wh.read("feed_lines")
    first = feeds.stage_feed(wh, lines, "production")
    n = first.rows.count()
    staged_total = wh.read("stg_production_hourly").count()
    second = feeds.stage_feed(wh, lines, "production")
    assert second.rows.count() == 0
    assert wh.read("stg_production_hourly").count() == staged_total
    _, bad = expected_rows(small, feeds.feeds.PRODUCTION_PREFIX, 6)
    quarantined = {(r["file_path"], r["line_no"]) for r in wh.read("feed_quarantine").collect()}
    assert quarantined == set(bad)
    assert n == len(expected_rows(small, feeds.feeds.PRODUCTION_PREFIX, 6)[0])


LINES = "file_path string, line_no int, line string, landed_at timestamp_ntz"


def _lines(spark, *texts, path="landing/production/d/a.csv"):
    from datetime import datetime

    rows = [(path, i, t, datetime(2025, 7, 1)) for i, t in enumerate(["header", *texts], 1)]
    return spark.createDataFrame(rows, LINES)


def test_fields_split_from_left_to_right(spark):
    # Made-up lines; in the second and third a quote is never closed.
    lines = _lines(spark, 'A,"1,5",x""y,,"",S', '"A,2025-01-01,1,2,3,SCADA', 'A,b,c,d,e,"S,T', '"a ""q"" b",2,3,4,5,6')
    parsed, bad = feeds.feeds.parse_lines(lines, "landing/production/", PRODUCTION_FIELDS)
    got = {r["line_no"]: tuple(r[f] for f in PRODUCTION_FIELDS) for r in parsed.collect()}
    assert got == {2: ("A", "1,5", 'x""y', None, None, "S"), 4: ("A", "b", "c", "d", "e", '"S,T'), 5: ('a "q" b', "2", "3", "4", "5", "6")}
    assert [(r["line_no"], r["n_fields"]) for r in bad.collect()] == [(3, 1)]
