"""Incidents, wells, known totals and silences: against SQL, and against plain Python where SQL can't say it."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from petromart.jobs import analytics, loading, streams
from petromart.jobs.common import fresh_warehouse
from petromart.operators.asof import join_nearest
from petromart.plans import history, incidents, wells
from petromart.sources.tables import TableFolder
from petromart.streaming import silence
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (analytics.readings_around_incidents, incidents.READINGS_AROUND_INCIDENTS_SQL),
    (analytics.time_to_failure_curves, incidents.TIME_TO_FAILURE_CURVES_SQL),
    (analytics.similar_incidents, incidents.SIMILAR_INCIDENTS_SQL),
    (loading.production_as_known_on, history.PRODUCTION_AS_KNOWN_ON_SQL),
    (loading.hub_volume_allocation, wells.HUB_VOLUME_ALLOCATION_SQL),
    (streams.stream_silent_assets, silence.SILENT_ASSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), duck(folder), sql)


def test_nearest_rows_at_the_edges(spark):
    at = lambda *hm: datetime(2025, 1, 1, *hm)
    rows = spark.createDataFrame([(1, at(1), "a"), (1, at(5), "b"), (1, at(5, 30), "c"), (2, at(9), "d"), (None, at(5), "e")], "k long, t timestamp_ntz, v string")
    points = spark.createDataFrame([(1, at(5)), (1, at(5, 30)), (1, at(1)), (1, at(23)), (2, at(0)), (3, at(5))], "k long, p timestamp_ntz")
    got = lambda before: {(r.k, r.p): r.near and r.near.v for r in join_nearest(points, rows, "k", "p", "t", ["v"], "near", before).collect()}
    assert got(True) == {(1, at(5)): "a", (1, at(5, 30)): "b", (1, at(1)): None, (1, at(23)): "c", (2, at(0)): None, (3, at(5)): None}
    assert got(False) == {(1, at(5)): "b", (1, at(5, 30)): "c", (1, at(1)): "a", (1, at(23)): None, (2, at(0)): "d", (3, at(5)): None}


def test_past_reports_can_be_repeated(spark, small):
    """The totals known on a day are those of the readings that had arrived, and the last ones are those of all."""
    known = loading.production_as_known_on(spark, small)
    for day in (date(2025, 9, 15), date(2030, 1, 1)):
        want = duck(small).execute(f"""
            WITH v AS (SELECT *, row_number() OVER (PARTITION BY asset_id, prod_dt ORDER BY load_id DESC) AS turn
                       FROM ({history.CLASSIFIED_READINGS_SQL}) c WHERE err_code IS NULL AND load_dtm < DATE '{day}' + 1)
            SELECT asset_id, date_key, COUNT(*), SUM(oil_n), SUM(gas_n), SUM(water_n) FROM v WHERE turn = 1 GROUP BY ALL""").fetchall()
        assert want and sorted(map(tuple, history.totals_known_on(known, day).collect())) == sorted(want)


def cheapest_cuts(values, least):
    """All ways to cut a short series, tried one by one."""
    n, noise = len(values), np.mean(np.diff(values) ** 2)
    ways = []
    for k in range(n // least):
        for cut in combinations(range(least, n - least + 1), k):
            parts = np.split(values, cut)
            if min(map(len, parts)) >= least:
                ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + noise * math.log(n) * k, 9), k, cut))
    return list(min(ways)[2])


def test_cuts_equal_trying_all_ways():
    rng = np.random.default_rng(4)
    found = Counter()
    for turn in range(80):
        levels = rng.integers(0, 6, rng.integers(1, 4)) * 5.0
        values = np.concatenate([np.full(rng.integers(3, 9), level) for level in levels]) + rng.integers(-2, 3) * (turn % 4 > 0)
        values = values + rng.integers(0, 3, len(values)) * (turn % 3)
        cuts = wells.best_cuts(values, 3)
        assert cuts == (cheapest_cuts(values, 3) if len(values) >= 6 else []), values.tolist()
        assert wells.best_cuts(values * 7.3, 3) == cuts
        found[len(cuts)] += 1
    assert len(found) > 2
    assert wells.best_cuts(np.full(40, 0.1)) == [] and wells.best_cuts(np.arange(13.0)) == []


def test_rate_changes_of_wells_only(spark):
    days = [20250700 + d for d in range(1, 31)]
    rate = lambda i, a, b: Decimal(a if i < 12 else b)
    rows = [(asset, day, datetime(2025, 7, i + 1, hour), rate(i, 100, 60) + (i % 2) + hour - 1) for asset in (1, 2) for i, day in enumerate(days)
            for hour in (0, 2) if i != 20]
    fact = spark.createDataFrame(rows, "asset_id long, date_key int, prod_dt timestamp_ntz, oil_bbl decimal(12,2)")
    assets = spark.createDataFrame([(1, "WELL"), (2, "well"), (3, "WELL")], "asset_id long, asset_type string")
    got = wells.well_rate_changes(fact, assets).collect()
    assert [(r.asset_id, r.change_day) for r in got] == [(1, date(2025, 7, 13))]
    assert got[0].rate_before == pytest.approx(100.5) and got[0].rate_after == pytest.approx(60 + 9 / 17)


def test_hub_volumes_are_dealt_out_to_the_hundredth(spark, odd):
    source = TableFolder(spark, odd)
    fact, assets = source.read("fact_production_hourly"), source.read("dim_asset")
    shares, apart = wells.hub_volume_allocation(fact, assets)
    total = lambda df: df.selectExpr(*(f"coalesce(sum({c}), 0)" for c in wells.VOLUMES)).first()
    metered = total(fact.join(assets.where("asset_type = 'FACILITY' and field_id is not null"), "asset_id"))
    assert apart.count() and [a + b for a, b in zip(total(shares), total(apart))] == list(metered)


def holds(chain, pattern):
    """Whether the codes of ``pattern`` start one after another in a chain of (start, code)."""
    after = datetime.min
    for code in pattern:
        after = min((s for s, c in chain if c == code and s > after), default=None)
        if after is None:
            return False
    return True


def test_sequences_equal_a_plain_count(spark):
    rng = np.random.default_rng(2)
    begin = datetime(2025, 1, 1)
    rows = [(i, int(rng.integers(12)), begin + timedelta(hours=int(rng.integers(1500))), str(rng.choice(["TRIP", " trip", "POWER", "SAND", "", None]))) for i in range(260)]
    rows = [(i, a, s, None if c == "None" else c) for i, a, s, c in rows]
    rows += [(900 + i, 50, begin, c) for i, c in enumerate(["SAND", "TRIP", "TRIP"])] + [(910, 50, begin + timedelta(hours=72), "POWER")]
    fact = spark.createDataFrame(rows, "event_id long, asset_id long, start_dt timestamp_ntz, reason_code string")
    by_asset, chains = defaultdict(list), []
    for _, asset, start, code in rows:
        if code and code.strip():
            by_asset[asset].append((start, code.strip().upper()))
    for own in by_asset.values():
        last = None
        for start, code in sorted(own):
            if last is None or start - last > timedelta(hours=72):
                chains.append([])
            chains[-1].append((start, code))
            last = start
    want, level = {}, [()]
    counts = {(): len(chains)}
    while level:
        longer = [p + (c,) for p in level for c in ("TRIP", "POWER", "SAND")]
        counts |= {p: sum(holds(chain, p) for chain in chains) for p in longer}
        level = [p for p in longer if 100 * counts[p] >= 5 * len(chains)]
        want |= {" > ".join(p): (len(p), counts[p], counts[p] / counts[p[:-1]]) for p in level if len(p) > 1}
    got = {r.pattern: (r.n_codes, r.n_chains, r.confidence) for r in incidents.incident_sequences(fact, 5).collect()}
    assert got == want and max(n for n, *_ in got.values()) > 2


def test_silences_do_not_depend_on_batches_and_alerts_come_early(spark, small, tmp_path):
    """Rows made up for the test, landed in files that arrive out of order."""
    name = TableFolder(spark, small).read("dim_asset").orderBy("asset_id").select("asset_name").head(2)
    start = datetime(2025, 8, 1)
    sent = [(0, 0), (0, 10), (0, 34), (1, 36), (0, 90), (1, 61), (1, 95), (1, 100)]  # asset and hour of each arrival
    schema = "load_id long, asset_name string, prod_ts string, oil_bbl string, gas_mcf string, water_bbl string, source_system string, load_dtm timestamp_ntz"
    rows = [(i, name[a].asset_name, None, None, None, None, None, start + timedelta(hours=h)) for i, (a, h) in enumerate(sent)]
    results = []
    for way, order in {"in order": [0, 1, 2, 3, 5, 4, 6, 7], "mixed": [4, 7, 0, 5, 2, 1, 6, 3]}.items():
        landing, wh = tmp_path / way, fresh_warehouse(spark, small, "silence-test")
        for n, files in enumerate((order[:4], order[4:])):
            for i in files:
                spark.createDataFrame([rows[i]], schema).coalesce(1).write.mode("append").parquet(str(landing))
            silence.start_silence_alerts(wh, str(landing), max_files=2).awaitTermination()
            if way == "in order" and n == 0:
                assert wh.read(silence.ALERTS).count() == 0
        results.append(sorted(((r.silent_since, r.resumed_at) for r in silence.silent_assets(wh).collect()), key=str))
        if way == "in order":
            alerts = [r.silent_since for r in wh.read(silence.ALERTS).collect()]
            assert sorted(alerts) == sorted({since for since, _ in results[0]})
    hour = lambda h: start + timedelta(hours=h)
    assert results[0] == results[1] == sorted([(hour(34), hour(90)), (hour(36), hour(61)), (hour(61), hour(95))], key=str)
