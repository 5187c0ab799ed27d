"""Production, downtime and staging analytics against DuckDB over the same tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from petromart.jobs import analytics
from petromart.plans import downtime, production, staging
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (analytics.water_cut_daily, production.WATER_CUT_DAILY_SQL),
    (analytics.gas_oil_ratio_daily, production.GAS_OIL_RATIO_DAILY_SQL),
    (analytics.rolling_7day_oil, production.ROLLING_7DAY_OIL_SQL),
    (analytics.hourly_coverage, production.HOURLY_COVERAGE_SQL),
    (analytics.source_system_mix, production.SOURCE_SYSTEM_MIX_SQL),
    (analytics.field_daily_production, production.FIELD_DAILY_PRODUCTION_SQL),
    (analytics.operator_monthly_production, production.OPERATOR_MONTHLY_PRODUCTION_SQL),
    (analytics.inactive_assets_reporting, production.INACTIVE_ASSETS_REPORTING_SQL),
    (analytics.readings_before_start, production.READINGS_BEFORE_START_SQL),
    (analytics.reading_outliers, production.READING_OUTLIERS_SQL),
    (analytics.decline_curve_fit, production.DECLINE_CURVE_FIT_SQL),
    (analytics.reading_gap_runs, production.READING_GAP_RUNS_SQL),
    (analytics.downtime_split_by_day, downtime.DOWNTIME_SPLIT_BY_DAY_SQL),
    (analytics.overlapping_incidents, downtime.OVERLAPPING_INCIDENTS_SQL),
    (analytics.outage_chain_merge, downtime.OUTAGE_CHAIN_MERGE_SQL),
    (analytics.mtbf_mttr_by_asset, downtime.MTBF_MTTR_BY_ASSET_SQL),
    (analytics.planned_vs_unplanned_monthly, downtime.PLANNED_VS_UNPLANNED_MONTHLY_SQL),
    (analytics.top_downtime_assets, downtime.TOP_DOWNTIME_ASSETS_SQL),
    (analytics.downtime_without_production, downtime.DOWNTIME_WITHOUT_PRODUCTION_SQL),
    (analytics.uptime_split_daily, downtime.UPTIME_SPLIT_DAILY_SQL),
    (analytics.lost_production_by_reason, downtime.LOST_PRODUCTION_BY_REASON_SQL),
    (analytics.field_outage_peaks, downtime.FIELD_OUTAGE_PEAKS_SQL),
    (analytics.duplicate_resends, staging.DUPLICATE_RESENDS_SQL),
    (analytics.calendar_gaps, staging.CALENDAR_GAPS_SQL),
    (analytics.reject_summary, staging.REJECT_SUMMARY_SQL),
    (analytics.duplicate_reading_keys, staging.DUPLICATE_READING_KEYS_SQL),
    (analytics.ambiguous_asset_names, staging.AMBIGUOUS_ASSET_NAMES_SQL),
    (analytics.late_arrival_profile, staging.LATE_ARRIVAL_PROFILE_SQL),
    (analytics.late_reading_cutoff_daily, staging.LATE_READING_CUTOFF_DAILY_SQL),
    (analytics.unknown_asset_name_repair, staging.UNKNOWN_ASSET_NAME_REPAIR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_match_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), duck(folder), sql, rel=1e-7)


def test_distinct_reporting_assets_within_five_percent(spark, folder):
    got = {r["date_key"]: r for r in analytics.approx_distinct_reporting_assets(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT date_key, COUNT(DISTINCT asset_id), COUNT(*) FROM fact_production_hourly GROUP BY 1").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, n_assets, n in exact:
        assert abs(got[d]["n_assets_approx"] - n_assets) <= 0.05 * n_assets
        assert got[d]["n_readings"] == n


def test_duration_quantiles_rank_error(spark, folder):
    con = duck(folder)
    groups = {}
    for code, hours in con.execute("SELECT reason_code, duration_hours FROM fact_downtime_events").fetchall():
        groups.setdefault(code, []).append(hours)
    rows = analytics.approx_duration_quantiles(spark, folder).collect()
    assert {r["reason_code"] for r in rows} == set(groups)
    for r in rows:
        values = groups[r["reason_code"]]
        assert r["n_incidents"] == len(values)
        known = sorted(v for v in values if v is not None)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = r[col]
            if not known:
                assert v is None
                continue
            n = len(known)
            lo = sum(1 for x in known if x < v) / n
            hi = sum(1 for x in known if x <= v) / n
            assert v in known
            assert lo - 0.01 <= q <= hi + 0.01, (r["reason_code"], q, v, lo, hi)


def test_heavy_hitters_exact_top(spark, folder):
    from petromart.operators.validation import CLASSIFIED_READINGS_SQL

    exact = duck(folder).execute(
        f"SELECT asset_name, COUNT(*) FROM ({CLASSIFIED_READINGS_SQL}) c "
        "WHERE err_code = 'UNKNOWN_ASSET' AND asset_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1").fetchall()
    got = analytics.approx_unknown_name_heavy_hitters(spark, folder).collect()
    assert len(got) == min(20, len(exact))
    true = dict(exact)
    for r in got:
        assert r["n_rows_approx"] == true[r["asset_name"]]
    if len(exact) >= 20:
        cutoff = exact[19][1]
        assert all(r["n_rows_approx"] >= cutoff for r in got)


def test_outages_never_intersect(spark, small):
    rows = analytics.outage_chain_merge(spark, small).collect()
    by_asset = {}
    for r in rows:
        by_asset.setdefault(r["asset_id"], []).append((r["outage_start"], r["outage_end"]))
    for spans in by_asset.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 < s2


def test_split_by_day_keeps_total_seconds(spark, folder):
    rows = analytics.downtime_split_by_day(spark, folder).collect()
    per_asset = {}
    for r in rows:
        per_asset[r["asset_id"]] = per_asset.get(r["asset_id"], 0) + r["downtime_seconds"]
    expected = dict(duck(folder).execute(
        "SELECT asset_id, SUM(date_diff('second', start_dt, end_dt)) FROM fact_downtime_events "
        "WHERE end_dt > start_dt GROUP BY 1").fetchall())
    assert per_asset == {k: int(v) for k, v in expected.items()}
    assert all(r["downtime_hours"] >= Decimal("0") for r in rows)
