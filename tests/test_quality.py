"""Constraint checks, master-data loading and KPI drift against DuckDB."""

from __future__ import annotations

import pytest

from petromart.jobs import quality as quality_jobs
from petromart.plans import quality
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (quality_jobs.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (quality_jobs.orphan_key_report, quality.ORPHAN_KEY_REPORT_SQL),
    (quality_jobs.domain_violation_report, quality.DOMAIN_VIOLATION_REPORT_SQL),
    (quality_jobs.length_violation_report, quality.LENGTH_VIOLATION_REPORT_SQL),
    (quality_jobs.load_dimensions, quality.LOADED_ASSETS_SQL),
    (quality_jobs.kpi_drift_audit, quality.KPI_DRIFT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), duck(folder), sql)


def test_length_violations_are_logged(spark, folder):
    from petromart.jobs.common import fresh_warehouse

    wh = fresh_warehouse(spark, folder, "lengths-test")
    violations = quality_jobs.check_lengths(wh)
    log = wh.read("etl_error_log")
    assert log.count() == violations.count()
    assert log.where("process_name <> 'check_lengths'").count() == 0
    keys = {r["record_key"] for r in log.collect()}
    assert keys == {f"{r['table_name']}|{r['load_id']}" for r in violations.collect()}
    # Running the check again over the same staging does not log twice.
    quality_jobs.check_lengths(wh)
    assert wh.read("etl_error_log").count() == violations.count()
