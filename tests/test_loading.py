"""The two loaders, the error log and the KPI maintenance jobs against DuckDB oracles."""

from __future__ import annotations

from petromart.jobs import loading
from petromart.operators.validation import REJECT_LOG_TEXT_SQL
from petromart.plans import etl
from petromart.sources import fs
from petromart.plans.migration import MIGRATED_MONTHS_SQL
from tests.compare import assert_matches_sql
from tests.conftest import duck


def test_load_production_matches_sql(spark, folder):
    assert_matches_sql(loading.load_production(spark, folder), duck(folder), etl.LOADED_PRODUCTION_FACT_SQL)


def test_load_downtime_matches_sql(spark, folder):
    assert_matches_sql(loading.load_downtime(spark, folder), duck(folder), etl.LOADED_DOWNTIME_FACT_SQL)


def test_reject_log_text_matches_sql(spark, folder):
    log = loading.reject_log(spark, folder)
    assert_matches_sql(log, duck(folder), REJECT_LOG_TEXT_SQL, drop=("err_id", "err_dtm"))
    assert log.select("err_id").distinct().count() == log.count()


def test_run_etl_counts(spark, folder):
    assert_matches_sql(loading.run_etl(spark, folder), duck(folder), etl.RUN_ETL_COUNTS_SQL)


def test_migrated_history_reconciles(spark, folder):
    assert_matches_sql(loading.migrate_history(spark, folder), duck(folder), MIGRATED_MONTHS_SQL)
