"""Scalar parsing rules, key assignment, calendar, defaults, checks and the error logger."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from petromart import schemas
from petromart.functions.expressions import (
    concat_text,
    duration_hours,
    name_key,
    parse_timestamp,
    parse_volume,
    planned_flag,
    uptime_pct,
)
from petromart.jobs import loading
from petromart.jobs.common import fresh_warehouse
from petromart.operators.keys import assign_ids
from petromart.operators.quality import apply_defaults, null_violations
from petromart.plans import etl
from petromart.plans.dimensions import build_dim_date
from tests.compare import assert_matches_sql
from tests.conftest import duck


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_volume_rules(spark):
    cases = {"8.345": Decimal("8.35"), "-0.004": Decimal("0.00"), "-0.005": Decimal("-0.01"), " 12 ": Decimal("12.00"),
             "+5": Decimal("5.00"), ".5": Decimal("0.50"), "5.": Decimal("5.00"), "1e3": None, "1,000": None,
             "1_000": None, "": None, "n/a": None, None: None, "9999999999.995": None, "9999999999.994":
             Decimal("9999999999.99"), "12\n": None}
    for text, expected in cases.items():
        assert _one(spark, parse_volume, text) == expected, text


def test_timestamp_rules(spark):
    cases = {"2026-01-04 06:30:00": datetime(2026, 1, 4, 6, 30), " 2026-01-04 06:30 ": datetime(2026, 1, 4, 6, 30),
             "2026-01-04T06:30:05": datetime(2026, 1, 4, 6, 30, 5), "2026-01-04": datetime(2026, 1, 4),
             "2026-02-30 00:00:00": None, "2026-01-04 24:00:00": None, "2026": None, "": None, None: None,
             "junk": None, "2026-01-04 06:30:00\t": None, "04/01/2026 06:30": None}
    for text, expected in cases.items():
        assert _one(spark, parse_timestamp, text) == expected, text


def test_name_key_trims_spaces_not_tabs(spark):
    assert _one(spark, name_key, "  well-a ") == "WELL-A"
    assert _one(spark, name_key, "well-a\t") == "WELL-A\t"


def test_duration_and_uptime_rounding(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1), datetime(2026, 1, 1, 0, 0, s)) for s in (17, 18)],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(duration_hours("a", "b")).collect()] == [Decimal("0.00"), Decimal("0.01")]
    up = spark.createDataFrame([(Decimal(x),) for x in ("2.00", "30.00", "0.03", "0.00")], "d decimal(10,2)")
    assert [r[0] for r in up.select(uptime_pct("d")).collect()] == [
        Decimal("91.67"), Decimal("-25.00"), Decimal("99.88"), Decimal("100.00")]


def test_planned_flag(spark):
    for text, flag in {"y": "Y", " yes ": "Y", "True": "Y", "1": "Y", None: "N", "": "N", "no": "N", "maybe": "N"}.items():
        assert _one(spark, planned_flag, text) == flag


def test_concat_prints_null_as_empty(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert df.select(concat_text(F.col("a"), "|", F.col("b"))).collect()[0][0] == "|x"


def test_assign_ids_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    out = assign_ids(df, "rid", 41, order_by=["k"]).collect()
    pairs = sorted((r["k"], r["rid"]) for r in out)
    assert [p[1] for p in pairs] == list(range(42, 1042))


def test_build_dim_date(spark):
    rows = build_dim_date(spark, "2026-01-01", "2026-01-05").collect()
    assert [r["date_key"] for r in rows] == [20260101, 20260102, 20260103, 20260104, 20260105]
    assert rows[0]["full_date"] == date(2026, 1, 1) and rows[0]["day_name"] == "Thu"


def test_defaults_fill_only_missing_columns(spark):
    df = spark.createDataFrame([(1, 20260101, datetime(2026, 1, 1), None)],
                               "asset_id long, date_key int, prod_dt timestamp_ntz, oil_bbl decimal(12,2)")
    out = apply_defaults(df, schemas.FACT_PRODUCTION, schemas.DEFAULTS["fact_production_hourly"]).collect()[0]
    assert out["oil_bbl"] is None and out["gas_mcf"] == Decimal("0.00") and out["source_system"] is None


def test_null_violations(spark):
    df = spark.createDataFrame([(1, None), (2, "A")], "asset_id long, asset_name string")
    rows = null_violations(df, "dim_asset", schemas.DIM_ASSET, "asset_id").collect()
    assert [(r["row_id"], r["column_name"]) for r in rows] == [("1", "asset_name")]


def test_log_errors_appends_caller_rows(spark, small):
    wh = fresh_warehouse(spark, small, "log-test")
    errors = spark.createDataFrame([("custom_check", "bad thing")], "process_name string, err_msg string")
    etl.log_errors(wh, errors, "custom-1")
    etl.log_errors(wh, errors, "custom-1")
    rows = wh.read("etl_error_log").collect()
    assert len(rows) == 1 and rows[0]["record_key"] is None and rows[0]["err_id"] == 1
