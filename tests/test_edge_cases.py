"""Edge cases of the reading and incident rules on small hand-made staged rows (made up for the test)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from petromart import schemas
from petromart.operators.validation import (
    classify_incidents,
    classify_readings,
    downtime_reject_log,
    production_reject_log,
    valid_incidents,
)
from petromart.plans.dimensions import build_dim_date

LOADED = datetime(2026, 1, 6)
BASE_TS = "2026-01-04 00:00:00"


def _dims(spark):
    assets = spark.createDataFrame([(1, "WELL-KARR-01", "WELL", 1, "ACTIVE", None)], schemas.DIM_ASSET)
    return assets, build_dim_date(spark, "2026-01-01", "2026-01-05")


READINGS = [
    # (name, timestamp, oil, gas, water) -> expected code, or a loaded oil value
    (("  well-karr-01 ", BASE_TS, "1", "1", "1"), None),
    ((None, BASE_TS, "1", "1", "1"), "UNKNOWN_ASSET"),
    (("NOPE", "junk", "x", "1", "1"), "UNKNOWN_ASSET"),
    (("WELL-KARR-01", "2026-02-30 00:00:00", "x", "1", "1"), "BAD_TIMESTAMP"),
    (("WELL-KARR-01", None, "1", "1", "1"), "BAD_TIMESTAMP"),
    (("WELL-KARR-01", "", "1", "1", "1"), "BAD_TIMESTAMP"),
    (("WELL-KARR-01", "2026", "1", "1", "1"), "BAD_TIMESTAMP"),
    (("WELL-KARR-01", "2026-01-04 24:00:00", "1", "1", "1"), "BAD_TIMESTAMP"),
    (("WELL-KARR-01", "2026-01-04 06:30:00", "1", "1", "1"), None),
    (("WELL-KARR-01", "2026-02-01 00:00:00", "1", "1", "1"), "MISSING_DIM_DATE"),
    (("WELL-KARR-01", BASE_TS, "-1", None, "1"), "BAD_NUMERIC"),
    (("WELL-KARR-01", BASE_TS, "", "1", "1"), "BAD_NUMERIC"),
    (("WELL-KARR-01", BASE_TS, "1e3", "1", "1"), "BAD_NUMERIC"),
    (("WELL-KARR-01", BASE_TS, "1,000", "1", "1"), "BAD_NUMERIC"),
    (("WELL-KARR-01", BASE_TS, "9999999999.995", "1", "1"), "BAD_NUMERIC"),
    (("WELL-KARR-01", BASE_TS, "8.345", "1", "1"), None),
    (("WELL-KARR-01", BASE_TS, "-0.004", "1", "1"), None),
    (("WELL-KARR-01", BASE_TS, "-0.005", "1", "1"), "NEGATIVE_VOLUME"),
]


def test_reading_rules(spark):
    assets, calendar = _dims(spark)
    rows = [(i + 1, *r, "SCADA_SIM", LOADED) for i, (r, _) in enumerate(READINGS)]
    staged = spark.createDataFrame(rows, schemas.STG_PRODUCTION)
    got = {r["load_id"]: r for r in classify_readings(staged, assets, calendar).collect()}
    for i, (row, expected) in enumerate(READINGS):
        assert got[i + 1]["err_code"] == expected, row
    assert got[1]["asset_id"] == 1
    assert got[9]["prod_dt"] == datetime(2026, 1, 4, 6, 30)
    assert got[16]["oil_n"] == Decimal("8.35") and got[17]["oil_n"] == Decimal("0.00")
    log = {r["load_id"]: r for r in production_reject_log(classify_readings(staged, assets, calendar)).collect()}
    assert log[2]["record_key"] == f"|{BASE_TS}"
    assert log[2]["row_payload"] == f"asset_name=; prod_ts={BASE_TS}; oil=1; gas=1; water=1"
    assert log[10]["record_key"] == "1|2026-02-01 00:00:00"
    assert log[10]["err_msg"] == "Rejected row: MISSING_DIM_DATE date_key=20260201"
    assert log[10]["row_payload"] == "asset_id=1; prod_dt=2026-02-01 00:00:00; date_key=20260201"


INCIDENTS = [
    # (start, end, planned) -> expected code, or (hours, flag) when valid
    (("2026-01-01 23:00:00", None, "N"), "BAD_TIMESTAMP"),
    (("2026-01-01 23:00:00", "2026-01-01 23:00:00", "N"), "END_BEFORE_START"),
    (("2026-01-01 23:00:00", "2026-01-01 22:00:00", "N"), "END_BEFORE_START"),
    (("2026-01-01 23:00:00", "2026-01-01 23:00:17", "N"), ("0.00", "N")),
    (("2026-01-01 23:00:00", "2026-01-01 23:00:18", "N"), ("0.01", "N")),
    (("2026-01-01 23:00:00", "2026-01-03 05:00:00", "y"), ("30.00", "Y")),
    (("2026-01-01 23:00:00", "2026-01-02 00:00:00", " yes "), ("1.00", "Y")),
    (("2026-01-01 23:00:00", "2026-01-02 00:00:00", "True"), ("1.00", "Y")),
    (("2026-01-01 23:00:00", "2026-01-02 00:00:00", "1"), ("1.00", "Y")),
    (("2026-01-01 23:00:00", "2026-01-02 00:00:00", None), ("1.00", "N")),
    (("2026-01-01 23:00:00", "2026-01-02 00:00:00", "maybe"), ("1.00", "N")),
]


def test_incident_rules(spark):
    assets, _ = _dims(spark)
    rows = [(i + 1, "WELL-KARR-01", s, e, None, "", p, LOADED) for i, ((s, e, p), _) in enumerate(INCIDENTS)]
    staged = spark.createDataFrame(rows, schemas.STG_DOWNTIME)
    classified = classify_incidents(staged, assets)
    codes = {r["load_id"]: r["err_code"] for r in classified.collect()}
    valid = {r["load_id"]: r for r in valid_incidents(classified).collect()}
    for i, (row, expected) in enumerate(INCIDENTS):
        if isinstance(expected, tuple):
            assert codes[i + 1] is None, row
            assert (str(valid[i + 1]["duration_hours"]), valid[i + 1]["is_planned"]) == expected, row
            assert valid[i + 1]["reason_code"] is None and valid[i + 1]["reason_desc"] == ""
        else:
            assert codes[i + 1] == expected, row
    log = {r["load_id"]: r for r in downtime_reject_log(classified).collect()}
    assert log[1]["row_payload"] == "asset_name=WELL-KARR-01; start_ts=2026-01-01 23:00:00; end_ts=; reason="
