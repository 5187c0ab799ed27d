"""End to end on a small hand-made plant: three assets, 72 hourly readings each, three incidents.

The readings and incidents are made up for the test; the nine expected KPI rows were worked out by hand.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from petromart import schemas
from petromart.jobs.common import fresh_warehouse
from petromart.plans import etl, kpi_refresh
from petromart.plans.dimensions import build_dim_date

LOADED = "2026-01-06 00:00:00"


def _plant(spark) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    fields = [(1, "North", None, None, "Operator A"), (2, "South", None, None, None)]
    assets = [(1, "WELL-KARR-01", "WELL", 1, "ACTIVE", None), (2, "WELL-KARR-02", "WELL", 1, "ACTIVE", None),
              (3, "COMP-FOOT-01", "COMPRESSOR", 2, "ACTIVE", None)]
    start = datetime(2026, 1, 1)
    loaded = datetime(2026, 1, 6)
    readings = []
    for i in range(72):
        ts = (start + timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S")
        hour = (start + timedelta(hours=i)).hour
        readings.append(("WELL-KARR-01", ts, "8.45", "46", "2.1", "SCADA_SIM"))
        readings.append(("WELL-KARR-02", ts, f"{4 + 0.03 * i:.2f}", f"{28 + 0.10 * i:.2f}", "1.6", "SCADA_SIM"))
        readings.append(("COMP-FOOT-01", ts, "0", "120" if 7 <= hour <= 19 else "85", "0", "DCS_SIM"))
    staged = [(n + 1, *r, loaded) for n, r in enumerate(readings)]
    incidents = [
        (1, "WELL-KARR-01", "2026-01-02 03:00:00", "2026-01-02 07:00:00", "MECH_FAIL", "Pump maintenance", "N", loaded),
        (2, "WELL-KARR-02", "2026-01-03 11:00:00", "2026-01-03 18:00:00", "FLOWLINE", "Flowline blockage", "N", loaded),
        (3, "COMP-FOOT-01", "2026-01-01 14:00:00", "2026-01-01 16:00:00", "TRIP", "Compressor vibration alarm", "N",
         loaded),
    ]
    spark.createDataFrame(fields, schemas.DIM_FIELD).write.parquet(f"{folder}/dim_field.parquet")
    spark.createDataFrame(assets, schemas.DIM_ASSET).write.parquet(f"{folder}/dim_asset.parquet")
    build_dim_date(spark, date(2026, 1, 1), date(2026, 1, 5)).write.parquet(f"{folder}/dim_date.parquet")
    spark.createDataFrame(staged, schemas.STG_PRODUCTION).write.parquet(f"{folder}/stg_production_hourly.parquet")
    spark.createDataFrame(incidents, schemas.STG_DOWNTIME).write.parquet(f"{folder}/stg_downtime_events.parquet")
    for name in ("fact_production_hourly", "fact_downtime_events", "kpi_daily_asset"):
        spark.createDataFrame([], schemas.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = [
    (20260101, 1, "202.80", "1104.00", "50.40", "0.00", "100.00"),
    (20260101, 2, "104.28", "699.60", "38.40", "0.00", "100.00"),
    (20260101, 3, "0.00", "2495.00", "0.00", "2.00", "91.67"),
    (20260102, 1, "202.80", "1104.00", "50.40", "4.00", "83.33"),
    (20260102, 2, "121.56", "757.20", "38.40", "0.00", "100.00"),
    (20260102, 3, "0.00", "2495.00", "0.00", "0.00", "100.00"),
    (20260103, 1, "202.80", "1104.00", "50.40", "0.00", "100.00"),
    (20260103, 2, "138.84", "814.80", "38.40", "7.00", "70.83"),
    (20260103, 3, "0.00", "2495.00", "0.00", "0.00", "100.00"),
]


@pytest.fixture(scope="module")
def plant(spark):
    return _plant(spark)


def test_golden_second_run_keeps_readings_and_ids_continue(spark, plant):
    wh = fresh_warehouse(spark, plant, "golden-twice")
    etl.run_etl(wh, LOADED)
    staged = wh.read("stg_downtime_events")
    # A second load of the same incidents under a new batch name appends them again with new ids.
    etl.load_downtime(wh, staged, LOADED, batch="second-delivery")
    etl.load_production(wh, run_ts=LOADED)
    assert wh.read("fact_production_hourly").count() == 216
    ids = sorted(r["event_id"] for r in wh.read("fact_downtime_events").collect())
    assert ids == [1, 2, 3, 4, 5, 6]
    kpi_refresh.rebuild_kpi_full(wh, LOADED)
    down = wh.read("kpi_daily_asset").agg({"downtime_hours": "sum"}).collect()[0][0]
    assert down == Decimal("26.00")


def test_overflowing_refresh_fails_and_leaves_the_table(spark, plant):
    """An incident of 2,424 hours drives uptime beyond decimal(6,2): the refresh fails, the table stays."""
    from pyspark.sql import functions as F

    wh = fresh_warehouse(spark, plant, "golden-overflow")
    etl.run_etl(wh, LOADED)
    kpi_refresh.refresh_kpi_range(wh, "2026-01-01", "2026-01-05", LOADED)
    before = sorted(tuple(r) for r in wh.read("kpi_daily_asset").collect())
    long_incident = spark.createDataFrame(
        [(99, "WELL-KARR-01", "2026-01-01 00:00:00", "2026-04-12 00:00:00", "MECH_FAIL", "long", "N",
          datetime(2026, 4, 13))], schemas.STG_DOWNTIME)
    etl.load_downtime(wh, long_incident, LOADED, batch="long-incident")
    assert wh.read("fact_downtime_events").where(F.col("duration_hours") == Decimal("2424.00")).count() == 1
    with pytest.raises(Exception):
        kpi_refresh.refresh_kpi_range(wh, "2026-01-01", "2026-01-05", "2030-01-01 00:00:00")
    assert sorted(tuple(r) for r in wh.read("kpi_daily_asset").collect()) == before
