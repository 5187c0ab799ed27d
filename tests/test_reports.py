"""Reporting views, dashboard measures and the constraint audit on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from petromart import schemas
from petromart.plans import downtime, etl, quality
from tests.compare import assert_rows_equal

DAY, NEXT = date(2025, 7, 1), date(2025, 7, 2)
RUN = datetime(2025, 8, 1)

# Made-up plant: asset 3 has no known field, asset 4 shares its name with asset 1, asset 9 is not in the master.
ROWS = {
    "dim_field": [(1, "North", None, None, "Op A"), (2, "South", "B", "P", None)],
    "dim_asset": [(1, "W1", "WELL", 1, "ACTIVE", None), (2, "C1", "COMPRESSOR", 2, "ACTIVE", None), (3, "W3", "WELL", 77, "ACTIVE", None),
                  (4, "W1", "well", 2, "INACTIVE", None)],
    "dim_date": [(20250701, DAY, 2025, 7, 1, "Tue"), (20250702, NEXT, 2025, 7, 2, "Wed")],
    "kpi_daily_asset": [(20250701, 1, D(10), D(1), None, D(6), D(75), RUN), (20250701, 4, None, D(2), None, D(0), D(100), RUN),
                        (20250702, 2, D("0.5"), None, None, D(30), D(-25), RUN), (20250702, 3, D(99), D(99), D(99), D(0), D(100), RUN),
                        (20250801, 1, D(99), D(99), D(99), D(0), D(100), RUN)],
    "fact_production_hourly": [(1, 20250701, datetime(2025, 7, 1, 5), D(4), D(1), D(0), "S"), (4, 20250701, datetime(2025, 7, 1, 5), D(6), D(0), D(0), None),
                               (3, 20250702, datetime(2025, 7, 2), D(1), D(1), D(1), "S"), (9, 20250701, datetime(2025, 7, 1), D(1), D(1), D(1), "S"),
                               (1, 20250801, datetime(2025, 8, 1), D(1), D(1), D(1), "S")],
    "fact_downtime_events": [
        (1, 1, datetime(2025, 7, 1, 22), datetime(2025, 7, 2, 4), D(6), "TRIP", "a", "N"), (2, 4, datetime(2025, 7, 1, 1), datetime(2025, 7, 1, 3), D(2), "", None, "Y"),
        (3, 1, datetime(2025, 7, 1, 1), datetime(2025, 7, 1, 7), D(6), "SAND", "b", "N"), (4, 1, datetime(2025, 7, 1, 2), datetime(2025, 7, 1, 3), D(9), None, "b", "N"),
        (5, 1, datetime(2025, 7, 1, 9), datetime(2025, 7, 1, 10), None, "TRIP", "a", "N")],
}


@pytest.fixture(scope="module")
def plant(spark):
    return {name: spark.createDataFrame(rows, schemas.SCHEMAS[name]) for name, rows in ROWS.items()}


def rows(df):
    return [tuple(r) for r in df.collect()]


KPI_ROWS = [(DAY, "W1", "WELL", "North", "Op A", D(10), D(1), None, D(6), D(75)), (DAY, "W1", "well", "South", None, None, D(2), None, D(0), D(100)),
            (NEXT, "C1", "COMPRESSOR", "South", None, D("0.5"), None, None, D(30), D(-25))]


def test_availability_charges_downtime_to_the_days_it_spans(plant):
    got = downtime.asset_type_availability_monthly(*(plant[t] for t in ("fact_production_hourly", "fact_downtime_events", "dim_asset", "dim_field")))
    # Asset 1, July 1: 2 + 6 + 1 + 1 of 24 hours; the 4 hours of July 2 fall on a day without production.
    assert_rows_equal(rows(got), [(DAY, "WELL", 1, "North", 1, 36000, D("58.33")), (DAY, "well", 2, "South", 1, 7200, D("91.67")),
                                  (date(2025, 8, 1), "WELL", 1, "North", 1, 0, D(100))])


def test_constraint_audit_and_impossible_uptime(spark, plant):
    long = [(1, "x" * 101, None, "é" * 10, ""), (2, "y" * 100, None, "é" * 11, None), (3, None, "b", None, None)]
    fields = spark.createDataFrame(long, "field_id long, field_name string, basin string, province string, operator_name string")
    got = {r.column_name: tuple(r)[2:] for r in quality.column_constraint_audit({"dim_field": fields}).collect()}
    assert got == {"field_id": (3, 0, 0, 0), "field_name": (3, 1, 1, 1), "basin": (3, 2, 0, 0), "province": (3, 1, 0, 1), "operator_name": (3, 2, 0, 0)}
    assert {tuple(r)[2:] for r in quality.column_constraint_audit({"dim_field": fields.limit(0)}).collect()} == {(0, 0, 0, 0)}
    assert rows(quality.impossible_uptimes(plant["kpi_daily_asset"])) == [("check_kpi", "20250702|2", "Impossible uptime: -25.00")]


def test_restatements_list_changed_totals_only(spark, plant):
    before = plant["fact_production_hourly"]
    changed = [(1, 20250701, datetime(2025, 7, 1, 5), D(5), D(1), D(0), "S"), (1, 20250701, datetime(2025, 7, 1, 6), D(1), D(1), D(0), "S"),
               (4, 20250701, datetime(2025, 7, 1, 5), D(6), D(0), D(0), "other"), (2, 20250701, datetime(2025, 7, 1), D(1), D(1), D(1), "new day")]
    after = spark.createDataFrame(changed, before.schema).union(before.where("asset_id not in (1, 4)"))
    assert_rows_equal(rows(etl.production_restatements(before, after)), [(20250701, 1, D(4), D(6), D(1), D(2), D(0), D(0), 1, 1)])
