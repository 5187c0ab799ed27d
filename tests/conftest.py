"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle over them.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable; ``odd`` beside them is a small copy of
the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from petromart.session import build_session

OWN_TABLES = ("dim_field", "dim_asset", "dim_date", "stg_production_hourly", "stg_downtime_events",
              "fact_production_hourly", "fact_downtime_events", "kpi_daily_asset", "feed_lines")


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="petromart-test-")
    session = build_session("local[4]", app_name="petromart-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request) -> str:
    return str(data_root() / request.param)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in OWN_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
