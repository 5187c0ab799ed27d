"""Loading only what arrived since the last run, tracked by a stored arrival mark.

The mark (greatest ``load_dtm`` processed) is kept per loader in the
``load_marks`` table.  A run's incidents, log rows and new mark appear
together, so a run that is stopped leaves none of them and can simply be
started again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petromart.functions.expressions import run_time_text
from petromart.operators.validation import VALID_INCIDENTS_SQL
from petromart.plans.etl import load_downtime
from petromart.sources.warehouse import Warehouse

MARKS = "load_marks"
MARK_SCHEMA = T.StructType([T.StructField("loader", T.StringType(), False),
                            T.StructField("mark", T.TimestampNTZType(), False)])


def read_mark(wh: Warehouse, loader: str) -> datetime | None:
    if not wh.owns(MARKS):
        return None
    rows = wh.read(MARKS).where(F.col("loader") == loader).agg(F.max("mark").alias("m")).collect()
    return rows[0]["m"]


def write_mark(wh: Warehouse, loader: str, mark: datetime) -> None:
    spark = wh.spark
    new = spark.createDataFrame([(loader, mark)], MARK_SCHEMA)
    if wh.owns(MARKS):
        new = wh.read(MARKS).where(F.col("loader") != loader).unionByName(new)
    wh.replace(MARKS, new)


def load_downtime_incremental(wh: Warehouse, initial_mark: datetime, run_ts: str | None = None,
                              loader: str = "downtime") -> DataFrame | None:
    """Load incidents staged after the mark; returns the appended rows (with ``load_id``) or None."""
    mark = read_mark(wh, loader) or initial_mark
    staged = wh.read("stg_downtime_events").where(
        F.col("load_dtm") > F.lit(mark.isoformat(" ")).cast("timestamp_ntz"))
    new_mark = staged.agg(F.max("load_dtm").alias("m")).collect()[0]["m"]
    if new_mark is None:
        return None
    with wh.together():
        result = load_downtime(wh, staged, run_time_text(run_ts), f"{loader}-after-{mark.isoformat()}")
        write_mark(wh, loader, new_mark)
    return result.rows


# The first incremental run from the sample mark (2025-12-01 00:00:00), in
# DuckDB SQL: valid incidents staged after the mark, numbered after the
# stored maximum in (load_id, asset_id) order.
INCREMENTAL_FIRST_RUN_SQL = f"""
SELECT load_id, (SELECT coalesce(max(event_id), 0) FROM fact_downtime_events)
         + row_number() OVER (ORDER BY load_id, asset_id) AS event_id,
       asset_id, start_dt, end_dt, CAST(duration_hours AS DECIMAL(8,2)) AS duration_hours, reason_code,
       reason_desc, is_planned
FROM ({VALID_INCIDENTS_SQL}) v
WHERE load_id IN (SELECT load_id FROM stg_downtime_events WHERE load_dtm > TIMESTAMP '2025-12-01 00:00:00')
"""
