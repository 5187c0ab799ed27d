"""Declared tables of the warehouse: columns, keys, text limits and domains.

Spark's Parquet tables do not enforce keys, lengths or allowed values, so they
are declared here and checked by :mod:`petromart.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

ts = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


DIM_FIELD = _struct(
    ("field_id", T.LongType(), False), ("field_name", T.StringType(), False),
    ("basin", T.StringType(), True), ("province", T.StringType(), True),
    ("operator_name", T.StringType(), True))

DIM_ASSET = _struct(
    ("asset_id", T.LongType(), False), ("asset_name", T.StringType(), False),
    ("asset_type", T.StringType(), False), ("field_id", T.LongType(), False),
    ("status", T.StringType(), False), ("start_date", T.DateType(), True))

DIM_DATE = _struct(
    ("date_key", T.IntegerType(), False), ("full_date", T.DateType(), False),
    ("year_num", T.ShortType(), False), ("month_num", T.ByteType(), False),
    ("day_num", T.ByteType(), False), ("day_name", T.StringType(), False))

STG_PRODUCTION = _struct(
    ("load_id", T.LongType(), False), ("asset_name", T.StringType(), True),
    ("prod_ts", T.StringType(), True), ("oil_bbl", T.StringType(), True),
    ("gas_mcf", T.StringType(), True), ("water_bbl", T.StringType(), True),
    ("source_system", T.StringType(), True), ("load_dtm", ts, False))

STG_DOWNTIME = _struct(
    ("load_id", T.LongType(), False), ("asset_name", T.StringType(), True),
    ("start_ts", T.StringType(), True), ("end_ts", T.StringType(), True),
    ("reason_code", T.StringType(), True), ("reason_desc", T.StringType(), True),
    ("is_planned", T.StringType(), True), ("load_dtm", ts, False))

FACT_PRODUCTION = _struct(
    ("asset_id", T.LongType(), False), ("date_key", T.IntegerType(), False),
    ("prod_dt", ts, False), ("oil_bbl", T.DecimalType(12, 2), False),
    ("gas_mcf", T.DecimalType(12, 2), False), ("water_bbl", T.DecimalType(12, 2), False),
    ("source_system", T.StringType(), True))

FACT_DOWNTIME = _struct(
    ("event_id", T.LongType(), False), ("asset_id", T.LongType(), False),
    ("start_dt", ts, False), ("end_dt", ts, False),
    ("duration_hours", T.DecimalType(8, 2), True), ("reason_code", T.StringType(), True),
    ("reason_desc", T.StringType(), True), ("is_planned", T.StringType(), False))

ERROR_LOG = _struct(
    ("err_id", T.LongType(), False), ("process_name", T.StringType(), False),
    ("record_key", T.StringType(), True), ("err_msg", T.StringType(), False),
    ("row_payload", T.StringType(), True), ("err_dtm", ts, False))

KPI_DAILY = _struct(
    ("date_key", T.IntegerType(), False), ("asset_id", T.LongType(), False),
    ("oil_bbl_day", T.DecimalType(14, 2), True), ("gas_mcf_day", T.DecimalType(14, 2), True),
    ("water_bbl_day", T.DecimalType(14, 2), True), ("downtime_hours", T.DecimalType(10, 2), True),
    ("uptime_pct", T.DecimalType(6, 2), True), ("refresh_dtm", ts, False))

FEED_LINES = _struct(
    ("file_path", T.StringType(), False), ("line_no", T.IntegerType(), False),
    ("line", T.StringType(), False), ("landed_at", ts, False))

SCHEMAS: dict[str, T.StructType] = {
    "dim_field": DIM_FIELD,
    "dim_asset": DIM_ASSET,
    "dim_date": DIM_DATE,
    "stg_production_hourly": STG_PRODUCTION,
    "stg_downtime_events": STG_DOWNTIME,
    "fact_production_hourly": FACT_PRODUCTION,
    "fact_downtime_events": FACT_DOWNTIME,
    "etl_error_log": ERROR_LOG,
    "kpi_daily_asset": KPI_DAILY,
    "feed_lines": FEED_LINES,
}

# Primary and unique keys as declared for the warehouse.
KEYS: dict[str, list[tuple[str, ...]]] = {
    "dim_field": [("field_id",)],
    "dim_asset": [("asset_id",), ("asset_name",)],
    "dim_date": [("date_key",)],
    "fact_production_hourly": [("asset_id", "prod_dt")],
    "fact_downtime_events": [("event_id",)],
    "kpi_daily_asset": [("date_key", "asset_id")],
    "stg_production_hourly": [("load_id",)],
    "stg_downtime_events": [("load_id",)],
    "etl_error_log": [("err_id",)],
}

# Declared text lengths (characters) of the staged feeds.
STAGED_TEXT_LIMITS: dict[str, list[tuple[str, int]]] = {
    "stg_production_hourly": [
        ("asset_name", 100), ("prod_ts", 19), ("oil_bbl", 50), ("gas_mcf", 50),
        ("water_bbl", 50), ("source_system", 30)],
    "stg_downtime_events": [
        ("asset_name", 100), ("start_ts", 19), ("end_ts", 19), ("reason_code", 20),
        ("reason_desc", 200), ("is_planned", 5)],
}

# Declared text lengths of all tables.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "dim_field": {"field_name": 100, "basin": 120, "province": 10, "operator_name": 120},
    "dim_asset": {"asset_name": 100, "asset_type": 30, "status": 20},
    "dim_date": {"day_name": 3},
    "fact_production_hourly": {"source_system": 30},
    "fact_downtime_events": {"reason_code": 20, "reason_desc": 200, "is_planned": 1},
    "kpi_daily_asset": {},
    **{table: dict(limits) for table, limits in STAGED_TEXT_LIMITS.items()},
}

# Allowed values of the coded columns.
ASSET_TYPES = ("WELL", "COMPRESSOR", "FACILITY")
ASSET_STATUSES = ("ACTIVE", "INACTIVE")
PLANNED_FLAGS = ("Y", "N")

# Reason codes a downtime incident may carry.
REASON_CODES = ("MECH_FAIL", "FLOWLINE", "TRIP", "POWER", "WEATHER", "PLANNED_MAINT", "HYDRATE", "SAND")

# Process names written into the error log by the two loaders.
PRODUCTION_PROCESS = "sp_load_production_hourly"
DOWNTIME_PROCESS = "sp_load_downtime_events"


def columns(name: str) -> list[str]:
    return SCHEMAS[name].fieldNames()

# Column defaults, applied only when a writer omits the column entirely.
DEFAULTS: dict[str, dict[str, object]] = {
    "fact_production_hourly": {"oil_bbl": 0, "gas_mcf": 0, "water_bbl": 0},
    "stg_production_hourly": {"load_dtm": "now"},
    "stg_downtime_events": {"load_dtm": "now"},
    "etl_error_log": {"err_dtm": "now"},
    "kpi_daily_asset": {"refresh_dtm": "now"},
}
