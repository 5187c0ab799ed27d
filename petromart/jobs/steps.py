"""The loaders' individual steps as jobs, for inspecting a load before running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart import schemas
from petromart.jobs.common import read
from petromart.operators.keys import assign_ids
from petromart.operators.kpi import daily_downtime, daily_production
from petromart.operators.validation import (
    MISSING_DIM_DATE,
    classify_incidents,
    classify_readings,
    latest_per_key,
    valid_incidents,
    valid_readings,
)
from petromart.plans.dimensions import build_dim_date

READING_STEP_COLUMNS = [*schemas.columns("stg_production_hourly"), "asset_id", "prod_dt", "oil_n", "gas_n",
                        "water_n", "date_key", "err_code"]
INCIDENT_STEP_COLUMNS = [*schemas.columns("stg_downtime_events"), "asset_id", "start_dt", "end_dt", "err_code"]


def classify_production(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged reading after the name match, parsed, with its reject code (NULL when valid)."""
    stg, da, dd = read(spark, folder, "stg_production_hourly", "dim_asset", "dim_date")
    return classify_readings(stg, da, dd).select(*READING_STEP_COLUMNS)


def classify_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged incident after the name match, parsed, with its reject code."""
    stg, da = read(spark, folder, "stg_downtime_events", "dim_asset")
    return classify_incidents(stg, da).select(*INCIDENT_STEP_COLUMNS)


def missing_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Otherwise valid readings whose day has no calendar row."""
    classified = classify_production(spark, folder)
    return classified.where(F.col("err_code") == MISSING_DIM_DATE).select("load_id", "asset_id", "prod_dt", "date_key")


def merge_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows a production load would replace, beside the staged values replacing them."""
    stg, da, dd, fact = read(spark, folder, "stg_production_hourly", "dim_asset", "dim_date", "fact_production_hourly")
    latest = latest_per_key(valid_readings(classify_readings(stg, da, dd)), ["asset_id", "prod_dt"])
    stored = fact.select("asset_id", "prod_dt", *[F.col(c).alias(f"stored_{c}") for c in
                                                  ("oil_bbl", "gas_mcf", "water_bbl", "source_system")])
    return latest.join(stored, ["asset_id", "prod_dt"], "inner").select(
        "asset_id", "prod_dt", "load_id", "stored_oil_bbl", F.col("oil_bbl").alias("new_oil_bbl"),
        "stored_gas_mcf", F.col("gas_mcf").alias("new_gas_mcf"),
        "stored_water_bbl", F.col("water_bbl").alias("new_water_bbl"),
        "stored_source_system", F.col("source_system").alias("new_source_system"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Valid staged incidents with the event ids a load would give them (after the stored maximum)."""
    stg, da, fact = read(spark, folder, "stg_downtime_events", "dim_asset", "fact_downtime_events")
    last = fact.agg(F.max("event_id").alias("m")).collect()[0]["m"] or 0
    valid = valid_incidents(classify_incidents(stg, da))
    return assign_ids(valid, "event_id", int(last), order_by=["load_id", "asset_id"]).select(
        "load_id", "event_id", *[c for c in schemas.columns("fact_downtime_events") if c != "event_id"])


def daily_production_job(spark: SparkSession, folder: str) -> DataFrame:
    """Oil, gas and water summed per asset-day from the hourly fact."""
    (fact,) = read(spark, folder, "fact_production_hourly")
    return daily_production(fact)


def daily_downtime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incident hours summed per asset and start day from the downtime fact."""
    (fact,) = read(spark, folder, "fact_downtime_events")
    return daily_downtime(fact).select("date_key", "asset_id",
                                       F.col("downtime_hours").cast("decimal(18,2)").alias("downtime_hours"))


def calendar_for_facts(spark: SparkSession, folder: str) -> DataFrame:
    """A calendar covering every day from the first to the last reading in the hourly fact."""
    (fact,) = read(spark, folder, "fact_production_hourly")
    span = fact.agg(F.min("prod_dt").cast("date").alias("lo"), F.max("prod_dt").cast("date").alias("hi")).collect()[0]
    if span["lo"] is None:
        return spark.createDataFrame([], schemas.DIM_DATE)
    return build_dim_date(spark, span["lo"], span["hi"])
