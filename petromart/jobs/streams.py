"""Streaming jobs run over the staged tables until everything staged is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petromart.jobs.common import fresh_warehouse
from petromart.streaming import loads, silence


def stream_production_load(spark: SparkSession, folder: str) -> DataFrame:
    """The production fact after streaming every staged reading through the loader."""
    wh = fresh_warehouse(spark, folder, "stream_production_load")
    loads.start_production_load(wh, wh.seed.path("stg_production_hourly")).awaitTermination()
    return wh.read("fact_production_hourly")


def stream_downtime_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents appended by streaming every staged incident through the loader."""
    wh = fresh_warehouse(spark, folder, "stream_downtime_load")
    loads.start_downtime_load(wh, wh.seed.path("stg_downtime_events")).awaitTermination()
    return loads.appended_incidents(wh)


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected readings per arrival hour and reason, counted by a stateful stream."""
    wh = fresh_warehouse(spark, folder, "stream_reject_counts")
    loads.start_reject_counts(wh, wh.seed.path("stg_production_hourly")).awaitTermination()
    return wh.read(loads.REJECT_COUNTS)


def stream_silent_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than a day of each asset, found by streaming every staged reading past the alerts."""
    wh = fresh_warehouse(spark, folder, "stream_silent_assets")
    silence.start_silence_alerts(wh, wh.seed.path("stg_production_hourly")).awaitTermination()
    return silence.silent_assets(wh)
