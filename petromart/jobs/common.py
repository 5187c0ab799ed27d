"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petromart.session import apply_job_conf, scratch_dir
from petromart.sources.tables import TableFolder
from petromart.sources.warehouse import Warehouse


def tables(spark: SparkSession, folder: str) -> TableFolder:
    apply_job_conf(spark)
    return TableFolder(spark, folder)


def read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    src = tables(spark, folder)
    return [src.read(n) for n in names]


def fresh_warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A new, empty warehouse root seeded (read-only) from ``folder``."""
    apply_job_conf(spark)
    return Warehouse(spark, scratch_dir(spark, purpose), seed=folder)
