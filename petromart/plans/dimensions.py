"""Building the calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petromart.functions.expressions import date_key


def build_dim_date(spark: SparkSession, from_date: date | str, to_date: date | str) -> DataFrame:
    """One calendar row per day of [from_date, to_date]: key, date, year, month, day, three-letter day name."""
    return calendar_rows(spark.range(1).select(F.explode(F.sequence(F.lit(str(from_date)).cast("date"),
                                                                    F.lit(str(to_date)).cast("date"))).alias("full_date")))


def calendar_rows(days: DataFrame) -> DataFrame:
    """The calendar rows of the given days (full_date)."""
    return days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").cast("smallint").alias("year_num"),
        F.month("full_date").cast("tinyint").alias("month_num"),
        F.dayofmonth("full_date").cast("tinyint").alias("day_num"),
        F.date_format("full_date", "EEE").alias("day_name"))


# The calendar spanning the hourly fact, in DuckDB SQL.
CALENDAR_FOR_FACTS_SQL = """
WITH span AS (SELECT CAST(MIN(prod_dt) AS DATE) AS lo, CAST(MAX(prod_dt) AS DATE) AS hi FROM fact_production_hourly),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS SMALLINT) AS year_num, CAST(month(full_date) AS TINYINT) AS month_num,
       CAST(day(full_date) AS TINYINT) AS day_num, strftime(full_date, '%a') AS day_name
FROM days
"""
