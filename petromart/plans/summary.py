"""Daily production, downtime and uptime per asset computed straight from staging.

Nothing is written: readings valid by the loader's rules (latest ``load_id``
per asset and hour) and every valid incident feed the KPI calculation, and
the result is labelled like the KPI report.  Useful to preview a load or to
report from feeds before any warehouse exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from petromart.operators.kpi import kpi_rows
from petromart.operators.validation import (
    classify_incidents,
    classify_readings,
    latest_per_key,
    valid_incidents,
    valid_readings,
)
from petromart.plans.reports import kpi_daily_view


def staged_facts(stg_production: DataFrame, stg_downtime: DataFrame, dim_asset: DataFrame,
                 dim_date: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readings and incidents a load of these staged rows would write."""
    readings = latest_per_key(valid_readings(classify_readings(stg_production, dim_asset, dim_date)),
                              ["asset_id", "prod_dt"])
    incidents = valid_incidents(classify_incidents(stg_downtime, dim_asset))
    return readings, incidents


def daily_asset_summary(stg_production: DataFrame, stg_downtime: DataFrame, dim_asset: DataFrame,
                        dim_date: DataFrame, dim_field: DataFrame) -> DataFrame:
    readings, incidents = staged_facts(stg_production, stg_downtime, dim_asset, dim_date)
    kpi = kpi_rows(readings, incidents)
    return kpi_daily_view(kpi, dim_date, dim_asset, dim_field)
