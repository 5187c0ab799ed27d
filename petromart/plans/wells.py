"""Wells: shifts of their usual rate, and their share of what a field's hubs meter."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petromart.operators.joins import with_asset
from petromart.operators.validation import VOLUMES

ALLOCATED = "allocated_hub_volumes"
UNALLOCATED = "unallocated_hub_volumes"

# Values in a stretch at the usual rate, at least.
MIN_STRETCH = 7


def best_cuts(values: np.ndarray, least: int = MIN_STRETCH) -> list[int]:
    """Where to cut a series so that the stretches between the cuts are as even as possible.

    Minimises the squared deviations from each stretch's mean plus a penalty
    for every cut, twice the noise between neighbours times the logarithm of
    the length.  The best way to cut the first j values is built from the best
    ways to cut fewer.  Equal sums go to fewer cuts, then to earlier ones.
    """
    n = len(values)
    if n < 2 * least:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    penalty = float(np.mean(np.diff(values) ** 2)) * np.log(n)  # 2 v ln(n), v being half of that mean
    equal = 1e-9 * (squares[-1] + penalty)
    costs, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    costs[0] = 0.0
    for end in range(least, n + 1):
        starts = np.array([0, *range(least, end - least + 1)])
        deviation = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = costs[starts] + deviation + penalty * (starts > 0)
        ways = [(len(way := cuts[s] + ((int(s),) if s else ())), way, t) for s, t in zip(starts, total) if t <= total.min() + equal]
        _, cuts[end], costs[end] = min(ways)
    return list(cuts[n])


def well_rate_changes(fact_production: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Days on which a well's usual oil rate shifted to a new level, with the mean rates of the stretches before and after.

    The rate of a day is the mean of its readings; days without readings are skipped.
    """
    daily = fact_production.groupBy("asset_id", "date_key").agg((F.sum("oil_bbl").cast("double") / F.count("oil_bbl")).alias("rate"))
    wells = with_asset(daily.where("rate is not null"), dim_asset.where("asset_type = 'WELL'"), ())

    def changes(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date_key")
        rates, cuts = days["rate"].to_numpy(), best_cuts(days["rate"].to_numpy())
        means = [part.mean() for part in np.split(rates, cuts)]
        return pd.DataFrame({"asset_id": days["asset_id"].iloc[:1].repeat(len(cuts)).to_numpy(), "change_key": days["date_key"].to_numpy()[cuts],
                             "rate_before": means[:-1], "rate_after": means[1:]})

    found = wells.groupBy("asset_id").applyInPandas(changes, "asset_id long, change_key int, rate_before double, rate_after double")
    return found.select("asset_id", F.to_date(F.col("change_key").cast("string"), "yyyyMMdd").alias("change_day"), "rate_before", "rate_after")


def _hundredths(volume: Column) -> Column:
    return (volume * 100).cast("decimal(20,0)")


def hub_volume_allocation(fact_production: DataFrame, dim_asset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shares of the wells, hub volumes without a well): what a field's facilities metered in a day, dealt to its wells.

    A well's share is proportional to its own volume that day; if none has any,
    shares are equal.  Shares are rounded down to hundredths, and the hundredths
    left over go to the wells that lost most by it, so a field's shares add up
    to exactly what its hubs metered.
    """
    daily = fact_production.groupBy("date_key", "asset_id").agg(*(_hundredths(F.sum(c)).alias(c) for c in VOLUMES))
    typed = with_asset(daily, dim_asset.where("asset_type in ('FACILITY', 'WELL') and field_id is not null"), ("asset_type", "field_id"))
    hubs = typed.where("asset_type = 'FACILITY'").groupBy("date_key", "field_id").agg(*(F.sum(c).cast("decimal(20,0)").alias(f"hub_{c}") for c in VOLUMES))
    wells = typed.where("asset_type = 'WELL'").drop("asset_type")
    field = Window.partitionBy("date_key", "field_id")  # a row for each well of a field
    dealt = wells.join(hubs, ["date_key", "field_id"])
    for c in VOLUMES:
        dealt = dealt.withColumn("_own", F.when(F.sum(c).over(field) == 0, 1).otherwise(F.col(c)).cast("decimal(18,0)")).withColumn(
            "_all", F.sum("_own").over(field).cast("decimal(20,0)"))
        dealt = dealt.withColumns({"_share": F.expr(f"hub_{c} * _own div _all"), "_lost": F.expr(f"hub_{c} * _own % _all")})
        turn = F.row_number().over(field.orderBy(F.desc("_lost"), F.asc("asset_id")))
        left = F.col(f"hub_{c}") - F.sum("_share").over(field)
        dealt = dealt.withColumns({"_turn": turn, "_left": left}).withColumn(
            c, ((F.col("_share") + F.when(F.col("_turn") <= F.col("_left"), 1).otherwise(0)) / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)"))
    apart = hubs.join(wells.select("date_key", "field_id").distinct(), ["date_key", "field_id"], "left_anti").select(
        "date_key", "field_id", *((F.col(f"hub_{c}") / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)").alias(c) for c in VOLUMES))
    return dealt.select("date_key", "asset_id", "field_id", *VOLUMES), apart


def _share_sql(c: str) -> str:
    return f"""
), {c}_own AS (
  SELECT *, CASE WHEN SUM({c}) OVER f = 0 THEN 1 ELSE {c} END AS own FROM wells WINDOW f AS (PARTITION BY date_key, field_id)
), {c}_cut AS (
  SELECT w.date_key, w.asset_id, w.field_id, h.{c} AS hub, h.{c} * own // SUM(own) OVER f AS share, h.{c} * own % SUM(own) OVER f AS lost
  FROM {c}_own w JOIN hubs h USING (date_key, field_id) WINDOW f AS (PARTITION BY w.date_key, w.field_id)
), {c}_share AS (
  SELECT date_key, asset_id, field_id, CAST(share + CASE WHEN row_number() OVER (PARTITION BY date_key, field_id ORDER BY lost DESC, asset_id)
           <= hub - SUM(share) OVER (PARTITION BY date_key, field_id) THEN 1 ELSE 0 END AS DECIMAL(22,0)) / 100 AS {c}
  FROM {c}_cut"""


HUB_VOLUME_ALLOCATION_SQL = f"""
WITH daily AS (
  SELECT date_key, asset_id, field_id, asset_type, {", ".join(f"CAST(SUM({c}) * 100 AS HUGEINT) AS {c}" for c in VOLUMES)}
  FROM fact_production_hourly JOIN dim_asset USING (asset_id) GROUP BY ALL
), wells AS (SELECT * FROM daily WHERE asset_type = 'WELL'
), hubs AS (SELECT date_key, field_id, {", ".join(f"CAST(SUM({c}) AS HUGEINT) AS {c}" for c in VOLUMES)} FROM daily WHERE asset_type = 'FACILITY' GROUP BY ALL
{"".join(_share_sql(c) for c in VOLUMES)}
)
SELECT date_key, asset_id, field_id, oil_bbl, gas_mcf, water_bbl
FROM oil_bbl_share JOIN gas_mcf_share USING (date_key, asset_id, field_id) JOIN water_bbl_share USING (date_key, asset_id, field_id)
"""
