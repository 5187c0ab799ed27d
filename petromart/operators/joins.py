"""Joins of facts and staging rows to the dimensions.

Dimensions are broadcast only behind a size check: a dimension whose row
count is under the limit is shipped to every task, anything larger falls
back to a shuffle join (where adaptive execution splits skewed keys, such as
a central facility reporting a tenth of all readings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.functions.expressions import name_key

# Largest dimension (in rows) that is broadcast; override per session with
# the ``petromart.broadcast.maxRows`` setting.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("petromart.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (the session limit by default), counted as it is now."""
    return df.count() <= (broadcast_limit(df) if max_rows is None else max_rows)


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; otherwise return it as is.

    Beyond the limit the join stays a shuffle join, where adaptive
    execution can still pick a broadcast from runtime sizes or split skew.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_group_facts(rows: DataFrame, groups: DataFrame, key: str, spread_by: str, shares: int = 16) -> DataFrame:
    """Join ``groups`` (one row per ``key``) to their rows, each group's rows dealt to several tasks.

    ``spread_by`` is a column that differs within a group; a group that holds
    a large part of all rows is then no heavier for one task than any other.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(shares)).cast("int"))
    copies = groups.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return dealt.join(copies, [key, "_share"]).drop("_share")


def asset_name_index(dim_asset: DataFrame) -> DataFrame:
    """(name_key, asset_id) of every master asset, for the loaders' name match."""
    return dim_asset.select(name_key("asset_name").alias("_name_key"), "asset_id")


def resolve_asset(staged: DataFrame, dim_asset: DataFrame, name_col: str = "asset_name") -> DataFrame:
    """Left-join staged rows to the master on the normalised name, adding ``asset_id``.

    A name matching several master assets yields one row per match; an
    unmatched (or NULL) name keeps one row with a NULL ``asset_id``.
    """
    index = asset_name_index(dim_asset).where(F.col("_name_key").isNotNull())
    keyed = staged.withColumn("_name_key", name_key(name_col))
    if fits_broadcast(index):
        return keyed.join(F.broadcast(index), "_name_key", "left").drop("_name_key")
    # Shuffle join: rows without a name can never match, so they skip the
    # join instead of all hashing to the one partition of the NULL key.
    named = keyed.where(F.col("_name_key").isNotNull()).join(index, "_name_key", "left")
    unnamed = keyed.where(F.col("_name_key").isNull()).withColumn("asset_id", F.lit(None).cast("long"))
    return named.unionByName(unnamed).drop("_name_key")


def with_calendar(df: DataFrame, dim_date: DataFrame, key: str = "date_key", how: str = "inner",
                  cols: tuple[str, ...] = ("full_date",)) -> DataFrame:
    """Join the calendar (a bounded table: one row per day) on its yyyyMMdd key."""
    cal = dim_date.select(F.col("date_key").alias(key), *cols)
    return df.join(F.broadcast(cal), key, how)


def with_asset(df: DataFrame, dim_asset: DataFrame, cols: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join asset attributes on ``asset_id`` (broadcast only if the master is small)."""
    return df.join(sized_broadcast(dim_asset.select("asset_id", *cols)), "asset_id", how)


def with_field(df: DataFrame, dim_field: DataFrame, cols: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join field attributes on ``field_id`` (the field master is a bounded table)."""
    return df.join(sized_broadcast(dim_field.select("field_id", *cols)), "field_id", how)
