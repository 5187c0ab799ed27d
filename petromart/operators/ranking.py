"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread_by: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``.

    A group is first split into ``buckets`` sub-groups by a hash of
    ``spread_by``; each keeps its own top k, and the final ranking runs
    over at most ``k * buckets`` rows per group.  ``order`` must be total.
    """
    sub = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    first = Window.partitionBy(*group, sub).orderBy(*order)
    short = df.withColumn("_sub_rank", F.row_number().over(first)).where(F.col("_sub_rank") <= k).drop("_sub_rank")
    final = Window.partitionBy(*group).orderBy(*order)
    return short.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
