"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petromart.llm.storage import store


def running_totals(rows: DataFrame, group: str, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``before``, the ``amount`` of earlier rows of the same group, and ``total``, that of the whole group.

    Rows are dealt out by ranges of (``group``, ``order``), so a group that holds most rows spreads over many tasks;
    only one sum for each group and range is passed on.  Ties in ``order`` come in any order, fixed once.
    NULL is a group like any other.
    """
    ranged = store(rows.withColumn("_amount", amount).repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(F.col("_range").alias("_of_range"), F.col(group).alias("_of_group")).agg(F.sum("_amount").alias("_sum"))
    of_group = Window.partitionBy("_of_group")
    sums = sums.select("_of_range", "_of_group", F.sum("_sum").over(of_group).alias("total"), F.coalesce(
        F.sum("_sum").over(of_group.orderBy("_of_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_skipped"))
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(sums, (F.col("_range") == F.col("_of_range")) & F.col(group).eqNullSafe(F.col("_of_group")))
            .withColumn("before", F.col("_skipped") + F.col("_within"))
            .drop("_amount", "_range", "_within", "_of_range", "_of_group", "_skipped"))
