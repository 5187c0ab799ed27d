"""As-of join: for a moment, the last row before it or the first one from it on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_nearest(points: DataFrame, rows: DataFrame, key: str, moment: str, time: str, values: list[str], name: str,
                 before: bool = True) -> DataFrame:
    """``points`` with ``name``, a struct of ``time`` and ``values`` of the nearest of ``rows`` with the same ``key``.

    That is the last row with ``time`` before ``moment``, or with ``before``
    off the first one at ``moment`` or later; NULL if there is none.  Rows and
    points meet in buckets of one hour.  Where a bucket has no answer it comes
    from a table of one row per bucket, so a key that holds most of the rows is
    never gathered in one task.
    """
    hour = lambda c: F.date_trunc("hour", F.col(c))
    mixed = rows.select(key, hour(time).alias("_hour"), F.col(time).alias("_at"), F.struct(time, *values).alias("_row"),
                        F.lit(None).cast(points.select(F.struct(*points.columns)).schema[0].dataType).alias("_point"))
    mixed = mixed.unionByName(points.select(key, hour(moment).alias("_hour"), F.col(moment).alias("_at"), F.struct(*points.columns).alias("_point")),
                              allowMissingColumns=True)
    upto = (Window.unboundedPreceding, Window.currentRow)
    if before:  # at the same time a point comes first, so that it doesn't see the row
        edge, hours, order = F.max("_row"), F.col("_hour").asc(), [F.col("_at").asc(), F.col("_point").isNull().asc()]
    else:
        edge, hours, order = F.min("_row"), F.col("_hour").desc(), [F.col("_at").desc(), F.col("_point").isNull().desc()]
    in_hour = F.last("_row", ignorenulls=True).over(Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(*upto))
    edges = mixed.groupBy(key, "_hour").agg(edge.alias("_edge"))
    carried = edges.select(F.col(key).alias("_key"), F.col("_hour").alias("_of_hour"), F.last("_edge", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(hours).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    found = mixed.withColumn("_near", in_hour).where("_point is not null")
    return (found.join(carried, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_of_hour")), "left")
            .select("_point.*", F.coalesce("_near", "_carried").alias(name)))
