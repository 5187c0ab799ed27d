"""Surrogate keys: dense, gap-free ids continuing after the last id in use.

A global ``row_number()`` window would pull every row into one task.
Instead each row gets its partition index and its position inside that
partition, the rows are frozen in the checkpoint folder with those two
values, and a per-partition row count (one row per partition, a bounded
table) gives each partition its starting offset.  With an order
the rows are first range-partitioned and sorted on it, so the ids follow
that order across the whole frame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petromart.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and fixes the rows, so every later use sees the
    same rows even if the plan that produced them is not deterministic.
    Columnar Parquet is much cheaper to write and read than serialised rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/frozen/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def assign_ids(df: DataFrame, id_col: str, start_after: int = 0,
               order_by: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` = start_after + 1, start_after + 2, ... to every row.

    ``order_by`` fixes the id order (it must be a total order over the rows);
    without it the order is unspecified.  Each row's partition index and
    position inside its partition are computed in the stage that produced
    the rows and stored with them, so the ids depend only on the stored
    rows, not on how they are read back.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    pid = F.spark_partition_id()
    tagged = freeze(df.withColumn("_pid", pid)
                    .withColumn("_pos", F.monotonically_increasing_id()
                                - F.shiftleft(pid.cast("long"), _PARTITION_SHIFT)))
    # One row per partition: the running count of the partitions before it.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return (numbered
            .withColumn(id_col, (F.lit(int(start_after)) + F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_pos", "_off"))
