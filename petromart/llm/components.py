"""Connected components by alternating large-star and small-star steps.

A large-star step links every neighbour above a node to the least node of
its neighbourhood; a small-star step does the same for the neighbours below
it.  Both keep the components and never add edges; in the end every node
hangs directly on the least node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.llm.storage import store


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge of the two-column frame ``edges``.

    ``component`` is the least node reachable.  Self-links and links with a
    NULL end are ignored; repeated links and links in both directions count once.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = store(edges, "links")
    before, after = None, _state(edges)
    while before != after:
        edges = store(_small_star(_large_star(edges)), "links")
        before, after = after, _state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
