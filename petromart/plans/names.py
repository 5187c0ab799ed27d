"""Clusters of asset names one edit apart, to find misspelt and variant names.

Candidate pairs come from deletion neighbourhoods instead of comparing all
names: two different names are one edit apart exactly when either deleting
the same position from both gives the same string (a substitution) or
deleting one position from the longer gives the shorter (an insertion).
Joining on those deletion variants only meets names that differ at one
place, so each join bucket is small.  Pairs are confirmed with the
Levenshtein distance and the clusters are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.operators.graph import connected_components
from petromart.operators.joins import join_group_facts

# Leading and trailing spaces and tabs are dropped before comparing names.
EDGE_WHITESPACE = r"^[ \t]+|[ \t]+$"


def cluster_key(c: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(c, EDGE_WHITESPACE, ""))


def deletion_variants(nodes: DataFrame) -> DataFrame:
    """(node, pos, variant): the node with the character at ``pos`` deleted, for every position."""
    variants = F.expr(
        "transform(sequence(0, length(node) - 1), i -> concat(substring(node, 1, i), substring(node, i + 2)))")
    return nodes.where(F.length("node") > 0).select("node", F.posexplode(variants).alias("pos", "variant"))


def one_edit_pairs(nodes: DataFrame) -> DataFrame:
    """(src, dst) pairs of distinct nodes at Levenshtein distance exactly 1."""
    dels = deletion_variants(nodes)
    subst = (dels.alias("a").join(dels.alias("b"), ["pos", "variant"])
             .where(F.col("a.node") < F.col("b.node"))
             .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    inserts = (dels.join(nodes.withColumnRenamed("node", "short"), F.col("variant") == F.col("short"))
               .select(F.col("short").alias("src"), F.col("node").alias("dst")))
    pairs = subst.unionByName(inserts).distinct()
    return pairs.where(F.levenshtein("src", "dst") == 1)


def asset_name_clusters(dim_asset: DataFrame, stg_production: DataFrame, stg_downtime: DataFrame) -> DataFrame:
    master = dim_asset.select(cluster_key(F.col("asset_name")).alias("node")).distinct()
    staged = (stg_production.select(cluster_key(F.col("asset_name")).alias("node"))
              .unionByName(stg_downtime.select(cluster_key(F.col("asset_name")).alias("node"))))
    nodes = master.unionByName(staged).where(F.col("node").isNotNull()).distinct()
    edges = one_edit_pairs(nodes)
    linked = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    comps = connected_components(linked, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    flagged = master.select("node", F.lit(True).alias("in_master"))
    return (join_group_facts(comps, sizes, "component", "node").join(flagged, "node", "left")
            .select(F.col("node").alias("name_key"), F.col("component").alias("cluster_id"), "cluster_size",
                    F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master")))
