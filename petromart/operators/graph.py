"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation: every node starts labelled with itself; each round a
node takes the least label among itself and its neighbours, and then the
label of its label (pointer jumping), which roughly halves long chains
each round.  Rounds repeat until no label changes; each round's labels are
checkpointed so the plan does not grow with the number of rounds.  Labels
are node values, so a component's label is its least node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.operators.keys import freeze

# Safety stop: a component needing more rounds than this means the input is
# not what the job expects, so the job fails rather than return partial labels.
MAX_ROUNDS = 200


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; ``nodes`` has column ``node``, ``edges`` columns ``src``, ``dst``."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = freeze(both.distinct())
    labels = freeze(nodes.select("node", F.col("node").alias("label")).distinct())
    for _ in range(MAX_ROUNDS):
        from_neighbours = (both.join(labels, both.dst == labels.node)
                           .groupBy(both.src.alias("node")).agg(F.min("label").alias("nlabel")))
        stepped = (labels.join(from_neighbours, "node", "left")
                   .select("node", F.least("label", F.coalesce("nlabel", "label")).alias("label")))
        # Pointer jumping: adopt the label of the node named by the label.
        jump = stepped.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = (stepped.join(jump, stepped.label == jump._n, "left")
                  .select("node", F.least("label", F.coalesce("_l", "label")).alias("label")))
        new = freeze(jumped)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
