"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with the least
id among itself and its neighbours, then repeatedly takes the least label of
its neighbours and the label of its label, until a round changes nothing.  Each
round is a join and an aggregation; the labels are checkpointed to the shared
checkpoint folder each round, so lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where ``component`` is the least node id of the node's component."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = e.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    changed = True
    while changed:
        neighbour = (e.join(labels.select(F.col("a").alias("b"), F.col("label").alias("nl")), "b")
                     .groupBy("a").agg(F.min("nl").alias("nl")))
        step = labels.join(neighbour, "a").select("a", F.col("label").alias("old"),
                                                  F.least("label", "nl").alias("label"))
        jumped = step.join(step.select(F.col("a").alias("label"), F.col("label").alias("ll")), "label", "left")
        new = jumped.select("a", "old", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        labels = new.select("a", "label")
        changed = not new.where(F.col("label") != F.col("old")).isEmpty()
    return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("node", "component", "component_size")
