"""Connected components over an edge list, as iterated DataFrame joins.

Each node starts labelled with itself; every round a node takes the smallest
label among itself and its neighbours, then jumps to its label's label
(pointer jumping), which shortens long chains quickly. Messages are combined
with a partially aggregated ``min`` per node, so a node with a huge degree is
reduced map-side instead of landing whole on one task. Labels are
checkpointed every round to cut lineage; the loop ends when no label changes
(the driver only reads one count per round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(members: DataFrame, node: str, group_cols: list[str]) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member.

    This connects every group with one edge per member instead of all pairs."""
    g = members.where(F.col(node).isNotNull()).select(node, *group_cols).distinct()
    hub = g.groupBy(*group_cols).agg(F.min(node).alias("__hub"))
    return g.join(hub, group_cols).where(F.col(node) != F.col("__hub")).select(
        F.col(node).alias("src"), F.col("__hub").alias("dst")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and undirected ``edges(src, dst)`` to ``(node, component)``
    where component is the smallest node of the connected group."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        msgs = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        best = labels.unionByName(msgs).groupBy("node").agg(F.min("label").alias("label"))
        parent = best.select(F.col("node").alias("__p"), F.col("label").alias("__pl"))
        jumped = best.join(parent, best["label"] == parent["__p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("__pl"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "__old"), "node").where(
            F.col("label") != F.col("__old")
        ).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
