"""Connected components by contraction: every round merges each node into its least neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from meshcast.session import stored



def connected(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the undirected links (src, dst); nodes with equal labels are connected.

    Each round renames both ends of every link to their least neighbour and
    drops links that became loops or copies, so the links shrink until none is
    left.  Ids that don't follow the links, such as hashes, need a number of
    rounds in the logarithm of the largest component.
    """
    rounds = []
    edges = stored(edges.filter("src != dst"), "links")
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        merged = stored(ends.groupBy(F.col("src").alias("node")).agg(
            F.least(F.col("src"), F.min("dst")).alias("label")), "merged")
        rounds.append(merged)
        renamed = edges.join(merged.select(F.col("node").alias("src"), F.col("label").alias("a")), "src").join(
            merged.select(F.col("node").alias("dst"), F.col("label").alias("b")), "dst")
        edges = stored(renamed.filter("a != b").select(
            F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    labels = rounds[0]
    for merged in rounds[1:]:
        later = merged.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = labels.join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    return labels
