"""Coordinates that differ only by rounding: near pairs and chained clusters.

Near pairs are found with a grid join instead of comparing all pairs: each
coordinate falls in a square cell twice the threshold wide, so a partner
within the threshold lies in the same or an adjacent cell.  Each side
meets only the few coordinates of nine cells.

Clusters are connected components of the near-pair graph, found by
propagating the least node id along edges with pointer jumping, one
checkpointed round at a time until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshcast.operators.numbering import dense_number
from meshcast.session import freeze

THRESHOLD = 1e-5


def _cell(c: str, size: float):
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def near_pairs(coords: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Unordered couples of distinct exact pairs within ``threshold`` in both lon and lat.

    Columns lon_a, lat_a, lon_b, lat_b with (lon_a, lat_a) < (lon_b, lat_b).
    """
    size = 2 * threshold
    nodes = coords.select("lon", "lat").distinct()
    cells = nodes.select("lon", "lat", _cell("lon", size).alias("cx"), _cell("lat", size).alias("cy"))
    steps = F.array(F.lit(-1).cast("long"), F.lit(0).cast("long"), F.lit(1).cast("long"))
    probes = (cells.select(F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"),
                           F.explode(steps).alias("dx"), "cx", "cy")
              .select("lon_a", "lat_a", (F.col("cx") + F.col("dx")).alias("cx"), F.explode(steps).alias("dy"), "cy")
              .select("lon_a", "lat_a", "cx", (F.col("cy") + F.col("dy")).alias("cy")))
    targets = cells.select(F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"), "cx", "cy")
    joined = probes.join(targets, ["cx", "cy"])
    ordered = (F.col("lon_a") < F.col("lon_b")) | ((F.col("lon_a") == F.col("lon_b")) & (F.col("lat_a") < F.col("lat_b")))
    close = (F.abs(F.col("lon_a") - F.col("lon_b")) <= threshold) & (F.abs(F.col("lat_a") - F.col("lat_b")) <= threshold)
    return joined.filter(ordered & close).select("lon_a", "lat_a", "lon_b", "lat_b")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) long ids: node, label (least id)."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = freeze(both.distinct())
    labels = freeze(both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.col("src"), F.min("dst")).alias("label")))
    while True:
        # Send each node's label to its neighbours, keep the least, then jump to the label's label.
        sent = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        best = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
            .alias("label"))
        new = freeze(hop)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def clusters(coords: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every distinct exact pair with the least pair of its cluster and the cluster's size."""
    nodes = dense_number(coords.select("lon", "lat").distinct(), ["lon", "lat"], "node")
    nodes = freeze(nodes)
    pairs = near_pairs(coords, threshold)
    a = nodes.select(F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"), F.col("node").alias("src"))
    b = nodes.select(F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"), F.col("node").alias("dst"))
    edges = pairs.join(a, ["lon_a", "lat_a"]).join(b, ["lon_b", "lat_b"]).select("src", "dst")
    labels = components(edges)
    tagged = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    canon = nodes.select(F.col("node").alias("label"), F.col("lon").alias("canon_lon"), F.col("lat").alias("canon_lat"))
    sizes = tagged.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return tagged.join(canon, "label").join(sizes, "label").select("lon", "lat", "canon_lon", "canon_lat",
                                                                    "cluster_size")
