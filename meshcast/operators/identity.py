"""Which stored points are the same place: across copies that number them differently, and across rounded coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshcast.functions.dates import date_parts, strict_date
from meshcast.operators import archive as aops, proximity
from meshcast.operators.numbering import dense_number
from meshcast.session import stored

FACT = ["file_id", "date_id", "point_id"]


def number_pairs(points: DataFrame) -> DataFrame:
    """One id per exact (lon, lat) over all copies: lon, lat, new_id.

    The copy with the lowest file_id keeps its ids (the lowest, if it stores a
    pair twice).  Pairs that it lacks follow after its greatest id, in the
    order of the copies and of the ids that they have there.
    """
    firsts = stored(points.groupBy("lon", "lat").agg(F.min(F.struct("file_id", "point_id")).alias("first")).select(
        "lon", "lat", "first.*"), "pairs")
    lowest = points.agg(F.min("file_id")).first()[0]
    kept = firsts.filter(F.col("file_id") == lowest).select("lon", "lat", F.col("point_id").alias("new_id"))
    greatest = kept.agg(F.max("new_id")).first()[0] or 0
    added = dense_number(firsts.filter(F.col("file_id") != lowest), ["file_id", "point_id", "lon", "lat"], "new_id",
                         start=int(greatest) + 1)
    return kept.unionByName(added.select("lon", "lat", "new_id"))


def renumbered(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each copy's old point ids with their new ones: file_id, point_id, lon, lat, new_id."""
    return points.select("file_id", "point_id", "lon", "lat").join(pairs, ["lon", "lat"])


def merged_facts(dates: DataFrame, temperature: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, left_out): one whole record per day and new id, and the records without a real day or a point.

    The record of the lowest file_id wins, then that of the lowest stored
    point_id, then date_id.  left_out names its reason: no_date, bad_date or
    no_point.
    """
    days = dates.select("file_id", "date_id", "valid_date", F.lit(True).alias("dated"))
    points = ids.select("file_id", "point_id", "new_id")
    facts = temperature.join(days, ["file_id", "date_id"], "left").join(points, ["file_id", "point_id"], "left")
    facts = facts.withColumn("at_date", strict_date(F.col("valid_date"))).withColumn(
        "reason", F.when(F.col("dated").isNull(), "no_date").when(F.col("at_date").isNull(), "bad_date").when(
            F.col("new_id").isNull(), "no_point"))
    first = F.min(F.struct("file_id", "point_id", "date_id", "min_temp", "max_temp")).alias("first")
    kept = facts.filter("reason is null").groupBy("at_date", F.col("new_id").alias("point_id")).agg(first)
    return (kept.select("at_date", F.col("point_id").cast("int").alias("point_id"), "first.min_temp", "first.max_temp",
                        *date_parts(F.col("at_date"))),
            facts.filter("reason is not null").select(*FACT, "min_temp", "max_temp", "reason"))


def survivors(points: DataFrame, threshold: float = proximity.THRESHOLD) -> DataFrame:
    """For each point of a cluster of near-equal coordinates, the one that stays: point_id, new_id, lon, lat.

    The lowest id of a cluster stays, with its own coordinates.  Points alone
    in their cluster stay themselves.
    """
    clusters = proximity.clusters(points, threshold).select("lon", "lat", "canon_lon", "canon_lat")
    placed = stored(points.select("point_id", "lon", "lat").join(clusters, ["lon", "lat"]), "clusters")
    kept = placed.groupBy("canon_lon", "canon_lat").agg(F.min(F.struct("point_id", "lon", "lat")).alias("kept"))
    return placed.select("point_id", "canon_lon", "canon_lat").join(kept, ["canon_lon", "canon_lat"]).select(
        "point_id", F.col("kept.point_id").alias("new_id"), "kept.lon", "kept.lat")


def one_series(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Lake rows moved to the surviving points, one per day and point, with ``n_merged``, the rows that met there.

    The whole row of the lowest original id is kept.  Rows whose id is no
    known point stay as they are.
    """
    moved = rows.join(kept.select("point_id", "new_id"), "point_id", "left").withColumn(
        "new_id", F.coalesce("new_id", "point_id"))
    return moved.groupBy("at_date", F.col("new_id").alias("point_id")).agg(
        F.min_by("min_temp", moved["point_id"]).alias("min_temp"), F.min_by("max_temp", moved["point_id"]).alias("max_temp"),
        F.count(F.lit(1)).alias("n_merged")).select("*", *date_parts(F.col("at_date")))
