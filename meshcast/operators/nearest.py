"""Nearest stored point on the sphere, found by descending through ever smaller cubes.

Points become positions on the unit sphere, so neither the date line nor the
poles need care.  Each level knows the box around the points of every cube.
A place starts with all largest cubes and keeps those whose box may hold its
nearest point: no farther than the farthest corner of its best box.  Only the
cubes kept are opened at the next level, so a place meets a few boxes per
level and the points of a few smallest cubes, wherever it lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshcast.session import stored

EARTH_RADIUS = 6_371_000.0
TIE_METRES = 0.001
LEVELS = (2, 5, 8, 11)  # cubes 2 ** -level wide; the smallest are 3 km
AXES = ("x", "y", "z")
SLACK = 1e-9  # several times TIE_METRES on the unit sphere, and far above rounding errors


def on_globe() -> Column:
    """Whether lon and lat name a place on the globe; NaN does not."""
    return F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)


def _with_position(rows: DataFrame) -> DataFrame:
    lon, lat = F.radians("lon"), F.radians("lat")
    return rows.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                       F.sin(lat).alias("z"))


def _cube(level: int) -> Column:
    """Number of the cube that holds a position."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        number = number * 2 ** (level + 2) + F.floor(F.col(axis) * 2 ** level) + 2 ** level
    return number


def _boxes(points: DataFrame, level: int, parent: Column) -> DataFrame:
    sides = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
    return points.groupBy(parent.alias("cube"), _cube(level).alias("inner")).agg(*sides)


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _metres() -> Column:
    """Great-circle distance between (lon, lat) and (near_lon, near_lat), exact from rounding to the far side."""
    half = lambda a, b: F.sin(F.radians(F.col(a) - F.col(b)) / 2)
    near = F.sqrt(half("lat", "near_lat") ** 2
                  + F.cos(F.radians("lat")) * F.cos(F.radians("near_lat")) * half("lon", "near_lon") ** 2)
    far = _length([F.col(a) + F.col(f"near_{a}") for a in AXES]) / 2
    return 2 * EARTH_RADIUS * F.atan2(near, far)


def nearest(places: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest of ``points`` (point_id, lon, lat) for every distinct (lon, lat) of ``places``.

    Columns: lon, lat, point_id, near_lon, near_lat, distance_m.  Points less
    than a millimetre farther away tie; the least id wins.  Places off the
    globe have nulls, as all have when no point lies on it.
    """
    places = stored(places.select("lon", "lat").distinct(), "places")
    points = stored(_with_position(points.select("point_id", "lon", "lat").filter(on_globe())), "points")
    each_place = Window.partitionBy("lon", "lat")
    open_cubes = _with_position(places.filter(on_globe())).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(42).cast("long"))).alias("cube"),  # all of level 0
        F.lit(math.inf).alias("reach"))
    parent = _cube(0)
    for level in LEVELS:
        outside = [F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]
        across = [F.greatest(F.col(f"high_{a}") - F.col(a), F.col(a) - F.col(f"low_{a}")) for a in AXES]
        found = (open_cubes.join(_boxes(points, level, parent), "cube")
                 .select("lon", "lat", *AXES, F.col("inner").alias("cube"), "reach", _length(outside).alias("least"),
                         _length(across).alias("most"))
                 .filter(F.col("least") <= F.col("reach") + SLACK))
        closer = found.withColumn("reach", F.least("reach", F.min("most").over(each_place)))
        open_cubes = stored(closer.filter(F.col("least") <= F.col("reach") + SLACK).drop("least", "most"), "cubes")
        parent = _cube(level)
    inside = points.select(parent.alias("cube"), "point_id", *[F.col(c).alias(f"near_{c}") for c in ("lon", "lat", *AXES)])
    measured = open_cubes.join(inside, "cube").select(
        "lon", "lat", "point_id", "near_lon", "near_lat", _metres().alias("distance_m"))
    tied = measured.withColumn("shortest", F.min("distance_m").over(each_place)).filter(
        F.col("distance_m") - F.col("shortest") < TIE_METRES)
    best = tied.groupBy("lon", "lat").agg(
        F.min(F.struct("point_id", "near_lon", "near_lat")).alias("p"), F.min("distance_m").alias("distance_m"))
    return places.join(best, ["lon", "lat"], "left").select("lon", "lat", "p.*", "distance_m")
