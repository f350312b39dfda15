"""The lake's daily rows laid out by place, for readers of one area over all days.

The main temperature table is partitioned by day, so an area would need every
one of its files.  This copy carries the coordinates and is partitioned by
one-degree tile; within a tile, rows are sorted by small squares, so that
Parquet's statistics also skip most of a tile that the area only touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.sources import lake

TILE = ["tile_lon", "tile_lat"]
SQUARES_PER_DEGREE = 8
SCHEMA = ("at_date date, point_id int, lon double, lat double, min_temp int, max_temp int, "
          "tile_lon long, tile_lat long")


def areas_path(root: str) -> str:
    return os.path.join(root, "temperature_by_area")


def write_areas(spark: SparkSession, root: str) -> None:
    """Lay out the lake's rows by place, replacing an earlier layout; rows without a stored point are left out."""
    rows = lake.read_temperature(spark, root).drop(*lake.PARTITION_COLS).join(lake.read_points(spark, root), "point_id")
    squares = [F.floor(F.col(c) * SQUARES_PER_DEGREE).alias(f"square_{c}") for c in ("lon", "lat")]
    order = [*TILE, "square_lon", "square_lat", "at_date", "point_id"]
    tiled = rows.select("*", F.floor("lon").alias("tile_lon"), F.floor("lat").alias("tile_lat"), *squares)
    # Ranges over the whole order split a tile with very many rows between tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tiled.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("square_lon", "square_lat")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*TILE).parquet(areas_path(root)))


def read_area(spark: SparkSession, root: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """Daily rows of the points in the area, bounds included; only tiles that the area touches are read."""
    rows = spark.read.schema(SCHEMA).parquet(areas_path(root))
    tiles = (F.col("tile_lon").between(F.floor(F.lit(float(west))), F.floor(F.lit(float(east))))
             & F.col("tile_lat").between(F.floor(F.lit(float(south))), F.floor(F.lit(float(north)))))
    inside = F.col("lon").between(float(west), float(east)) & F.col("lat").between(float(south), float(north))
    return rows.filter(tiles & inside).drop(*TILE)
