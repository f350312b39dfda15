"""Archived copies and lakes whose points don't match one to one: merged by coordinates, or repaired.

``consolidate`` refuses copies that number their points differently;
``merge_by_coordinates`` merges them.  ``repair`` gives each place one daily
series again where rounded coordinates had split it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.operators import identity, proximity
from meshcast.plans.consolidate import consolidate
from meshcast.session import scratch_dir, stored
from meshcast.sources import lake
from meshcast.sources.tables import archive


def merge_by_coordinates(spark: SparkSession, dates: DataFrame, points: DataFrame, temperature: DataFrame,
                         lake_root: str) -> None:
    """Builds the lake from all copies with one id per exact coordinate pair.

    Beside the lake's tables lie ``point_ids``, each copy's old ids with the
    new ones, and ``left_out``, the records without a real day or a point.
    """
    pairs = stored(identity.number_pairs(points), "pair-ids")
    ids_path = os.path.join(lake_root, "point_ids")
    identity.renumbered(points, pairs).write.mode("overwrite").parquet(ids_path)
    kept, left_out = identity.merged_facts(dates, temperature, spark.read.parquet(ids_path))
    left_out.write.mode("overwrite").parquet(os.path.join(lake_root, "left_out"))
    lake.replace_points(pairs.select(F.col("new_id").cast("int").alias("point_id"), "lon", "lat"), lake_root)
    lake.replace_temperature(kept, lake_root)


def repair(spark: SparkSession, lake_root: str, repaired_root: str, threshold: float = proximity.THRESHOLD) -> DataFrame:
    """Writes a lake with one point per cluster of near-equal coordinates; returns its rows with ``n_merged``.

    The lake under ``lake_root`` is only read.
    """
    kept = stored(identity.survivors(lake.read_points(spark, lake_root), threshold), "survivors")
    rows = stored(identity.one_series(lake.read_temperature(spark, lake_root), kept), "series")
    points = kept.filter("point_id = new_id").select("point_id", "lon", "lat").distinct()
    lake.replace_points(points, repaired_root)
    lake.replace_temperature(rows, repaired_root)
    return rows


# Reports taking (spark, data_dir).

def merge_archives_by_coordinates(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Merge all archived copies by coordinates and return the written rows with their coordinates."""
    lake_root = lake_root or scratch_dir(spark, "merged-lake")
    merge_by_coordinates(spark, *archive(spark, data_dir), lake_root)
    rows = lake.read_temperature(spark, lake_root).join(lake.read_points(spark, lake_root), "point_id")
    return rows.select("at_date", F.col("point_id").cast("long").alias("point_id"), "lon", "lat", "min_temp", "max_temp")


def repair_split_points(spark: SparkSession, data_dir: str, repaired_root: str | None = None) -> DataFrame:
    """Consolidate the archives, then repair the lake; returns the repaired rows and how many rows met in each."""
    lake_root, repaired_root = scratch_dir(spark, "lake"), repaired_root or scratch_dir(spark, "repaired-lake")
    consolidate(spark, *archive(spark, data_dir), lake_root)
    rows = repair(spark, lake_root, repaired_root)
    return rows.join(lake.read_points(spark, repaired_root), "point_id", "left").select(
        "at_date", "point_id", "lon", "lat", "min_temp", "max_temp", "n_merged")
