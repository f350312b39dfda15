"""Manifest files: a top-level JSON array of entries (basetime, validtime, elements)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast import schemas


def read_manifest(spark: SparkSession, path: str, fetched_at_from_file: bool = True) -> DataFrame:
    """One row per manifest entry, with a declared schema (no inference scan).

    ``fetched_at`` is the file's modification time, so a folder of saved
    manifests reads as the ``target_times`` table.
    """
    df = spark.read.schema(schemas.MANIFEST).option("multiLine", True).json(path)
    if fetched_at_from_file:
        df = df.select(F.col("_metadata.file_modification_time").alias("fetched_at"), "basetime", "validtime",
                       "elements")
    return df
