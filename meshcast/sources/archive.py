"""Archived copies of the star schema stored as folders of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshots(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """One table of several copies, each row tagged with its copy's number (position in ``folders``).

    List copies highest priority first: consolidation keeps the lowest number.
    """
    parts = [spark.read.parquet(os.path.join(folder, table)).withColumn("file_id", F.lit(i).cast("long"))
             for i, folder in enumerate(folders)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("file_id", *[c for c in out.columns if c != "file_id"])


def write_snapshot(dates: DataFrame, points: DataFrame, temperature: DataFrame, folder: str) -> None:
    """Write one copy's three tables under ``folder`` (dates, points, temperature)."""
    for name, df in (("dates", dates), ("points", points), ("temperature", temperature)):
        df.drop("file_id").write.mode("errorifexists").option("compression", "zstd").parquet(
            os.path.join(folder, name))
