"""Exports for exchange with other tools: GeoJSON points, JSON records, compacted copies, daily maps.

Each report writes to a fresh folder under the checkpoint folder and
returns what it reads back, so the round trip itself is what is checked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshcast import schemas
from meshcast.operators import archive as aops, forecast, landing as lops
from meshcast.session import scratch_dir
from meshcast.sources.geojson import read_feature_collections, write_feature_collections
from meshcast.sources.records import read_records, write_records
from meshcast.sources.tables import landing_files, read_table

ARCHIVE_TABLES = ("archive_dates", "archive_points", "archive_temperature")


def export_points_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each copy's points as FeatureCollections, one folder per file_id; returns the features read back."""
    out_dir = out_dir or scratch_dir(spark, "points-geojson")
    points = read_table(spark, data_dir, "archive_points")
    write_feature_collections(points, out_dir, "file_id", ["point_id"])
    props = T.StructType([T.StructField("point_id", T.LongType())])
    back = read_feature_collections(spark, out_dir, props, T.StructField("file_id", T.LongType()))
    return back.select(F.col("file_id").cast("long"), "point_id", "lon", "lat")


def export_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The denormalized records as JSON Lines; returns the files read back with a declared schema."""
    out_dir = out_dir or scratch_dir(spark, "records")
    records = aops.denormalize(read_table(spark, data_dir, "archive_dates"),
                               read_table(spark, data_dir, "archive_temperature"))
    write_records(records, out_dir)
    return read_records(spark, out_dir, schemas.RECORDS)


def compact_copies(spark: SparkSession, data_dir: str, dest: str) -> DataFrame:
    """Rewrite each archive table compressed, one subfolder per copy, rows unchanged; returns the counts.

    Rows are range-partitioned on (file_id, key) so that each copy lands in
    a few large sorted files, which compress well, whatever its size.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for table in ARCHIVE_TABLES:
        df = read_table(spark, data_dir, table)
        keys = [c for c in ("date_id", "point_id") if c in df.columns]
        target = os.path.join(dest, table)
        (df.repartitionByRange(n, "file_id", *keys).sortWithinPartitions("file_id", *keys)
         .write.mode("errorifexists").option("compression", "zstd").partitionBy("file_id").parquet(target))
        before = df.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_before"))
        after = (spark.read.schema(df.schema).parquet(target).groupBy("file_id")
                 .agg(F.count(F.lit(1)).alias("rows_after")))
        counts.append(before.join(after, "file_id", "full")
                      .select(F.lit(table).alias("table_name"), "file_id",
                              F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                              F.coalesce("rows_after", F.lit(0)).alias("rows_after")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def compact_archive(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Compacted, compressed copies of every archive table in a new folder; per table and copy, rows before and after."""
    return compact_copies(spark, data_dir, dest or scratch_dir(spark, "compact"))


def export_daily_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest state as one FeatureCollection per day (one folder per valid_date); returns it read back."""
    out_dir = out_dir or scratch_dir(spark, "daily-geojson")
    landing = landing_files(spark, data_dir)
    state = forecast.latest_state(lops.cells(landing, lops.accepted_files(landing)))
    write_feature_collections(state, out_dir, "valid_date", ["point_id", "min_temp", "max_temp"])
    props = T.StructType([T.StructField("point_id", T.IntegerType()), T.StructField("min_temp", T.IntegerType()),
                          T.StructField("max_temp", T.IntegerType())])
    back = read_feature_collections(spark, out_dir, props, T.StructField("valid_date", T.StringType()))
    return back.select(F.col("valid_date").cast("string"), "point_id", "lon", "lat", "min_temp", "max_temp")
