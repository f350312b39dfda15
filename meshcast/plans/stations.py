"""Jobs that bring in the weather stations: forecast accuracy, corrected forecasts and the points nearest to them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.operators import landing as lops
from meshcast.operators import verification
from meshcast.operators.nearest import nearest
from meshcast.session import scratch_dir, stored
from meshcast.sources.tables import landing_files, read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = landing_files(spark, data_dir)
    return lops.cells(landing, lops.accepted_files(landing))


def verify_forecasts(spark: SparkSession, data_dir: str, radius: float = verification.RADIUS) -> DataFrame:
    """How far forecasts were off, per station, measure and lead time in days."""
    observations = read_table(spark, data_dir, "observations")
    issues = verification.issues_near_stations(_cells(spark, data_dir), observations, radius)
    return verification.accuracy(verification.pairs(issues, verification.counted_reports(observations)))


def middle_day(observations: DataFrame) -> str | None:
    """The middle one of the days with reports, the later of two."""
    days = observations.select("observed_on").distinct()
    middle = days.orderBy("observed_on").offset(days.count() // 2).first()
    return middle and middle[0]


def calibrate_forecasts(spark: SparkSession, data_dir: str, day: str | None = None,
                        radius: float = verification.RADIUS, model_dir: str | None = None) -> DataFrame:
    """Forecasts for ``day`` (yyyyMMdd, default: the middle day with reports) and later, as issued and corrected.

    The correction is learned from earlier days alone and written to
    ``model_dir`` as the tables ``shares`` and ``offsets``, which
    ``verification.correct`` takes for later forecasts.
    """
    observations = read_table(spark, data_dir, "observations")
    day = day or middle_day(observations)
    known = observations.filter(F.col("observed_on") < F.lit(day))
    issues = stored(verification.issues_near_stations(_cells(spark, data_dir), known, radius), "issues")
    compared = verification.pairs(issues, verification.counted_reports(known))
    model_dir = model_dir or scratch_dir(spark, "calibration")
    tables = []
    for name, table in zip(("shares", "offsets"), verification.learn(stored(compared, "pairs")), strict=True):
        path = os.path.join(model_dir, name)
        table.write.mode("overwrite").parquet(path)
        tables.append(spark.read.schema(table.schema).parquet(path))
    rows = verification.correct(issues.filter(F.col("valid_date") >= F.lit(day)), *tables)
    return rows.select(F.col("station_lon").alias("lon"), F.col("station_lat").alias("lat"),
                       F.col("lon").alias("point_lon"), F.col("lat").alias("point_lat"), "valid_date", "measure",
                       "basetime", "value", "corrected")


def nearest_stored_point(spark: SparkSession, data_dir: str, copy_id: int | None = None) -> DataFrame:
    """The nearest point of an archived copy (default: the newest) for stations and delivered coordinates it lacks.

    A distance of centimetres tells rounded coordinates from new places.
    """
    points = read_table(spark, data_dir, "archive_points")
    if copy_id is None:
        copy_id = points.agg(F.max("file_id")).first()[0]
    points = points.filter(F.col("file_id") == F.lit(copy_id))
    places = _cells(spark, data_dir).select("lon", "lat").unionByName(
        read_table(spark, data_dir, "observations").select("lon", "lat"))
    return nearest(places.distinct().join(points.select("lon", "lat"), ["lon", "lat"], "left_anti"), points)
