"""Stations: nearest points by brute force, hand-worked accuracy, and a correction that helps on later days."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cases import A, B, feature, landing_df, landing_row
from conftest import data_dir
from meshcast.operators.nearest import nearest
from meshcast.plans import stations
from meshcast.sources.tables import read_table

REPORT = "report_id long, observed_on string, reported_at timestamp, lon double, lat double, min_temp double, max_temp double"


def metres(a, b):
    """Great-circle distance from the angle between two positions, another way than the library's."""
    def position(p):
        lon, lat = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    (x, y, z), (u, v, w) = position(a), position(b)
    cross = math.hypot(y * w - z * v, z * u - x * w, x * v - y * u)
    return 6_371_000 * math.atan2(cross, x * u + y * v + z * w)


def test_nearest_equals_brute_force(spark):
    rng = random.Random(5)
    near = lambda p, d: (p[0] + rng.uniform(-d, d), p[1] + rng.uniform(-d, d))
    mesh = [(130 + i / 16, 30 + j / 16) for i in range(20) for j in range(20)]
    points = mesh + [(179.99, 10.0), (-179.5, 10.0), (0.0, 89.9), (90.0, -89.0), (-60.0, 5.0)]
    stored = list(enumerate(points)) + [(-1, (200.0, 1.0)), (-2, (1.0, math.nan))]
    places = [near(rng.choice(mesh), d) for d in (1e-7, 0.01, 1, 20) for _ in range(15)]
    places += [(-180.0, 10.0), (180.0, 10.0), (-179.76, 10.0), (180.0, 90.0), (10.0, -90.0), (120.0, -5.0), (0.0, 0.0),
               (130 + 1 / 32, 30.0), (130.0, 30.0)]
    off = [(181.0, 0.0), (0.0, 91.0), (math.nan, 3.0)]
    points_df = spark.createDataFrame([(i, *p) for i, p in stored], "point_id long, lon double, lat double")
    places_df = spark.createDataFrame(places + places[:3] + off, "lon double, lat double")
    got = nearest(places_df, points_df).collect()
    assert len(got) == len(set(places)) + len(off)
    for r in got:
        if not (abs(r.lon) <= 180 and abs(r.lat) <= 90):
            assert r[2:] == (None,) * 4
            continue
        every = [(metres((r.lon, r.lat), p), i) for i, p in enumerate(points)]
        least = min(every)[0]
        assert r.distance_m == pytest.approx(least, abs=1e-6)
        assert r.point_id == min(i for d, i in every if d - least < 0.001)
        assert (r.near_lon, r.near_lat) == points[r.point_id]
    assert [r[2:] for r in nearest(places_df.limit(1), points_df.limit(0)).collect()] == [(None,) * 4]


def folder_with(spark, workdir, landing, reports):
    landing.write.parquet(os.path.join(workdir, "landing_files.parquet"))
    reports.write.parquet(os.path.join(workdir, "observations.parquet"))
    return workdir


def test_accuracy_by_hand(spark, workdir):
    name = "20240909{:02}0000-20240910000000-{}_temp_point.geojson".format
    edge = (A[0] + 0.25, A[1])  # made-up station exactly at the radius of 0.25 degrees
    landing = landing_df(spark, [
        landing_row("r1", name(8, "max"), [feature(A, "31"), feature(B, "5")]),
        landing_row("r2", name(20, "max"), [feature(A, "27")]), landing_row("r2", name(20, "min"), [feature(A, None)])])
    at = lambda hour: dt.datetime(2024, 9, 11, hour)
    reports = spark.createDataFrame([
        (1, "20240910", at(1), *edge, 9.0, 99.0), (3, "20240910", at(2), *edge, 20.0, 28.0),
        (2, "20240910", at(2), *edge, 20.0, 1.0), (4, "20240911", at(3), *edge, 20.0, 1.0),
        (5, "20240910", at(1), *B, None, 4.0), (6, "20240910", at(2), *B, None, None)], REPORT)
    out = stations.verify_forecasts(spark, folder_with(spark, workdir, landing, reports), radius=0.25).collect()
    assert [tuple(r) for r in out] == [(*edge, "max_temp", 1, 2, 1, 1, 2.0, pytest.approx(math.sqrt(5)))]


def test_correction_helps_on_days_it_has_not_seen(spark, workdir):
    folder = data_dir("sf0.01")
    observations = read_table(spark, folder, "observations")
    day = stations.middle_day(observations)
    rows = stations.calibrate_forecasts(spark, folder, model_dir=workdir)
    assert rows.filter("corrected is null or value is null").isEmpty()
    assert rows.agg(F.min("valid_date")).first()[0] >= day
    last = observations.groupBy("lon", "lat", F.col("observed_on").alias("valid_date")).agg(
        F.max_by(F.struct("min_temp", "max_temp"), F.struct("reported_at", "report_id")).alias("r"))
    seen = F.when(F.col("measure") == "min_temp", F.col("r.min_temp")).otherwise(F.col("r.max_temp"))
    pairs = rows.join(last, ["lon", "lat", "valid_date"]).withColumn("seen", seen).filter("not isnan(seen)")
    before, after = pairs.agg(F.avg(F.abs(F.col("value") - F.col("seen"))),
                              F.avg(F.abs(F.col("corrected") - F.col("seen")))).first()
    assert after < 0.9 * before


def test_later_reports_change_no_correction(spark, workdir):
    stored = data_dir("sf0.001")
    observations = read_table(spark, stored, "observations")
    day = stations.middle_day(observations)
    folder = folder_with(spark, workdir, read_table(spark, stored, "landing_files"),
                         observations.filter(F.col("observed_on") < day))
    rounded = lambda df: sorted(tuple(r) for r in df.withColumn("corrected", F.round("corrected", 9)).collect())
    assert rounded(stations.calibrate_forecasts(spark, folder, day)) == rounded(
        stations.calibrate_forecasts(spark, stored, day))
