"""Stops in the middle of a write, ids that only facts use, and logs that outlive their checkpoint.

All landed files and archived rows here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os
import shutil

import pytest
from cases import A, B, feature, landing_df, landing_row
from pyspark.sql import functions as F

from meshcast.operators import landing as lops, reports
from meshcast.plans import archive_reports, exports


def removed_then_stopped(folder, pattern):
    """An overwrite that ends after the old partitions are gone."""
    def overwrite(*_):
        for partition in glob.glob(os.path.join(folder, pattern)):
            shutil.rmtree(partition)
        raise RuntimeError("stopped between removing and replacing")
    return overwrite


def archive_tables(spark):
    dates = spark.createDataFrame([(0, 1, "20240910"), (0, 2, "20240911")], "file_id long, date_id long, valid_date string")
    points = spark.createDataFrame([(0, 1, *A), (0, 2, *B)], "file_id long, point_id long, lon double, lat double")
    # The last two facts are orphans: no date 3 and no point 3 exist.
    facts = [(0, 1, 1, 10, 20), (0, 2, 2, 11, 21), (0, 1, 3, 12, 22), (0, 3, 1, 13, 23)]
    return dates, points, spark.createDataFrame(
        facts, "file_id long, date_id long, point_id long, min_temp int, max_temp int")


def test_nulls_at_any_depth_are_the_same_content(spark):
    name = "20240909080000-20240910000000-max_temp_point.geojson"
    geometry = {"type": "Point", "coordinates": list(A)}
    same = [{"type": "Feature", "geometry": geometry, "properties": {"value": None}},
            {"type": "Feature", "geometry": geometry, "properties": None}, {"geometry": geometry}]
    nowhere = [{"geometry": None, "properties": {"value": "1"}},
               {"geometry": {"type": None, "coordinates": None}, "properties": {"value": "1"}}]
    rows = [landing_row(f"r{i}", name, [f]) for i, f in enumerate([*same, *nowhere])]
    landing = landing_df(spark, rows)
    digests = [r.d for r in landing.select(reports.content_digest().alias("d")).collect()]
    assert digests[0] == digests[1] == digests[2] != digests[3] == digests[4]
    files = landing.select("file_path", lops.file_name_of(F.col("file_path")).alias("file_name"),
                           lops.run_of(F.col("file_path")).alias("run"))
    report = reports.redelivery_report(landing, files).collect()
    assert [(r.deliveries, r.distinct_contents) for r in report] == [(5, 2)]


def test_features_without_content_make_a_new_content(spark):
    name = "20240909080000-20240910000000-max_temp_point.geojson"
    rows = [landing_row("r1", name, [feature(A, "31")]), landing_row("r2", name, [feature(A, "31"), feature(None, None)]),
            landing_row("r3", name, [feature(A, "31")])]
    digests = [r.d for r in landing_df(spark, rows).select(reports.content_digest().alias("d")).collect()]
    assert digests[0] == digests[2] != digests[1]


def test_an_issue_delivered_in_every_run_is_late_after_a_newer_one(spark):
    old, new = (f"2024090{d}080000-20240910000000-max_temp_point.geojson" for d in (8, 9))
    rows = [landing_row(f"r{i}", old, [feature(A, "31")]) for i in range(8)]
    rows.append(landing_row("r3", new, [feature(A, "32")]))
    late = reports.late_issue_files(lops.accepted_files(landing_df(spark, rows))).collect()
    assert {r.file_path.split("/")[1] for r in late} == {f"run=r{i}" for i in range(4, 8)}
    assert {r.newer_basetime for r in late} == {"20240909080000"}


def test_exports_without_an_accepted_run(spark, workdir):
    bad = landing_row("r1", "points-0.geojson", [feature(A, "31")])
    landing_df(spark, [bad]).write.parquet(os.path.join(workdir, "landing_files.parquet"))
    out = exports.export_daily_geojson(spark, workdir)
    assert out.columns == ["valid_date", "point_id", "lon", "lat", "min_temp", "max_temp"] and out.count() == 0


def test_sample_of_duplicate_dates(spark, workdir):
    for name, df in zip(("dates", "points", "temperature"), archive_tables(spark), strict=True):
        df.write.parquet(os.path.join(workdir, f"archive_{name}.parquet"))
    every = archive_reports.find_duplicate_dates(spark, workdir).collect()
    sample = archive_reports.sample_duplicate_dates(spark, workdir).collect()
    assert [r.at_date for r in sample] == [r.at_date for r in every] == ["20240910"]


def land_raw(folder, run, name, features, body=None):
    os.makedirs(os.path.join(folder, f"run={run}"), exist_ok=True)
    with open(os.path.join(folder, f"run={run}", name), "w") as f:
        f.write(json.dumps({"type": "FeatureCollection", "features": features}) if body is None else body)
