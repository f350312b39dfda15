"""The hand-worked consolidation case: dedup per key and per date, duplicate checks, point ids, WKT."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meshcast.functions.geometry import point_wkt
from meshcast.operators import archive as aops

# Copy 0 is the hand-worked ingest result; copy 1 an older copy with other days.  Values are made up.
POINTS = [(1, 139.75, 35.5), (2, 135.5, 34.75), (3, 141.25, 43.0), (4, 142.5, 44.25)]
DATES = [(0, 1, "20240910"), (0, 2, "20240911"), (1, 1, "20240910"), (1, 3, "20240909")]
FACTS = [(0, 1, 1, 24, 33), (0, 1, 2, None, None), (0, 1, 3, 18, None), (0, 2, 3, 16, None), (0, 2, 4, -2, None),
         (1, 3, 1, 23, 30), (1, 1, 1, 22, 31), (1, 1, 2, 20, 29), (1, 1, 4, 5, 12)]


def tables(spark, points=POINTS):
    d = spark.createDataFrame(DATES, "file_id long, date_id long, valid_date string")
    p = spark.createDataFrame([(f, *pt) for f in (0, 1) for pt in points] if points is POINTS
                              else [(0, *pt) for pt in POINTS] + [(1, *pt) for pt in points],
                              "file_id long, point_id long, lon double, lat double")
    t = spark.createDataFrame(FACTS, "file_id long, date_id long, point_id long, min_temp int, max_temp int")
    return d, p, t


def test_union_has_nine_records(spark):
    d, _, t = tables(spark)
    assert aops.denormalize(d, t).count() == 9


def test_pick_first_per_key(spark):
    d, _, t = tables(spark)
    rows = {(r.at_date, r.point_id): (r.file_id, r.min_temp, r.max_temp)
            for r in aops.pick_first_per_key(aops.denormalize(d, t)).collect()}
    assert len(rows) == 7
    assert rows[("20240909", 1)] == (1, 23, 30)
    assert rows[("20240910", 4)] == (1, 5, 12)
    assert rows[("20240910", 2)] == (0, None, None)


def test_pick_first_per_date_literal(spark):
    d, _, t = tables(spark)
    rows = {(r.at_date, r.point_id, r.min_temp, r.max_temp)
            for r in aops.pick_first_per_date(aops.denormalize(d, t)).collect()}
    assert rows == {("20240909", 1, 23, 30), ("20240910", 1, 24, 33), ("20240911", 3, 16, None)}


def test_duplicate_checks(spark):
    d, _, t = tables(spark)
    records = aops.denormalize(d, t)
    assert {(r.at_date, r.point_id) for r in aops.find_duplicates(records).collect()} == {("20240910", 1),
                                                                                          ("20240910", 2)}
    assert {r.at_date for r in aops.find_duplicates(records, ["at_date"]).collect()} == {"20240910", "20240911"}
    before = aops.key_counts(records, "before").first()
    after = aops.key_counts(aops.pick_first_per_key(records), "after").first()
    assert (before.n_rows, before.n_keys, after.n_rows, after.n_keys) == (9, 7, 7, 7)


def test_point_ids_and_wkt(spark):
    _, p, _ = tables(spark)
    merged = aops.union_points(p)
    assert tuple(aops.profile_ids(merged).first()) == (4, 4, 4)
    wkt = merged.filter("point_id = 3").select(point_wkt(F.col("lon"), F.col("lat"))).first()[0]
    assert wkt == "POINT (141.25 43)"
