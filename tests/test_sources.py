"""Round trips of the readers and writers, with small files written by the tests (all content made up)."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshcast import schemas
from meshcast.operators import manifest as mops
from meshcast.sources.archive import read_snapshots, write_snapshot
from meshcast.sources.manifest import read_manifest
from meshcast.sources.records import read_records, write_records


def test_manifest_array(spark, workdir):
    path = os.path.join(workdir, "manifest.json")
    with open(path, "w") as fh:
        json.dump([{"basetime": "20240909080000", "validtime": "20240910000000",
                    "elements": ["other_point", "min_temp_point", "max_temp_point", "min_temp_point"]},
                   {"basetime": "20240909080000", "validtime": "20240911000000", "elements": []},
                   {"basetime": "20240909080000", "validtime": "20240912000000"}], fh)
    rows = read_manifest(spark, path)
    assert rows.count() == 3
    issues = {(r.validtime, r.element) for r in mops.select_element_issues(rows).collect()}
    assert issues == {("20240910000000", "min_temp_point"), ("20240910000000", "max_temp_point")}


def test_records_round_trip_keeps_nulls(spark, workdir):
    rows = [(0, "20240910", 1, None, 33), (1, None, 2, 5, None)]
    df = spark.createDataFrame(rows, schemas.RECORDS)
    out = os.path.join(workdir, "records")
    write_records(df, out)
    text = "".join(open(p).read() for p in glob.glob(os.path.join(out, "*.json")))
    assert '"min_temp":null' in text and '"at_date":null' in text
    assert sorted(read_records(spark, out, schemas.RECORDS).collect()) == sorted(df.collect())
    arr = os.path.join(workdir, "array.json")
    with open(arr, "w") as fh:
        json.dump([{"file_id": 0, "at_date": "20240910", "point_id": 1, "min_temp": None, "max_temp": 33}], fh)
    assert read_records(spark, arr, schemas.RECORDS, array_form=True).count() == 1


def test_snapshot_folders(spark, workdir):
    d = spark.createDataFrame([(1, "20240910")], "date_id long, valid_date string")
    p = spark.createDataFrame([(1, 139.75, 35.5)], "point_id long, lon double, lat double")
    t = spark.createDataFrame([(1, 1, 24, 33)], "date_id long, point_id long, min_temp int, max_temp int")
    for name in ("newest", "older"):
        write_snapshot(d, p, t, os.path.join(workdir, name))
    both = read_snapshots(spark, [os.path.join(workdir, "newest"), os.path.join(workdir, "older")], "temperature")
    assert sorted(r.file_id for r in both.collect()) == [0, 1]
    assert both.columns[0] == "file_id"
    assert both.filter(F.col("file_id") == 1).count() == 1
