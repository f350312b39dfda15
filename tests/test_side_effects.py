"""What the jobs must do besides their result: partitions left alone, replaced lakes, quarantine."""

from __future__ import annotations

import glob
import os

from cases import A, feature, hand_rows, landing_df, landing_row
from meshcast.plans.landing_reports import validate_landing
from test_consolidate_cases import tables


def files_of(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(folder, "*", "*.parquet"))}


def test_validation_writes_quarantine(spark, workdir):
    data = os.path.join(workdir, "data")
    rows = hand_rows()[:1] + [landing_row("r2", "20240909080000-20240910000000-min_temp_point.geojson",
                                          [feature(A, "12.5")])]
    landing_df(spark, rows).write.parquet(os.path.join(data, "landing_files.parquet"))
    q = os.path.join(workdir, "quarantine")
    found = validate_landing(spark, data, q)
    assert {(r.run, r.rule, r.bad_features) for r in found.collect()} == {("landing/run=r2", "bad_value", 1)}
    assert [r.run for r in spark.read.parquet(os.path.join(q, "rejected_runs")).collect()] == ["landing/run=r2"]
