"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from meshcast.operators import landing as lops, reports
from meshcast.plans import archive_reports, landing_reports
from meshcast.operators import archive as aops
from meshcast.sources.tables import archive, landing_files

SF = "sf0.01"


def test_distinct_points_per_run(spark):
    d = data_dir(SF)
    got = {r.run: r.approx_points for r in landing_reports.approx_distinct_points_per_run(spark, d).collect()}
    landing = landing_files(spark, d)
    cells = lops.cells(landing, lops.accepted_files(landing))
    exact = {r.run: r.n for r in cells.groupBy("run").agg(F.count_distinct("lon", "lat").alias("n")).collect()}
    assert set(got) == set(exact)
    for run, n in exact.items():
        if n < 100:
            assert got[run] == n
        else:
            assert abs(got[run] - n) <= 0.05 * n


def within_rank(values, value, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_latency_quantiles(spark):
    d = data_dir(SF)
    got = landing_reports.approx_latency_quantiles(spark, d).collect()
    lat = reports.delivery_latency(lops.scan(landing_files(spark, d))).filter(F.col("element").isNotNull())
    by = {}
    for r in lat.collect():
        by.setdefault(r.element, []).append(r.latency_seconds)
    for r in got:
        vals = by[r.element]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(vals, v, q)


def test_key_profile(spark):
    d = data_dir(SF)
    row = archive_reports.approx_key_profile(spark, d).first()
    records = aops.dated(archive_reports.denormalize_records(spark, d))
    exact = records.select("at_date", "point_id").distinct().count()
    assert row.n_rows == records.count()
    assert math.isclose(row.approx_keys, exact, rel_tol=0.02)


def test_copy_overlap(spark):
    dates, _, temperature = archive(spark, data_dir(SF))
    keys, days = {}, {}
    for r in temperature.join(dates, ["file_id", "date_id"]).select("file_id", "valid_date", "point_id").collect():
        keys.setdefault(r.file_id, set()).add((r.valid_date, r.point_id))
        days.setdefault(r.file_id, set()).add(r.valid_date)
    got = {(r.file_a, r.file_b): r for r in archive_reports.copy_overlap(spark, data_dir(SF)).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a < b and days[a] & days[b]} and got
    for (a, b), r in got.items():
        allowed = 0.03 * len(keys[a] | keys[b])
        for found, exact in ((r.only_a, keys[a] - keys[b]), (r.only_b, keys[b] - keys[a]), (r.shared, keys[a] & keys[b])):
            assert abs(found - len(exact)) <= allowed
