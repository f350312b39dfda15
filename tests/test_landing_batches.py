"""Landed files hold many features each, so the jobs must decode them one at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from cases import A, hand_rows, landing_df
from meshcast import schemas
from meshcast.sources import tables
from meshcast.streaming import stream_landing

BATCH = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture
def landed(spark, tmp_path):
    """The landed files of the hand-worked case, and one small archived copy, manifest entry and station report."""
    at = dt.datetime(2024, 9, 9, 13)
    others = {
        "archive_dates": ([(1, "20240910", 0)], "date_id long, valid_date string, file_id long"),
        "archive_points": ([(1, *A, 0)], "point_id long, lon double, lat double, file_id long"),
        "archive_temperature": ([(1, 1, 20, 30, 0)],
                                "date_id long, point_id long, min_temp int, max_temp int, file_id long"),
        "target_times": ([(at, "20240909080000", "20240910000000", ["max_temp_point"])], schemas.TARGET_TIMES),
        "observations": ([(1, at.date(), at, *A, 23.0, 32.0)], "report_id long, observed_on date, "
                         "reported_at timestamp, lon double, lat double, min_temp double, max_temp double"),
    }
    landing_df(spark, hand_rows()).write.parquet(str(tmp_path / "landing_files.parquet"))
    for name, (rows, schema) in others.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_rows_belong_to_the_callers_session(spark, landed):
    rows = tables.landing_files(spark, landed)
    assert rows.sparkSession is spark
    assert sorted(r.file_path for r in rows.collect()) == sorted(r["file_path"] for r in hand_rows())
    assert stream_landing(spark, f"{landed}/landing_files.parquet").isStreaming
    assert not [t for t in spark.catalog.listTables("global_temp") if t.name.startswith("long_rows")]
