"""Changed days of archived copies: only differing days are compared.

All facts here are made up for the tests.
"""

from __future__ import annotations

from meshcast.operators import copies


def tables(spark):
    dates = [(0, 1, "20240910"), (0, 2, "20240911"), (0, 3, "20240912"), (1, 7, "20240910"), (1, 8, "20240911"),
             (1, 9, "20240913"), (2, 1, "20240910"), (2, 2, "20240911"), (2, 3, "20240913"), (2, 4, "20240913")]
    facts = [(0, 1, 1, 5, None), (0, 1, 2, 6, 9), (0, 2, 1, 5, 8), (0, 3, 1, 5, 8),
             (1, 7, 2, 6, 9), (1, 7, 1, 5, None), (1, 8, 1, None, 5), (1, 8, 2, 1, 1), (1, 9, 1, 0, 0),
             # The third copy equals the second, but holds one day under two ids.
             (2, 1, 2, 6, 9), (2, 1, 1, 5, None), (2, 2, 1, None, 5), (2, 2, 2, 1, 1), (2, 3, 1, 0, 0), (2, 4, 1, 7, 7)]
    return (spark.createDataFrame(dates, "file_id long, date_id long, valid_date string"),
            spark.createDataFrame(facts, "file_id long, date_id long, point_id long, min_temp int, max_temp int"))


def test_changed_days(spark):
    assert sorted(map(tuple, copies.changed_days(*tables(spark)).collect())) == [
        (0, 1, "20240911", 1, 0, 1), (0, 1, "20240912", 0, 1, 0), (0, 1, "20240913", 1, 0, 0)]


def test_equal_days_are_not_compared(spark):
    dates, temperature = tables(spark)
    days = copies.differing_days(copies.day_digests(dates, temperature), temperature)
    assert sorted(map(tuple, days.collect())) == [
        (0, 1, "20240911"), (0, 1, "20240912"), (0, 1, "20240913"), (1, 2, "20240913")]
