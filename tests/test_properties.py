"""Property tests: the value rule and the name pattern against plain statements of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meshcast.functions.dates import strict_date
from meshcast.functions.values import measure_value

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def expected_value(text):
    """The rule as stated: optional '-', digits, optionally '.' and one or more zeros, within 32 bits."""
    if text is None or not re.fullmatch(r"-?[0-9]+(\.0+)?", text):
        return None
    number = int(text.split(".")[0])
    return number if INT_MIN <= number <= INT_MAX else None


texts = st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789-.+ eNa\n", max_size=14),
    st.integers(min_value=-(2 ** 33), max_value=2 ** 33).map(str),
    st.integers(min_value=-(2 ** 33), max_value=2 ** 33).map(lambda n: f"{n}.{'0' * (abs(n) % 3 + 1)}"),
), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(texts)
def test_measure_value_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", measure_value(F.col("v")).alias("x")).collect()}
    assert [got[i] for i in range(len(values))] == [expected_value(v) for v in values]


days = st.lists(st.text(alphabet="0123456789", min_size=7, max_size=9), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(days)
def test_strict_date_matches_calendar(spark, values):
    import datetime as dt

    def expected(text):
        if not re.fullmatch(r"[0-9]{8}", text):
            return None
        try:
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", strict_date(F.col("v")).alias("d")).collect()}
    assert [got[i] for i in range(len(values))] == [expected(v) for v in values]
