"""Periodic runs against a search over all periods, and edge cases."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from meshcast.llm import repeats


def all_runs(words: list, fewest: int, times: int) -> list:
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            shorter = any(run[q:] == run[:-q] for q in range(1, period))
            if end > start and len(run) >= max(fewest, times * period) and not shorter:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words, size = [], rng.randint(0, 60)
        while len(words) < size:
            unit = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 9))]
            words += (unit * 6)[:rng.randint(1, 6 * len(unit))]
        for fewest, times in ((repeats.FEWEST, repeats.TIMES), (1, 3), (20, 5)):
            assert repeats.runs(np.array(words, np.int64), fewest, times) == all_runs(words, fewest, times)


def test_runs_are_cut_down_to_their_first_period():
    assert repeats.analysed("x a b\na b a\tb a  b y") == (10, [(1, 8, 2)], "x a b y")
    assert repeats.analysed("a a a a a") == (5, [], "a a a a a")
    assert repeats.analysed("é " * 6) == (6, [(0, 6, 1)], "é")


def test_odd_and_very_long_texts(spark):
    long = "one two three " * 100_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (None, "a")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("runs", F.lit("clash"))
    got = [(r.id, r.f.n_words, [tuple(x) for x in r.f.runs], r.f.collapsed)
           for r in df.select("id", repeats.find("text").alias("f")).collect()]
    run = (4, 300_000, [(0, 300_000, 3)], "one two three")
    assert got == [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), run, run, (None, 1, [], "a")]
    assert df.limit(0).select(repeats.find("text")).count() == 0
