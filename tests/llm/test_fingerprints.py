"""Fingerprints: agreement against the exact weighted similarity, and edge cases."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from meshcast.llm import fingerprints as fp


def similarity(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return (x & y).total() / (x | y).total()


def test_word_counts(spark):
    texts = [(1, "b a b  c\nb a"), (2, ""), (3, None), (4, " x ")]
    df = spark.createDataFrame(texts, "id long, text string")
    got = Counter()
    for r in fp.weighted_words(df, ["id"], "text").collect():
        got[r.id, r._weight] += 1
    assert got == {(1, 3): 1, (1, 2): 1, (1, 1): 1, (2, 1): 1, (3, 1): 1, (4, 1): 1}


def test_agreement_estimates_weighted_similarity(spark):
    rng, rows, exact = random.Random(8), [], []
    for i in range(150):
        # Words of their own for each pair, so that errors of different pairs are independent.
        words = [f"{rng.choice('abcdefghijklmnopqrst')}{i}" for _ in range(60)]
        other = words[:rng.randint(0, 60)] + [f"{rng.choice('abcdefghijuvwxyz')}{i}" for _ in range(20)]
        a, b = " ".join(words), " ".join(other)
        rows.append((i, a, b))
        exact.append(similarity(a, b))
    df = spark.createDataFrame(rows, "id long, a string, b string")
    made = fp.fingerprints(df, ["id"], "a").withColumnRenamed("fingerprint", "x").join(
        fp.fingerprints(df, ["id"], "b").withColumnRenamed("fingerprint", "y"), "id")
    found = {r.id: r.l for r in made.select("id", fp.likeness("x", "y").alias("l")).collect()}
    errors = [found[i] - e for i, e in enumerate(exact)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.09


def test_equal_texts_agree_and_odd_rows_have_a_result(spark):
    rows = [(1, "one two two"), (2, "two one two"), (3, None), (4, ""), (5, "three"), (5, "three"), (None, "one two two")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("fingerprint", F.lit("old"))
    got = {r.id: r.fingerprint for r in fp.fingerprints(df, ["id"]).collect()}
    assert got[1] == got[2] == got[None] and got[3] == got[4] and len(set(got.values())) == 3 and len(got) == 6
    assert fp.fingerprints(df.limit(0), ["id"]).count() == 0


def test_white_space_at_the_edges_makes_no_difference(spark):
    rows = [(1, "one two"), (2, "\none two\n"), (3, "\t one\ftwo \v"), (4, ""), (5, "\n"), (6, " \r\n ")]
    got = {r.id: r.fingerprint for r in fp.fingerprints(
        spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    assert got[1] == got[2] == got[3] != got[4] and got[4] == got[5] == got[6]


def test_very_long_texts(spark):
    rows = [(1, "one two two " * 200_000), (2, "two one two"), (3, "x" * 3_000_000)]
    got = {r.id: r.fingerprint for r in fp.fingerprints(
        spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    assert len(got) == len(set(got.values())) == 3
