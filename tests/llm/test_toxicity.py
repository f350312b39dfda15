"""Toxicity: exact search against all cosines, held-out accuracy, and edge cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from meshcast.llm import jobs, toxicity
from meshcast.sources.tables import read_table


def test_search_equals_all_cosines():
    rng = random.Random(4)
    terms = [toxicity.Term(f"w{i}", rng.uniform(0.5, 4)) for i in range(60)]
    draw = lambda most: Counter(f"w{min(int(rng.expovariate(0.1)), 70)}" for _ in range(rng.randint(0, most)))
    texts = [draw(12) for _ in range(3000)]
    examples = toxicity.Examples(terms, texts, [rng.randint(0, 1) for _ in texts], range(len(texts)))
    full = np.zeros((len(texts), len(terms)))
    for row, text in zip(full, texts, strict=True):
        numbers, weights = examples.vector(text)
        row[numbers] = weights
    for _ in range(200):
        numbers, weights = examples.vector(draw(8))
        query = np.zeros(len(terms))
        query[numbers] = weights
        best, cosines = examples.nearest(numbers, weights)
        every = full @ query
        expected = np.sort(every[every > 0])[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(cosines, expected) and np.allclose(every[examples.ids[best]], cosines)


def test_scores_of_texts_not_trained_on(spark):
    rows = jobs.score_toxicity(spark, data_dir("sf0.1")).filter("held_out").join(
        read_table(spark, data_dir("sf0.1"), "labels"), "doc_id").filter("toxic is not null").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) > 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.02 * len(clean)
    sure = [r.toxic for r in rows if r.score > 0.8]
    assert sum(sure) > 0.85 * len(sure)


@pytest.fixture()
def posts(spark):
    # Made-up posts: the toxic ones share an insult.
    rows = [(i, f"you {'fool' if i % 4 == 0 else 'friend'} number {i}", i % 4 == 0) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")


def test_evidence_names_the_nearest_examples(spark, posts):
    examples = toxicity.train(posts, posts.select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    asked = spark.createDataFrame([("FOOL!",), ("my friend",), ("nothing known",)], "text string")
    fool, friend, unknown = [r.j for r in asked.select(toxicity.judge(spark, F.col("text"), examples).alias("j")).collect()]
    assert fool.score > 0.8 > 0.2 > friend.score and unknown.evidence == []
    assert len(fool.evidence) == toxicity.NEIGHBOURS
    assert all(e.toxic == 1 and e.example % 4 == 0 and abs(e.cosine - 1) < 1e-9 for e in fool.evidence)


def test_odd_rows_and_labels_get_scores(spark, posts):
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "fool " * 300_000), (2, "one"), (2, "one")],
                                "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = posts.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    repeated = labels.unionByName(spark.createDataFrame([(None, 1), (3, None), (3, 1)], "doc_id long, toxic int"))
    for given in (repeated, labels.limit(0), labels.filter("toxic = 1")):
        examples = toxicity.train(posts.unionByName(posts), given, rows=150)
        assert len(examples.toxic) <= 150
        scores = [r.j.score for r in odd.select(toxicity.judge(spark, F.col("text"), examples).alias("j")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert odd.limit(0).select(toxicity.judge(spark, F.col("text"), examples)).count() == 0
