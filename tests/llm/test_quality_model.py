"""Quality model: held-out accuracy on stored labels, interactions, and edge cases."""

from __future__ import annotations

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from meshcast.llm import jobs, quality_model
from meshcast.sources.tables import read_table


def test_held_out_labels_are_predicted(spark):
    folder = data_dir("sf0.01")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = jobs.score_documents(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    assert len(scored) > 50
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    values = rng.random((4000, len(quality_model.FEATURES)))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(values[:3000], good[:3000])
    assert (1, 0) in model.pairs
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.9


def test_null_empty_and_long_texts_get_scores(spark):
    df = spark.createDataFrame([(None, None), (1, ""), (2, "ab " * 500_000), (2, "one two")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (9, None)], "doc_id long, quality int")
    for given in (labels, labels.limit(0), labels.filter("quality = 1")):
        model = quality_model.train(df, given)
        scores = [r.s for r in df.select(quality_model.score(spark, F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert df.limit(0).select(quality_model.score(spark, F.col("text"), model)).count() == 0
