"""The corpus pipeline on small made-up documents: each stage's decision takes effect."""

from __future__ import annotations

import random

import corpus_pipeline
from conftest import data_dir

from meshcast.sources.tables import read_table


def prose(seed: int, n: int = 150) -> str:
    """Made-up prose: random syllable words in sentences."""
    rng = random.Random(seed)
    parts = ["an", "ter", "ing", "lo", "re", "tion", "ou", "st", "ble", "ni", "ka", "me", "du", "fi"]
    words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n)]
    return " ".join(w + "." * (i % 11 == 10) for i, w in enumerate(words))


def test_stages_drop_keep_and_clean(spark):
    folder = data_dir("sf0.01")
    texts = {1: prose(1), 2: prose(2) + " Write to jo@ex.org.", 3: prose(1), 4: "the the the " * 60, 5: None,
             6: " ".join(w.upper() + "!!" for w in prose(6).split())}
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
                                 read_table(spark, folder, "documents").schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) in ({1, 2}, {2, 3})
    assert rows[2].text.endswith("Write to <email>.") and rows[2].n_chars == len(rows[2].text)


def test_run_places_every_kept_document(spark):
    rows = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert rows and {r.piece for r in rows if r.start == 0} == {0}
