"""Packing: ids against the tokenizer library, plans that use every piece once, and gapless placement."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meshcast.llm import packing
from meshcast.llm.byte_bpe import vocabulary_file


@pytest.fixture(scope="module")
def definition() -> bytes:
    return vocabulary_file("word_bpe_49k.json")


def test_ids_equal_the_library(definition):
    library = Tokenizer.from_buffer(definition)
    library.encode_special_tokens = True
    tokens, rng = packing.WordTokens(definition), random.Random(1)
    # Made-up texts with odd spacing, contractions, combining marks and control strings.
    texts = ["", " ", "IT'S 'S ΑΣ Σ. İstanbul é K\x1c a　b", "<|endoftext|> a", "x" * 5000]
    texts += ["".join(rng.choice("abS  \n\t'sthe.,12=é́E-ΣÅ") for _ in range(rng.randint(1, 60))) for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(tokens.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("counts", [
    {}, {10: 1}, {10: 7}, {6: 2, 4: 1, 2: 1}, {7: 3, 1: 9}, {5: 10**12, 3: 10**12, 2: 10**12},
    {n: n * 7919 % 101 for n in range(1, 11)},
])
def test_plans_use_every_piece_once_and_stay_near_the_bound(counts):
    patterns = packing.plan(counts, 10)
    used = Counter()
    for lengths, times in patterns:
        assert sum(lengths) <= 10
        for n in lengths:
            used[n] += times
    assert used == Counter({n: c for n, c in counts.items() if c})
    bound = math.ceil(sum(n * c for n, c in counts.items()) / 10)
    long = sum(c for n, c in counts.items() if n > 5)
    assert sum(times for _, times in patterns) <= max(bound, long) * 1.2 + 1


def test_pieces_lie_gapless_in_their_sequences(spark):
    rng = random.Random(2)
    rows = [(i if i % 9 else None, rng.choice([100, 100, rng.randint(1, 100)]), "x") for i in range(3000)]
    df = spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, size int, offset string")
    got = packing.pack(df, "size", 100).collect()
    assert len(got) == len(rows) + 2
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r["size"]))
    for placed in sequences.values():
        at = 0
        for offset, size in sorted(placed):
            assert offset == at
            at += size
        assert at <= 100
    assert len(sequences) <= 1.01 * math.ceil(sum(r["size"] for r in got) / 100)
    assert packing.pack(df.limit(0), "size", 100).count() == 0


def test_null_text_is_its_end_token_and_long_texts_are_cut(spark, definition):
    df = spark.createDataFrame([(1, None), (2, "a " * 9), (3, "a " * 10)], "id long, text string")
    ids = df.select("id", packing.token_ids(spark, F.col("text"), definition, 1).alias("ids"))
    cut = ids.select("id", F.transform(packing.pieces("ids", 5), F.octet_length).alias("bytes"))
    assert {r.id: r.bytes for r in cut.collect()} == {1: [4], 2: [20, 20], 3: [20, 20, 4]}
