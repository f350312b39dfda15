"""Byte-level BPE against the tiktoken library, and round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from meshcast.llm import byte_bpe

# Made-up texts with odd spacing, contractions, long runs and control strings.
ODD = ["", " ", "  ", "a  b ", " 's it's  \n x\t y", "don't  <|endoftext|>", "=" * 5000, "a" * 20000, "ab" * 9000,
       "　x   y", "\x1c \x1d a", "é \U0001f600" * 50]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.vocabulary_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ByteBpe(ranks).ranks,
                             special_tokens={})


def test_ids_equal_the_library_on_odd_and_random_texts(ranks, library):
    codec, rng = byte_bpe.ByteBpe(ranks), random.Random(1)
    letters = ["aeinrst", "ab  \n\t'sthe.,12=é -"]
    made = ["".join(rng.choice(letters[i % 2]) for _ in range(rng.randint(1, 60))) for i in range(4000)]
    for text in ODD + made:
        ids = np.frombuffer(codec.encode(text), "<i4").tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_columns_keep_rows_and_treat_null_as_empty(spark, ranks, library):
    rows = [(None, None, "x"), (1, "the cat", "x"), (1, "the cat", "x"), (2, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = df.withColumn("tokens", byte_bpe.encode(spark, F.col("text"), ranks)).withColumn(
        "back", byte_bpe.decode(spark, F.col("tokens"), ranks).cast("string"))
    got = sorted((r.doc_id or 0, r.ids or "", r.tokens, r.back) for r in out.collect())
    cat = library.encode_ordinary("the cat")
    assert got == [(0, "x", [], ""), (1, "x", cat, "the cat"), (1, "x", cat, "the cat"), (2, "", [], "")]
    assert df.limit(0).select(byte_bpe.encode(spark, F.col("text"), ranks)).count() == 0
    both = df.filter("doc_id = 1").select(byte_bpe.round_trip(spark, F.col("text"), ranks).alias("b")).first().b
    assert (bytes(both.ids), bytes(both.decoded)) == (np.array(cat, "<u4").tobytes(), b"the cat")
