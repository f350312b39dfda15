"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words whose use differs between toxic and
other examples by more than chance.  A text's score comes from the examples
with the greatest cosine: each votes with its label, weighted by the cosine,
and a small share of the overall rate keeps few or far neighbours from
deciding alone.  The neighbours are also returned as evidence.

The search is exact.  Similar examples lie together in blocks; for each word
an inverted list holds the blocks that use it and the greatest weight there.
Their sum bounds the cosine of everything in a block, so blocks are opened
from the highest bound down until none can hold a nearer example.

Fitting takes a bounded sample of labelled rows (``EXAMPLES``), at most one per
id; scoring is a column function over any number of texts.  Null text counts
as empty.  Texts without a known word get the toxic share of such examples,
or one half if there are no labels at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from meshcast.session import stored

EXAMPLES = 10_000
TERMS = 4096
NEIGHBOURS = 15
BLOCK = 64
PRIOR = 1.0

WORD = re.compile(r"\w+")
RESULT = (StructType().add("score", DoubleType()).add("evidence", ArrayType(
    StructType().add("example", LongType()).add("toxic", LongType()).add("cosine", DoubleType()))))


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@F.arrow_udf(ArrayType(StringType()))
def distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([list(set(words(t.as_py()))) for t in texts], pa.list_(pa.string()))


@dataclass
class Term:
    """A word of the vectors and its inverse document frequency among the examples."""

    word: str
    idf: float


class Examples:
    """Labelled examples under a block-max inverted index."""

    def __init__(self, terms: Sequence[Term], texts: Sequence[Counter[str]], toxic: Sequence[int],
                 ids: Sequence[int]):
        self.number = {t.word: i for i, t in enumerate(terms)}
        self.idf = np.array([t.idf for t in terms])
        vectors = [self.vector(t) for t in texts]
        known = [i for i, (numbers, _) in enumerate(vectors) if len(numbers)]
        silent = [toxic[i] for i, (numbers, _) in enumerate(vectors) if not len(numbers)]
        self.rate = (sum(toxic) + 0.5) / (len(toxic) + 1)
        self.silent_rate = (sum(silent) + self.rate) / (len(silent) + 1)
        # Examples with the same heaviest words lie together.
        known.sort(key=lambda i: [int(n) for n in vectors[i][0][np.argsort(-vectors[i][1], kind="stable")]])
        self.toxic = np.array([toxic[i] for i in known], np.int64)
        self.ids = np.array([ids[i] for i in known], np.int64)
        self.starts = np.cumsum([0, *(len(vectors[i][0]) for i in known)])
        self.terms = np.concatenate([vectors[i][0] for i in known] or [np.zeros(0, np.int64)])
        self.weights = np.concatenate([vectors[i][1] for i in known] or [np.zeros(0)])
        block = np.repeat(np.arange(len(known)) // BLOCK, np.diff(self.starts))
        self.blocks = -(-len(known) // BLOCK)
        order = np.lexsort((block, self.terms))
        keys = self.terms[order] * max(self.blocks, 1) + block[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.listed = block[order][first]
        self.most = np.maximum.reduceat(self.weights[order], first) if len(first) else np.zeros(0)
        self.lists = np.searchsorted(self.terms[order][first], np.arange(len(terms) + 1))

    def vector(self, text: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known words of a text, and their weights in a vector of length one."""
        found = sorted((self.number[w], n) for w, n in text.items() if w in self.number)
        numbers = np.array([i for i, _ in found], np.int64)
        weights = (1 + np.log([n for _, n in found])) * self.idf[numbers] if found else np.zeros(0)
        return numbers, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, numbers: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the greatest cosine and these cosines, in falling order."""
        bounds = np.zeros(self.blocks)
        for number, weight in zip(numbers, weights, strict=True):
            part = slice(self.lists[number], self.lists[number + 1])
            bounds[self.listed[part]] += weight * self.most[part]
        query = np.zeros(len(self.idf))
        query[numbers] = weights
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (cosines[-1] if len(cosines) == k else 0.0) + 1e-12:
                break
            first, last = block * BLOCK, min((block + 1) * BLOCK, len(self.toxic))
            inside = slice(self.starts[first], self.starts[last])
            found = np.add.reduceat(query[self.terms[inside]] * self.weights[inside],
                                    self.starts[first:last] - self.starts[first])
            cosines = np.concatenate([cosines, found])
            best = np.concatenate([best, np.arange(first, last)])
            kept = np.argsort(-cosines, kind="stable")[:k]
            best, cosines = best[kept], cosines[kept]
        return best[cosines > 0], cosines[cosines > 0]

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Score, and the examples that voted: id, label and cosine."""
        numbers, weights = self.vector(Counter(w for w in words(text) if w in self.number))
        if not len(numbers):
            return self.silent_rate, []
        best, cosines = self.nearest(numbers, weights)
        votes = cosines**2
        score = (votes @ self.toxic[best] + PRIOR * self.rate) / (votes.sum() + PRIOR)
        return float(score), list(zip(self.ids[best].tolist(), self.toxic[best].tolist(), cosines.tolist(), strict=True))


def telling_words(examples: DataFrame, most: int = TERMS) -> list[Term]:
    """The words whose use goes with the label more than chance would bring about in one of all words.

    ``examples`` has text and toxic.  The measure is the log-likelihood ratio
    of the two-by-two table of word and label.
    """
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    used = examples.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    used = stored(used, "words")
    total = used.count()

    def cell(seen: Column, row: Column, column: int) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * n / (row * column))).otherwise(0.0)

    with_word, without = F.col("n"), F.lit(n) - F.col("n")
    ratio = 2 * (cell(F.col("toxic"), with_word, toxic) + cell(with_word - F.col("toxic"), with_word, n - toxic)
                 + cell(toxic - F.col("toxic"), without, toxic)
                 + cell(without - toxic + F.col("toxic"), without, n - toxic))
    chosen = used.withColumn("ratio", ratio).filter(F.col("ratio") > 2 * float(np.log(max(total, 1))))
    rows = chosen.orderBy(F.desc("ratio"), "word").limit(most).collect()
    return [Term(r["word"], float(np.log((n + 1) / (r["n"] + 0.5)))) for r in rows]


def train(documents: DataFrame, labels: DataFrame, rows: int = EXAMPLES) -> Examples:
    """Indexes labelled texts.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (1: toxic).
    At most ``rows`` labels are used, chosen by a hash of their id; where an
    id has several texts or labels, the greatest counts.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = stored(texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")),
                      "examples")
    terms = telling_words(examples)
    known = {t.word for t in terms}

    @F.arrow_udf(ArrayType(StringType()))
    def known_words(texts: pa.Array) -> pa.Array:
        return pa.array([[w for w in words(t.as_py()) if w in known] for t in texts], pa.list_(pa.string()))

    found = examples.select("doc_id", "toxic", known_words("text").alias("words")).orderBy("doc_id").collect()
    return Examples(terms, [Counter(r["words"]) for r in found], [r["toxic"] for r in found],
                    [r["doc_id"] for r in found])


def judge(spark: SparkSession, text: Column, examples: Examples) -> Column:
    """The struct ``RESULT`` for each text: score, 0 to 1, and the examples that voted, the nearest first."""
    shared = spark.sparkContext.broadcast(examples)

    @F.arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [shared.value.judge(t.as_py()) for t in texts]
            kind = pa.struct([("example", pa.int64()), ("toxic", pa.int64()), ("cosine", pa.float64())])
            voted = [[dict(zip(("example", "toxic", "cosine"), v, strict=True)) for v in votes] for _, votes in rows]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in rows], pa.float64()), pa.array(voted, pa.list_(kind))], RESULT.names)

    return scored(text)
