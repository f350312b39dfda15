"""Quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a dozen numbers about its whole content.  The model holds
one lookup table per number and one per chosen pair of numbers; a score is
the sum of the entries that a text's bins select, passed through the logistic
function.  Tables are learned by cyclic boosting: round after round, each
feature in turn gets a small step from a tree with two or four leaves, so no
feature hides another and every table can be read on its own.

Fitting takes a bounded sample of labelled rows (``TRAINING_ROWS``) to the
driver; scoring is a column function over any number of texts.  Null text is
scored like an empty one.  Without labels of both kinds every score is the
share of good labels, or one half if there are none.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 150
PAIRS = 6
RATE = 0.1
SHRINK = 1.0  # added to each leaf's weight, so that leaves of few rows stay small

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
DIGITS = b"0123456789"
MARKS = b"#*$%&|<>{}[]\\^~=_@/+"
FEATURES = ("log_words", "word_length", "upper", "digits", "marks", "exclamations", "bars", "stops", "line_ends",
            "distinct_words", "top_word", "distinct_windows")


def features(text: str | None) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one whole text."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    of = lambda chars: len(data) - len(data.translate(None, chars))
    windows = max(1, len(words) - 2)
    return (float(np.log1p(len(words))), len(data) / n, of(UPPER) / max(1, of(UPPER + LOWER)), of(DIGITS) / size,
            of(MARKS) / size, data.count(b"!") / n, data.count(b"|") / n, (data.count(b".") + data.count(b",")) / n,
            data.count(b"\n") / n, len(set(words)) / n, max(Counter(words).values(), default=0) / n,
            len(set(zip(words, words[1:], words[2:], strict=False))) / windows)


@F.arrow_udf(ArrayType(DoubleType()))
def feature_array(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bin numbers, one row per feature."""
        return np.array([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T, strict=True)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of the good label for each row of feature values."""
        if not self.tables:
            return np.full(len(values), logistic(self.base))
        return logistic(self.margin(self.bins(values)))


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-x))


def _gain(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return grad**2 / (weight + SHRINK)


def _step(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best two-leaf tree over a line of bins, split once more on each side, as a table of steps."""
    def split(lo: int, hi: int) -> int:
        g, w = np.cumsum(grad[lo:hi]), np.cumsum(weight[lo:hi])
        return lo + 1 + int(np.argmax((_gain(g, w) + _gain(g[-1] - g, w[-1] - w))[:-1]))

    middle = split(0, len(grad))
    cuts = [0, *([split(0, middle)] if middle > 1 else []), middle,
            *([split(middle, len(grad))] if len(grad) - middle > 1 else []), len(grad)]
    table = np.zeros(len(grad))
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        table[lo:hi] = grad[lo:hi].sum() / (weight[lo:hi].sum() + SHRINK)
    return table


def _quarters(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid of bins into four leaves: its gain over the whole, and the table of steps."""
    g, w = grad.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = lambda s: (s, s[:, -1:] - s, s[-1:] - s, s[-1, -1] - s[:, -1:] - s[-1:] + s)
    total = sum(_gain(a, b) for a, b in zip(parts(g), parts(w), strict=True))[:-1, :-1]
    i, j = np.unravel_index(np.argmax(total), total.shape)
    table = np.zeros_like(grad)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for cols in (slice(0, j + 1), slice(j + 1, None)):
            table[rows, cols] = grad[rows, cols].sum() / (weight[rows, cols].sum() + SHRINK)
    return float(total[i, j] - _gain(g[-1, -1], w[-1, -1])), table


def fit(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learns the tables from feature values and 0/1 labels."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not 0 < good.sum() < len(good):
        return model
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(v, cuts)) for v in values.T]
    size = BINS
    model.tables = [np.zeros(size) for _ in model.edges]
    bins = model.bins(values)
    margin = np.full(len(good), model.base)

    def sums(where: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = logistic(margin)
        n = int(np.prod(shape))
        return (np.bincount(where, good - p, n).reshape(shape), np.bincount(where, p * (1 - p), n).reshape(shape))

    for _ in range(ROUNDS):
        for table, b in zip(model.tables, bins, strict=True):
            step = RATE * _step(*sums(b, (size,)))
            table += step
            margin += step[b]
    grids = {(i, j): bins[i] * size + bins[j] for i in range(len(bins)) for j in range(i)}
    gains = {pair: _quarters(*sums(where, (size, size)))[0] for pair, where in grids.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros((size, size)) for pair in chosen}
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            step = RATE * _quarters(*sums(grids[pair], (size, size)))[1]
            table += step
            margin += step.ravel()[grids[pair]]
    return model


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fits the model to labelled texts.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (1: good).
    At most ``rows`` labels are used, chosen by a hash of their id.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id", "quality"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.select(feature_array("text").alias("values"), "quality").limit(2 * rows).toPandas()
    values = np.array(found["values"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(values, found["quality"].to_numpy(float))


def score(spark: SparkSession, text: Column, model: AdditiveModel) -> Column:
    """Quality of each text, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def quality(texts: pa.Array) -> pa.Array:
        values = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(shared.value.score(values))

    return quality(text)
