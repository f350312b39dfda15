"""Periodic runs of words: passages in which the same few words follow each other again and again.

A run is a longest stretch of words in which every word equals the one
``period`` places before it, for the smallest such period, and which is long
enough: at least ``FEWEST`` words and ``TIMES`` periods.

Such a stretch, shifted by its period, overlaps itself by a guaranteed number
of words, so two neighbouring occurrences of a word sequence of that length
lie exactly one period apart.  Periods are searched in bands from ``p`` to
``2 * p - 1``: one index of sequences of the least overlap in the band gives
the pairs of neighbouring occurrences, each pair lies on the diagonal of its
lag, and is extended to both sides until the words differ.  A table keeps how
far each lag is covered, so no stretch is extended twice.  The work grows with
the number of words times the number of bands, also for a text of one word
repeated all over.

``find`` is a column function.  Null and empty texts have no words and no
runs.  Rows, repeated or not, are judged one by one.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from meshcast.llm.words import slices

FEWEST = 6
TIMES = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = (StructType().add("n_words", LongType())
          .add("runs", ArrayType(StructType([StructField(c, LongType()) for c in RUN.names])))
          .add("collapsed", StringType()))


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    seen = defaultdict(itertools.count().__next__)
    return np.fromiter(map(seen.__getitem__, words), np.int64, len(words))


def widened(names: np.ndarray, width: int, wanted: int) -> np.ndarray:
    """From numbers for all sequences of ``width`` words to numbers for those of ``wanted`` words."""
    while width < wanted:
        step = min(width, wanted - width)
        both = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(both, return_inverse=True)[1]
        width += step
    return names


def neighbours(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence starts that occurs again later, and how far away the next occurrence is, by start."""
    order = np.argsort(names, kind="stable")
    again = names[order[1:]] == names[order[:-1]]
    starts, lags = order[:-1][again], np.diff(order)[again]
    by_start = np.argsort(starts)
    return starts[by_start], lags[by_start]


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements agree; reads little more than that."""
    n, done, step = min(len(a), len(b)), 0, 32
    while done < n:
        end = min(done + step, n)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return n


def runs(words: np.ndarray, fewest: int = FEWEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of numbers, by start, then period; ``times`` is 3 or more."""
    found = []
    names, width, low = words, 1, 1
    while times * low <= len(words):
        overlap = min(max(fewest, times * p) - p for p in range(low, max(2 * low, fewest // times + 2)))
        if overlap >= len(words):
            break
        names, width = widened(names, width, overlap), overlap
        starts, lags = neighbours(names)
        if not len(starts):
            break  # longer sequences can't occur twice either
        fits = (lags >= low) & (lags < 2 * low)
        starts, lags = starts[fits], lags[fits]
        follows = (np.diff(starts, prepend=-2) == 1) & (np.diff(lags, prepend=0) == 0)
        covered: dict[int, int] = {}
        for start, lag in zip(starts[~follows].tolist(), lags[~follows].tolist(), strict=True):
            if start < covered.get(lag, 0):
                continue
            before = equal_ahead(words[:start][::-1], words[:start + lag][::-1][:start])
            after = equal_ahead(words[start:], words[start + lag:])
            covered[lag] = start + after
            length = before + after + lag
            if length >= max(fewest, times * lag):
                found.append((start - before, length, lag))
        low *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def analysed(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the text with each run cut down to its first period, joined by single spaces."""
    words = (text or "").encode().split()  # on bytes: only ASCII white space
    found = runs(numbered(words))
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period:start + length] = False
    if found:
        words = [words[i] for i in np.flatnonzero(kept)]
    return len(kept), found, b" ".join(words).decode()


@F.arrow_udf(RESULT)
def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The struct ``RESULT`` for each text."""
    for texts in slices(batches):
        rows = [analysed(t.as_py()) for t in texts]
        listed = [[dict(zip(RUN.names, r, strict=True)) for r in found] for _, found, _ in rows]
        yield pa.StructArray.from_arrays(
            [pa.array([n for n, _, _ in rows], pa.int64()), pa.array(listed, pa.list_(RUN)),
             pa.array([t for _, _, t in rows], pa.string())], RESULT.names)
