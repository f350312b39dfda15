"""Document quality rules: word statistics and compression bands.

Text that repeats itself compresses far better than prose, and random or
encoded text far worse.  The zstandard ratio (plain bytes / compressed bytes)
of the whole document and of each fixed chunk must lie in a band.  Short texts
compress less because the compressor has seen nothing yet, so each length has
its own limits.  A document is dropped if it has too few words, if most of its
words lie in repeated windows, if its whole ratio leaves the band, or if too
many of its chunks do.

``learned_bands`` takes the limits from the ratios of a whole corpus: most of
its texts of one length compress alike, and what lies far outside is odd.  It
needs no labels.  Lengths that the corpus hardly has keep the general limits of
``BANDS``, which only catch plain repetition and noise.

``assess`` is a column function.  Null text counts as a text without words;
such texts are not kept.  Rows, repeated or not, are judged one by one.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

LEVEL = 3
CHUNK_BYTES = 4096
MAX_ODD_CHUNKS = 0.2

# (from this many bytes, lowest ratio, highest ratio); ordinary prose lies well inside.
BANDS = ((0, 0.0, 3.0), (256, 1.15, 2.4), (1024, 1.4, 2.6), (4096, 1.55, 2.9), (32768, 1.6, 3.3))

CLASSES_PER_DOUBLING = 4
LEAST_TEXTS = 100  # different ratios that a length class must have to set limits
WIDTH = 4.0  # distance of a limit from the median, in standard deviations of the middle half
LEAST_DEVIATION = 0.02  # as a share of the median, for corpora whose texts are nearly all alike

RESULT = (StructType().add("n_words", LongType()).add("word_chars", LongType()).add("n_symbols", LongType())
          .add("n_dup_lines", LongType()).add("n_repeat_words", LongType()).add("base_failed", BooleanType())
          .add("ratio", DoubleType()).add("odd_chunks", DoubleType()).add("kept", BooleanType()))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside any window of ``width`` words that occurs at least twice, its first place included."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words), bool)
    repeated = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    for i in range(width):
        covered[i:i + len(windows)] |= repeated
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def in_band(n_bytes: int, ratio: float, bands: tuple = BANDS) -> bool:
    _, low, high = bands[bisect_right(bands, (n_bytes, math.inf)) - 1]
    return low <= ratio <= high


def ratio(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(data) / len(compressor.compress(data)) if data else 0.0


def judge(text: str | None, compressor: zstandard.ZstdCompressor, bands: tuple = BANDS) -> tuple:
    """The fields of ``RESULT`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()  # on bytes: exactly the six characters of SPACES
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    whole = ratio(data, compressor)
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    odd = sum(not in_band(len(c), ratio(c, compressor), bands) for c in chunks) / len(chunks) if chunks else 0.0
    return (len(words), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data), repeats, failed, whole, odd,
            not failed and in_band(len(data), whole, bands) and odd <= MAX_ODD_CHUNKS)


@F.arrow_udf(DoubleType())
def _usual_ratios(texts: pa.Array) -> pa.Array:
    """Compression ratios; null outside the general limits."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    datas = ((t.as_py() or "").encode() for t in texts)
    pairs = ((len(d), ratio(d, compressor)) for d in datas)
    return pa.array([r if in_band(n, r) else None for n, r in pairs], pa.float64())


def bands_of(classes: dict[int, tuple[float, float, float]]) -> tuple:
    """Bands from the quartiles of the ratios per length class.

    A class also accepts what its neighbours do: copies of one text may fill a
    class, but hardly three of them.
    """
    general = lambda k: BANDS[bisect_right(BANDS, (2 ** (k / CLASSES_PER_DOUBLING), math.inf)) - 1][1:]
    limits = {}
    for k, (lower, median, upper) in classes.items():
        margin = WIDTH * max((upper - lower) / 1.349, LEAST_DEVIATION * median)
        low, high = general(k)
        limits[k] = max(low, median - margin), min(high, median + margin)
    bands = [(0, *BANDS[0][1:])]
    for k in range(CLASSES_PER_DOUBLING * 8, max(classes, default=0) + 2):  # from 256 bytes
        near = [limits[j] for j in (k - 1, k, k + 1) if j in limits]
        low, high = (min(n[0] for n in near), max(n[1] for n in near)) if k in limits else general(k)
        bands.append((math.ceil(2 ** (k / CLASSES_PER_DOUBLING)), low, high))
    longest = bands[-1][0]
    return (*bands, *(b for b in BANDS if b[0] > longest))


def learned_bands(texts: DataFrame, text: str = "text") -> tuple:
    """Limits per length class from the compression ratios of all texts; exact copies count once."""
    n = F.octet_length(text)
    ratios = texts.select(n.alias("n"), _usual_ratios(text).alias("ratio")).filter(
        "n >= 256 and ratio is not null").distinct()
    length = F.floor(F.log2("n") * CLASSES_PER_DOUBLING).cast("int")
    quartiles = ratios.groupBy(length.alias("k")).agg(
        F.percentile_approx("ratio", [0.25, 0.5, 0.75], 1000).alias("q"), F.count(F.lit(1)).alias("texts"))
    return bands_of({r["k"]: tuple(r["q"]) for r in quartiles.filter(F.col("texts") >= LEAST_TEXTS).collect()})


def assess(text: str | Column, bands: tuple = BANDS) -> Column:
    """Statistics and verdict of each text: the struct ``RESULT``."""

    @F.arrow_udf(RESULT)
    def verdicts(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        rows = [judge(t.as_py(), compressor, bands) for t in texts]
        columns = zip(*rows, strict=True) if rows else [()] * len(RESULT)
        kinds = {LongType: pa.int64(), BooleanType: pa.bool_(), DoubleType: pa.float64()}
        return pa.StructArray.from_arrays(
            [pa.array(c, kinds[type(f.dataType)]) for c, f in zip(columns, RESULT, strict=True)], RESULT.names)

    return verdicts(text)
