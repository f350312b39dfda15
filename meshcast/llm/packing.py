"""Packing tokenised documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are cut.  How many pieces of each length
exist is all that a plan needs, and there are at most as many lengths as a
sequence has tokens, so the plan is made on the driver at any corpus size.
For the longest pieces first, it looks for one, two or three other lengths
that fill the gap exactly (through an index of the sums that the available
lengths can form) and uses such a combination as often as the counts allow.
Where nothing fits exactly, the longest piece that fits goes in and the search
goes on with the smaller gap.  Spark then numbers the pieces of each length
and looks up each number's place in the plan.

``token_ids`` is a column function; null text counts as empty.  A document
always has at least its end token, so every row gets a place, repeated rows
and null ids included.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meshcast.llm.words import WordMemory, slices, stored_texts

CAPACITY = 4096
KEPT_WORDS = 1 << 19


# Words of printable ASCII and precomposed Latin letters need no normalising; the split is the tokenizer's own for them.
LATIN = "a-zß-öø-ÿ"
PLAIN = re.compile(f"[!-@[-~{LATIN}]+")
PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")


class WordTokens:
    """Token ids of whole texts by a tokenizer that never joins words across white space."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        self.model = self.tokenizer.model
        # The model reads the characters that stand for a letter's bytes.
        self.letters = {i: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self.words = WordMemory(self._encode, KEPT_WORDS)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Plain words go straight to the tokenizer's model, which takes a third of the time."""
        codes = [self._plain(w) if PLAIN.fullmatch(w) else None for w in words]
        others = [i for i, code in enumerate(codes) if code is None]
        coded = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, c in zip(others, coded, strict=True):
            codes[i] = array("i", c.ids).tobytes()
        return codes

    def _plain(self, word: str) -> bytes:
        parts = PARTS.findall(word)
        if not word.isascii():
            parts = [p.translate(self.letters) for p in parts]
        return array("i", [t.id for p in parts for t in self.model.tokenize(p)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers.

        The tokenizer lower-cases anyway; doing it first makes words repeat.
        Python alone lower-cases a capital sigma by its place in the word.
        """
        return b"".join(self.words(text.replace("Σ", "σ").lower().replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _tokens(definition: bytes) -> WordTokens:
    """One tokenizer per Python worker and definition."""
    return WordTokens(definition)


def token_ids(spark: SparkSession, text: Column, definition: bytes, end_id: int) -> Column:
    """Ids of each text followed by ``end_id``, as little-endian unsigned 32-bit integers in a binary.

    ``definition`` is the content of a tokenizer file for the ``tokenizers`` library.
    """
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(BinaryType())
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(shared.value)
        for texts in slices(batches):
            yield pa.array([tokens.encode(t.as_py() or "") + end for t in texts], pa.binary())

    return ids.asNondeterministic()(text)  # else it would run once per later use


def pieces(ids: str, capacity: int = CAPACITY) -> Column:
    """Cuts ids into an array of binaries of at most ``capacity`` tokens."""
    cuts = F.sequence(F.lit(0), F.floor((F.length(ids) - 1) / (4 * capacity)).cast("int"))
    return F.transform(cuts, lambda i: F.substring(F.col(ids), i * (4 * capacity) + 1, F.lit(4 * capacity)))


class Sums:
    """Which totals one, two or three of the available lengths can form, as bit sets."""

    def __init__(self, counts: Counter[int], capacity: int):
        self.counts = counts
        self.lengths = [n for n in sorted(counts, reverse=True) if counts[n]]
        limit = (1 << (capacity + 1)) - 1
        self.totals = [1, 0, 0, 0]
        for k in (1, 2, 3):
            for n in self.lengths:
                self.totals[k] |= self.totals[k - 1] << n & limit

    def exact(self, gap: int, used: Counter[int]) -> list[int] | None:
        """Lengths that fill ``gap`` exactly, the fewest first, beside those ``used`` already."""
        for k in (1, 2, 3):
            if self.totals[k] >> gap & 1:
                for chosen in self._parts(gap, k, gap):
                    need = used + Counter(chosen)
                    if all(self.counts[n] >= need[n] for n in chosen):
                        return chosen
        return None

    def _parts(self, gap: int, k: int, most: int) -> Iterator[list[int]]:
        if k == 1:
            if gap <= most and self.counts[gap]:
                yield [gap]
            return
        for n in self.lengths:
            if n * k < gap:
                return  # the rest must be no longer than n
            if n <= most and n < gap and self.totals[k - 1] >> (gap - n) & 1 and self.counts[n]:
                for rest in self._parts(gap - n, k - 1, n):
                    yield [n, *rest]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """(lengths of one sequence, how many such sequences), using every piece exactly once."""
    left = Counter({n: c for n, c in counts.items() if c})
    sums, spent = Sums(left, capacity), 0
    patterns = []
    for longest in sorted(left, reverse=True):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            while gap:
                used = Counter(chosen)
                if exact := sums.exact(gap, used):
                    chosen += exact
                    break
                fits = next((n for n in sums.lengths if n <= gap and left[n] > used[n]), None)
                if fits is None:
                    break
                chosen.append(fits)
                gap -= fits
            need = Counter(chosen)
            times = min(left[n] // k for n, k in need.items())
            for n, k in need.items():
                left[n] -= k * times
                spent += not left[n]
            patterns.append((chosen, times))
            if spent >= 16:  # lengths have run out: the index would offer sums that no longer exist
                sums, spent = Sums(left, capacity), 0
    return patterns


def slots(patterns: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset): where the n-th piece of a length goes."""
    rows, numbered, sequence = [], Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for n in lengths:
            rows.append((n, numbered[n], sequence, offset))
            numbered[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(rows: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows whose ``length`` is 1 to ``capacity``.

    Pieces of one length may be a large part of all rows, so they are numbered
    in as many groups as there are shuffle partitions.
    """
    spark = rows.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    placed = stored_texts(rows.select(
        *(F.col(c).alias(f"c{i}") for i, c in enumerate(keep)), F.col(length).alias("length"),
        F.monotonically_increasing_id().alias("row")), "pieces")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    sizes = placed.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = spark.sparkContext.broadcast(slots(plan(counts, capacity)))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, k, slot = lengths.to_numpy().astype(np.int64), numbers.to_numpy(), table.value
        # Both keys in one: numbers stay far below 2**48.
        at = np.searchsorted(slot[:, 0] << 48 | slot[:, 1], n << 48 | k, "right") - 1
        return pa.StructArray.from_arrays([pa.array(slot[at, 2] + k - slot[at, 1]), pa.array(slot[at, 3])],
                                          ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = placed.withColumn("within", within).join(starts, ["length", "part"])
    out = numbered.withColumn("place", place("length", F.col("start") + F.col("within")))
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(keep)), "place.*")
