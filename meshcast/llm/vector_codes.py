"""Vector compression: each vector becomes one small code per part, learned by exact integer k-means.

Components are scaled to integers and vectors cut into equal parts.  Every
part position has a codebook; a code names the nearest entry.  All arithmetic
is on integers, so results don't depend on how the rows are spread.

The vectors are stored once in chunks.  In a chunk each part's pieces lie in
the order of a Hilbert curve, cut into flat blocks that keep their bounding
box and sums.  In each round, the distances from a box to the entries tell
which entries can be nearest to anything inside.  If only one can, the block's
sums are added as they are; otherwise its pieces are compared with that
shortlist alone.  Chunks never meet, so no row is shuffled, and a lost task
repeats only its own chunks.

Left out are null and empty vectors, those with null or non-finite components,
and those whose length differs from that of the first vector or can't be cut
into equal parts.  Components beyond ``LIMIT`` / ``SCALE`` count as that bound.
Repeated rows and ids, null ids and null labels are coded like any other row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meshcast.session import scratch_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LIMIT = 1 << 28
CHUNK_ROWS = 1 << 14
BLOCK_ROWS = 16
ROW_GROUP_BYTES = 16 << 20  # few chunks are in memory at once

CHUNK = "rows {rows}, pieces binary, places binary, lows binary, highs binary, sums binary"


def integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Position of each row of ``points`` along a Hilbert curve through their bounding box."""
    points = points[:, :62]
    dims = points.shape[1]
    bits = min(16, 62 // dims)
    low = points.min(0)
    width = np.maximum(points.max(0) - low + 1, 1)
    axes = ((points - low) * (1 << bits) // width).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of each level of the curve
        bit, below = 1 << level, (1 << level) - 1
        for i in range(dims):
            high = axes[i] & bit != 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[i] ^= swap
    for i in range(1, dims):  # Gray code
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def blocks_of(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """The stored form of a chunk: pieces in curve order, where they came from, and each block's box and sums."""
    found = {"pieces": [], "places": [], "lows": [], "highs": [], "sums": []}
    cuts = np.arange(0, len(vectors), BLOCK_ROWS)
    for pieces in np.split(vectors, parts, axis=1):
        order = np.argsort(hilbert_keys(pieces), kind="stable")
        pieces = pieces[order]
        found["pieces"].append(pieces.astype(np.int32))
        found["places"].append(order.astype(np.int32))
        found["lows"].append(np.minimum.reduceat(pieces, cuts))
        found["highs"].append(np.maximum.reduceat(pieces, cuts))
        found["sums"].append(np.add.reduceat(pieces, cuts))
    return {name: np.array(arrays).tobytes() for name, arrays in found.items()}


def shortlists(lows: np.ndarray, highs: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Per block (row) and entry (column), whether the entry can be nearest to a piece inside the block's box.

    An entry can't if the one nearest to the box's middle is nearer even to
    the corner that lies farthest in the entry's own direction.
    """
    centre = ((2 * book - (lows + highs)[:, None]) ** 2).sum(2).argmin(1)
    rival = book[centre][:, None]
    corner = np.where(book > rival, highs[:, None], lows[:, None])
    return ((corner - book) ** 2).sum(2) <= ((corner - rival) ** 2).sum(2)


def undecided(listed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(entries, numbers of the pieces) for each shortlist of several entries, blocks with equal lists together."""
    several = np.flatnonzero(listed.sum(1) > 1)
    lists, which = np.unique(listed[several], axis=0, return_inverse=True)
    for i, entries in enumerate(lists):
        inside = several[which.ravel() == i][:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
        yield np.flatnonzero(entries), inside[inside < n]


def nearest(pieces: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each piece, the lower one on ties, and the squared distance."""
    apart = (entries**2).sum(1) - 2 * (pieces @ entries.T)
    best = apart.argmin(1)
    return best, apart[np.arange(len(pieces)), best] + (pieces**2).sum(1)


class Chunk:
    """One stored chunk, read back part by part."""

    def __init__(self, row: dict, books: np.ndarray):
        parts, _, dims = books.shape
        self.pieces = np.frombuffer(row["pieces"], np.int32).reshape(parts, -1, dims)
        self.lows, self.highs, self.sums = (
            np.frombuffer(row[c], np.int64).reshape(parts, -1, dims) if c in row else None
            for c in ("lows", "highs", "sums"))
        self.places = np.frombuffer(row["places"], np.int32).reshape(parts, -1) if "places" in row else None
        self.books = books

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums and counts of the pieces nearest to each entry."""
        sums, counts = np.zeros_like(self.books), np.zeros(self.books.shape[:2], np.int64)
        n = self.pieces.shape[1]
        sizes = np.minimum(BLOCK_ROWS, n - np.arange(0, n, BLOCK_ROWS))
        for p, book in enumerate(self.books):
            listed = shortlists(self.lows[p], self.highs[p], book)
            sole = np.flatnonzero(listed.sum(1) == 1)
            entry = listed[sole].argmax(1)
            np.add.at(sums[p], entry, self.sums[p, sole])
            np.add.at(counts[p], entry, sizes[sole])
            for entries, inside in undecided(listed, n):
                pieces = self.pieces[p, inside].astype(np.int64)
                best, _ = nearest(pieces, book[entries])
                counts[p, entries] += np.bincount(best, minlength=len(entries))
                for d, column in enumerate(pieces.T):  # exact: a chunk's sums stay below 2**53
                    sums[p, entries, d] += np.bincount(best, column, len(entries)).astype(np.int64)
        return sums, counts

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Code of each part (columns) and total squared distance of each vector, in the order of the rows."""
        parts, n = self.places.shape
        codes, errors = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
        for p, book in enumerate(self.books):
            listed = shortlists(self.lows[p], self.highs[p], book)
            sole = np.flatnonzero(listed.sum(1) == 1)
            alone = sole[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
            owner = np.broadcast_to(listed[sole].argmax(1)[:, None], alone.shape)
            inside, entry = alone[alone < n], owner[alone < n]
            codes[self.places[p, inside], p] = entry
            errors[self.places[p, inside]] += ((self.pieces[p, inside] - book[entry]) ** 2).sum(1)
            for entries, inside in undecided(listed, n):
                best, apart = nearest(self.pieces[p, inside].astype(np.int64), book[entries])
                codes[self.places[p, inside], p] = entries[best]
                errors[self.places[p, inside]] += apart
        return codes, errors


def usable(vector: str | Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def chunked(rows: DataFrame, vector: str, parts: int) -> DataFrame:
    """The rows in stored chunks; ``rows`` has the other columns in the struct ``row``."""
    schema = CHUNK.format(rows=f"array<{rows.schema['row'].dataType.simpleString()}>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            values = table[vector].combine_chunks()
            vectors = integers(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1))
            row = table["row"].combine_chunks()
            listed = pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)
            stored = {name: pa.array([data], pa.binary()) for name, data in blocks_of(vectors, parts).items()}
            return pa.RecordBatch.from_pydict({"rows": listed} | stored)

        held, n = [], 0
        for batch in batches:
            while len(batch):
                taken = batch.slice(0, CHUNK_ROWS - n)
                held.append(taken)
                n += len(taken)
                batch = batch.slice(len(taken))
                if n == CHUNK_ROWS:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    path = scratch_dir(rows.sparkSession, "vectors")
    rows.mapInArrow(pack, schema).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def next_books(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the mean of its pieces, rounded down; entries without pieces stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                some, n = Chunk(row, books).totals()
                total += some
                count += n
        yield pa.RecordBatch.from_pydict({
            "slot": np.arange(total.size), "total": total.ravel(), "n": np.repeat(count.ravel(), books.shape[2])})

    partial = chunks.select("pieces", "lows", "highs", "sums").mapInArrow(sums, "slot long, total long, n long")
    found = partial.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect()
    moved = books.ravel().copy()
    for r in found:
        moved[r["slot"]] = r["total"] // r["n"]
    return moved.reshape(books.shape)


def compress(rows: DataFrame, vector: str, order: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The rows without ``vector`` but with ``code`` (binary, a byte per part) and ``error``; and the codebooks.

    The codebooks, an array by part, entry (at most 256) and component, start
    as the vectors of the first rows by ``order``; ``error`` is the squared
    distance between the scaled vector and its entries.  Existing columns of
    these names are replaced.
    """
    names = [c for c in rows.columns if c not in (vector, "code", "error")]
    kept = rows.filter(usable(vector)).select(
        F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(names)), F.lit(0).alias("c")).alias("row"),
        F.col(vector).alias("vector"), F.col(order).alias("place"))
    kept = kept.filter(F.size("vector") % parts == 0)
    by_place = [F.col("place").asc_nulls_last(), F.col("vector")]
    first = kept.select("place", "vector").orderBy(*by_place).limit(1).collect()
    length = len(first[0]["vector"]) if first else parts
    kept = kept.filter(F.size("vector") == length)
    start = np.array([r["vector"] for r in kept.select("place", "vector").orderBy(*by_place).limit(entries).collect()])
    books = integers(start.reshape(-1, parts, length // parts)).transpose(1, 0, 2)
    chunks = chunked(kept.drop("place"), "vector", parts)
    for _ in range(rounds if len(start) else 0):
        books = next_books(chunks, books)

    row_type = kept.schema["row"].dataType

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.select(["pieces", "places", "lows", "highs"]).to_pylist()[0]
                codes, errors = Chunk(row, books).codes()
                values = one.column("rows").flatten()
                yield pa.RecordBatch.from_arrays(
                    [*values.flatten(), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    [*(f.name for f in row_type), "code", "error"])

    schema = StructType([*row_type.fields]).add("code", "binary").add("error", "long")
    out = chunks.select("rows", "pieces", "places", "lows", "highs").mapInArrow(coded, schema)
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), "code", "error"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas, in the order of the array."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
