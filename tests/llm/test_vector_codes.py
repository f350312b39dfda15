"""Vector codes against plain k-means over whole numbers, and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from meshcast.llm import vector_codes


def plain(vectors: list, parts: int, entries: int, rounds: int) -> tuple[list, list, list]:
    """Codes, errors and codebooks by comparing every piece with every entry, in Python's own integers."""
    whole = [[int(np.floor(x * vector_codes.SCALE)) for x in v] for v in vectors]
    size = len(whole[0]) // parts
    cut = [[v[p * size:(p + 1) * size] for v in whole] for p in range(parts)]
    books = [pieces[:entries] for pieces in cut]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def nearest(piece, book):
        return min(range(len(book)), key=lambda e: (apart(piece, book[e]), e))

    for _ in range(rounds):
        for p, pieces in enumerate(cut):
            mine = [nearest(piece, books[p]) for piece in pieces]
            groups = [[x for x, m in zip(pieces, mine, strict=True) if m == e] for e in range(len(books[p]))]
            books[p] = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else old
                        for g, old in zip(groups, books[p], strict=True)]
    codes = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(whole))]
    errors = [sum(apart(cut[p][i], books[p][c]) for p, c in enumerate(code)) for i, code in enumerate(codes)]
    return codes, errors, books


@pytest.mark.parametrize("spread", [0.0, 0.01, 1.0])
def test_codes_equal_plain_clustering(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", 150)
    rng = random.Random(3)
    centres = [[rng.choice([-1, 0, 0.5]) for _ in range(6)] for _ in range(5)]
    vectors = [[x + spread * rng.gauss(0, 1) for x in rng.choice(centres)] for _ in range(700)]
    vectors = np.array(vectors, np.float32).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<float>").repartition(3)
    out, books = vector_codes.compress(df, "v", "id", parts=2, entries=4, rounds=3)
    codes, errors, expected = plain(vectors, 2, 4, 3)
    assert books.tolist() == expected
    assert {r.id: (list(r.code), r.error) for r in out.collect()} == {
        i: (c, e) for i, (c, e) in enumerate(zip(codes, errors, strict=True))}


def test_curve_moves_in_single_steps():
    for dims, side in ((2, 32), (3, 8)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * dims), -1).reshape(-1, dims)
        path = grid[np.argsort(vector_codes.hilbert_keys(grid), kind="stable")]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(2, [0.0, 1.0], "a"), (2, [0.0, 1.0], "a"), (None, [0.5, 0.5], None), (3, None, "b"), (4, [nan, 1.0], "b"),
            (5, [inf, 1.0], "b"), (6, [None, 1.0], "b"), (7, [1.0], "b"), (8, [], "b"), (9, [1e30, -1e30], "c")]
    df = spark.createDataFrame(rows, "id long, v array<float>, code string")
    out, books = vector_codes.compress(df, "v", "id", parts=2, entries=16)
    got = sorted((r.id or 0, list(r.code), r.error) for r in out.collect())
    # The repeated row fills two entries; the lower one wins.
    assert got == [(0, [3, 3], 0), (2, [0, 0], 0), (2, [0, 0], 0), (9, [2, 2], 0)]
    assert out.columns == ["id", "code", "error"] and books.shape == (2, 4, 1)
    for none in (df.limit(0), df.filter("id = 3")):
        out, books = vector_codes.compress(none, "v", "id")
        assert out.count() == 0 and books.size == 0
