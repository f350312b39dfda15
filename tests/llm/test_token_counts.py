"""Token counts: documents that end, span and leave blocks, against a plain split."""

from __future__ import annotations

import os
import random

import numpy as np

from meshcast.llm import token_counts


def plain(ids: list[int], end: int) -> list[tuple[int, int, bool]]:
    found, start = [], 0
    for i, token in enumerate([*ids, None]):
        if token == end or token is None and start < i:
            found.append((start, i - start, token == end))
            start = i + 1
    return found


def test_documents_equal_a_plain_split(spark, workdir):
    rng, files = random.Random(9), {}
    made = [[], [2], [5], [2, 2, 2], [7] * 40, [7] * 40 + [2], [7] * 7 + [2], [7] * 8 + [2]]
    made += [[rng.choice([2, 3, 4, 512, 513]) for _ in range(rng.randint(1, 90))] for _ in range(40)]
    for i, ids in enumerate(made):
        files[f"f{i}"] = ids
        np.array(ids, "<u2").tofile(os.path.join(workdir, f"f{i}"))
    found = token_counts.document_tokens(token_counts.blocks(spark, workdir, 2, 8), 2, 2, 8)
    got: dict[str, list] = {name: [] for name in files}
    for r in sorted(found.collect(), key=lambda r: (r.file, r.document)):
        rows = got[os.path.basename(r.file)]
        assert r.document == len(rows)
        rows.append((r.start, r.n_tokens, r.closed))
    assert got == {name: plain(ids, 2) for name, ids in files.items()}


def test_files_larger_than_a_row_are_read_in_parts(spark, workdir):
    # Over 2 GiB, nearly all of it a hole that takes no disk space.
    path, length = os.path.join(workdir, "large file"), (1 << 30) + 5_000_000
    with open(path, "wb") as f:
        for place in (7, 1 << 30, length - 2):
            f.seek(2 * place)
            f.write((2).to_bytes(2, "little"))
        f.truncate(2 * length)
    rows = token_counts.document_tokens(token_counts.blocks(spark, workdir, 2), 2, 2).collect()
    assert sorted((r.document, r.start, r.n_tokens, r.closed) for r in rows) == [
        (0, 0, 7, True), (1, 8, (1 << 30) - 8, True), (2, (1 << 30) + 1, length - (1 << 30) - 3, True),
        (3, length - 1, 1, False)]
