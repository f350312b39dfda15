"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import xxhash
from pyspark.sql import functions as F

from meshcast.llm import near_duplicates as near


def plain_simhash(text: str) -> int:
    """The fingerprint bit by bit, from its definition."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(
        {c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> list[int]:
    """Least position reachable over pairs of at most four differing bits."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, j in itertools.combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                label[i] = label[j] = min(label[i], label[j])
    return label


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_equal_their_definition():
    rng = random.Random(2)
    texts = ["", " \n", "One two", "É  É\vx", "\x1c a b c d e"]
    texts += [" ".join(rng.choice(["a", "B", "cd", "Éé"]) for _ in range(rng.randint(1, 30))) for _ in range(200)]
    assert [near.simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


def test_every_pair_within_the_radius_shares_a_bucket():
    for radius in (1, 2, 4):
        tables = near.masks(radius)
        rng = random.Random(radius)
        for _ in range(3000):
            flipped = sum(1 << i for i in rng.sample(range(64), radius))
            assert any(flipped & m == 0 for m in tables)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    prints = [0, 0]
    for _ in range(6):  # clouds of values around a centre, some chained beyond the radius
        centre = rng.getrandbits(64)
        for _ in range(25):
            prints.append(centre ^ sum(1 << i for i in rng.sample(range(20), rng.randint(0, 5))))
    rows = [(i, signed(p)) for i, p in enumerate(prints)]
    df = spark.createDataFrame([*rows, (None, signed(prints[5])), rows[3]], "id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in near.groups(df).collect()}
    assert [got[f] for _, f in rows] == plain_groups(prints)


def test_null_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(7, None), (3, ""), (None, "a b c d e"), (None, "a b c d e")], "id long, text string")
    rows = df.select("id", near.fingerprint("text").alias("fingerprint"))
    got = {r.fingerprint: r.component_id for r in near.groups(rows).collect()}
    assert got == {0: 3, signed(near.simhash("a b c d e")): None}
    assert near.groups(rows.limit(0)).count() == 0


def test_bucket_entries_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(2000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    near.buckets(spark.read.parquet(str(tmp_path / "prints"))).explain()
    assert "Broadcast" not in capsys.readouterr().out
