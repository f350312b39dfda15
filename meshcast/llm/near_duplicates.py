"""Near-duplicate texts: SimHash fingerprints linked by covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles, so similar texts differ in few bits.  To find all pairs within a
radius of ``r`` bits, every bit position gets a vector of ``r + 1`` bits, and
each of the ``2**(r + 1) - 1`` non-zero vectors ``v`` makes one table keyed by
the bits whose vector has an odd product with ``v``.  For any ``r`` positions
some ``v`` is even on all of them, so two fingerprints that differ only there
share a key: no pair within the radius is missed.

Copies collapse to one fingerprint first.  In each bucket, members within the
radius of its hub (the least fingerprint) are linked to the hub; only members
outside that ball are compared with the others.  So a large group yields links
in proportion to its members, not to its pairs, and each link stands for a
chain of real ones.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows, repeated ids and null ids stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meshcast.llm.components import connected
from meshcast.llm.words import stored_texts
from meshcast.session import stored

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BLOCK = 1 << 16


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all ``width``-word shingles, repeats included, as unsigned 64 bits."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z and ASCII white space
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit number."""

    @F.arrow_udf(LongType())
    def majority(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return majority(text)


def masks(radius: int) -> list[int]:
    """The bit masks of the covering tables, as signed 64-bit numbers."""
    vectors = 2 ** (radius + 1) - 1
    kept = [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in kept]


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def buckets(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each table's buckets of two or more fingerprints: (t, key, fingerprint, hub), a row per member.

    The planner takes the entries for no larger than the fingerprints they
    are made from and would broadcast them, so the join is told to merge.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks(radius))))
    entries = fingerprints.select("fingerprint", F.explode(keys).alias("b")).select("b.*", "fingerprint")
    shared = entries.groupBy("t", "key").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n"))
    return entries.join(shared.filter("n > 1").drop("n").hint("merge"), ["t", "key"])


def links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (src, dst) that connect exactly the fingerprints chained together by at most ``radius`` bits.

    ``fingerprints`` holds distinct values in the column ``fingerprint``.
    """
    members = stored(buckets(fingerprints, radius), "buckets")
    members = members.withColumn("near", distance("fingerprint", "hub") <= radius)
    to_hub = members.filter("near and fingerprint != hub").select(
        F.col("hub").alias("src"), F.col("fingerprint").alias("dst"))
    outside = members.filter("not near").select("t", "key", F.col("fingerprint").alias("other"))
    close = members.join(outside.hint("merge"), ["t", "key"]).filter(
        (distance("fingerprint", "other") <= radius) & (F.col("near") | (F.col("fingerprint") < F.col("other"))))
    across = close.select(F.when(F.col("near"), F.col("hub")).otherwise(F.col("fingerprint")).alias("src"),
                          F.col("other").alias("dst"))
    return to_hub.unionByName(across).distinct()


def groups(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The near-duplicate group of each distinct ``fingerprint`` in ``rows`` (id, fingerprint).

    Returns (fingerprint, component_id), the least id that the group's rows hold.
    """
    least = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    labels = connected(links(least.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    linked = stored(least.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")),
                    "labelled")
    # Written first, so that a large group's rows can be split or the smaller side broadcast in the join.
    smallest = stored(linked.groupBy("label").agg(F.min("id").alias("component_id")), "smallest")
    return linked.join(smallest, "label").select("fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, text: str = "text", radius: int = RADIUS) -> DataFrame:
    """The first row of each near-duplicate group, with all its columns."""
    rows = stored_texts(documents.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("document"),
                                         fingerprint(text).alias("fingerprint")), "documents")
    kept = groups(rows.select("id", "fingerprint"), radius).select(F.col("component_id").alias("id"))
    return rows.join(kept, "id", "left_semi").select("document.*")
