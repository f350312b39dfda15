"""Token counts of the documents in flat token files that have no index.

Such a file is a run of fixed-width ids in which an end id closes each
document.  Every file is cut into blocks by its size.  A task reads only its
own blocks and searches each for end ids in one vectorised comparison; a scan
over one small row per block then tells where the document that is open at a
block's start began.  Documents may span any number of blocks, but not files.

Empty files hold no documents.  Two end ids in a row enclose an empty
document; tokens after the last end id are a document that is not ``closed``.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from meshcast.session import stored

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 1 << 26


def opened(file: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(quote(file, safe=":/@"))


def within_reach(file: str) -> bool:
    """Whether parts of the file can be read without Spark's own readers."""
    try:
        store, path = opened(file)
        return store.get_file_info(path).type == fs.FileType.File
    except (OSError, ValueError, NotImplementedError):
        return False


def blocks(spark: SparkSession, path: str, width: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, block, size, tokens) for every file under ``path``; ids take ``width`` bytes, little-endian.

    ``tokens`` is null, to be read where it is searched.  Only in a store that
    Spark alone can open does it hold the block, cut from the whole file.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter("length > 0")
    whole = width * block_tokens
    last = F.floor((F.col("length") - 1) / whole).cast("int")
    any_file, total = files.agg(F.first("path"), F.sum("length")).first()
    if any_file and not within_reach(any_file):
        parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("content", i * whole + 1, F.lit(whole)))
        return files.select(F.col("path").alias("file"), F.posexplode(parts).alias("block", "tokens")).select(
            "file", "block", F.octet_length("tokens").cast("long").alias("size"), "tokens")
    cut = files.select(F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    size = F.least(F.lit(whole), F.col("length") - F.col("block").cast("long") * whole)
    tasks = max(spark.sparkContext.defaultParallelism, -(-(total or 0) // TASK_BYTES))
    return cut.select("file", "block", size.cast("long").alias("size"),
                      F.lit(None).cast("binary").alias("tokens")).repartition(tasks)


def document_tokens(found: DataFrame, end_id: int, width: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, n_tokens, closed): one row per document, numbered within its file."""

    def content(file: str, block: int, size: int) -> bytes:
        store, path = opened(file)
        with store.open_input_file(path) as f:
            return f.read_at(size, block * width * block_tokens)

    @F.arrow_udf(ArrayType(LongType()))
    def ends(files: pa.Array, numbers: pa.Array, sizes: pa.Array, tokens: pa.Array) -> pa.Array:
        rows = zip(files, numbers, sizes, tokens, strict=True)
        read = (t.as_py() if t.is_valid else content(f.as_py(), n.as_py(), s.as_py()) for f, n, s, t in rows)
        return pa.array([np.flatnonzero(np.frombuffer(r, f"<u{width}") == end_id) for r in read], pa.list_(pa.int64()))

    first = F.col("block").cast("long") * block_tokens
    searched = stored(found.select(
        "file", "block", (first + F.col("size") / width).cast("long").alias("stop"),
        ends("file", "block", "size", "tokens").alias("ends")).withColumn(
        "ends", F.transform("ends", lambda e: e + first)), "block-ends")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    summaries = searched.select("file", "block", "stop", F.array_max("ends").alias("final"), F.size("ends").alias("n"))
    places = summaries.select(
        "file", "block",
        F.coalesce(F.max("final").over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.max("stop").over(whole).alias("length"))
    stitched = searched.join(places, ["file", "block"])
    last_end = F.greatest("last", F.coalesce(F.array_max("ends"), F.lit(-1)))
    is_open = (F.col("stop") == F.col("length")) & (last_end < F.col("length") - 1)
    stitched = stitched.withColumn("all_ends", F.when(is_open, F.array_append("ends", F.col("length"))).otherwise(
        F.col("ends")))
    documents = F.transform("all_ends", lambda end, i: F.struct(
        (F.col("earlier") + i).alias("document"),
        (F.when(i == 0, F.col("last")).otherwise(F.get("all_ends", i - 1)) + 1).alias("start"), end.alias("end")))
    return stitched.select("file", "length", F.explode(documents).alias("d")).select(
        "file", "d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"),
        (F.col("d.end") < F.col("length")).alias("closed"))
