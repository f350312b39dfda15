"""Helpers of the text operators: bounded memory for encoded words and for batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from meshcast.session import scratch_dir, similar_session

LONGEST = 40
SLICE_ROWS = 500


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that a function holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def stored_texts(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, as by ``session.stored``, with few texts at a time in Python functions.

    Spark hands them 10,000 rows at once by default.  With whole documents such a
    batch takes tens of megabytes, several times over, in the executor and in its
    Python worker.  The batch size is a setting of the session that writes, so a
    second session does that, and the settings of the caller's stay as they are.
    """
    spark = df.sparkSession
    writer = similar_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": SLICE_ROWS})
    path, view = scratch_dir(spark, label), f"texts_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        writer.table(f"global_temp.{view}").write.parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)
    return spark.read.schema(df.schema).parquet(path)


class WordMemory:
    """Looks words up and encodes the unknown ones.

    Up to ``size`` words are held in two halves.  When the newer half is full
    it becomes the older one, whose words are forgotten unless asked for again.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int):
        self.encode, self.half = encode, size // 2
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        """The code of each word, in order."""
        found = list(map(self.newer.get, words))
        if None not in found:
            return found
        missing = [i for i, code in enumerate(found) if code is None]
        codes = {words[i]: self.older.get(words[i]) for i in missing}
        unknown = [w for w, code in codes.items() if code is None]
        codes.update(zip(unknown, self.encode(unknown), strict=True))
        for i in missing:
            found[i] = codes[words[i]]
        if len(self.newer) + len(codes) > self.half:
            self.older, self.newer = self.newer, {}
        self.newer.update((w, code) for w, code in codes.items() if len(w) <= LONGEST)
        return found
