"""Structured Streaming jobs: ingest and monitors over landed files and manifest fetches.

Every job reads its source with ``readStream`` and handles each micro-batch
with ``foreachBatch``.  There is no time window and no watermark: the state
that matters (the star schema, emitted runs, seen issues or contents) lives
in tables keyed by micro-batch, so a batch replayed after a restart
rewrites its own rows and changes nothing else.  Delivery counts are kept in
Spark's own streaming state instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meshcast import schemas
from meshcast.sources.tables import in_small_batches


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files named ``name`` (a glob) under ``folder``, with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_landing(spark: SparkSession, folder: str, name: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Landing rows (``schemas.LANDING_FILES``) as a stream."""
    return in_small_batches(
        spark, lambda reader: stream_table(reader, folder, name, schemas.LANDING_FILES, max_files))


def stream_manifest(spark: SparkSession, folder: str, name: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Manifest fetch rows (``schemas.TARGET_TIMES``) as a stream."""
    return stream_table(spark, folder, name, schemas.TARGET_TIMES, max_files)


def run_to_end(stream: DataFrame, handler, checkpoint: str, mode: str = "append"):
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def checkpoint_of(root: str) -> str:
    return os.path.join(root, "_stream_checkpoint")
