"""The stored input tables, one Parquet dataset each under a data folder.

``target_times``   manifest entries per fetch
``landing_files``  landed GeoJSON files, parsed with a declared schema
``archive_dates``, ``archive_points``, ``archive_temperature``
                   archived copies of the star schema, tagged with file_id
``observations``   temperatures that stations measured
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meshcast.session import similar_session

TABLES = ("target_times", "landing_files", "archive_dates", "archive_points", "archive_temperature", "observations")


# A landed file is one row with all its features, often many thousands, and
# Spark's Parquet reader decodes a whole batch of rows (by default 4096) at once.
# One row a batch keeps a task's memory to one file, however many points it covers.
LANDING_BATCH_ROWS = 1


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet carries the schema, and filters and columns push down."""
    return spark.read.parquet(table_path(data_dir, name))


def in_small_batches(spark: SparkSession, read: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """What ``read`` reads from Parquet, decoded row by row so that long rows fit in memory.

    The batch size is a setting of the session that reads.  So a second
    session with the same settings does that, and a view hands its table over:
    other tables of ``spark`` keep their faster, large batches.
    """
    reader = similar_session(spark, {"spark.sql.parquet.columnarReaderBatchSize": LANDING_BATCH_ROWS})
    view = f"long_rows_{uuid.uuid4().hex}"
    read(reader).createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_small_batches(spark, lambda reader: read_table(reader, data_dir, "landing_files"))


def target_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_times")


def archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dates, points, temperature) of all archived copies."""
    return (read_table(spark, data_dir, "archive_dates"), read_table(spark, data_dir, "archive_points"),
            read_table(spark, data_dir, "archive_temperature"))
