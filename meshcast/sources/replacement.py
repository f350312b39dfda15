"""Partition rewrites that survive a stop at any moment.

Overwriting a partition removes its old files before the new ones are in
place.  So the new rows are first written whole to a folder of their own; if
the job stops during the overwrite, the next one finds that complete copy and
puts it in place before it reads the table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FINISHED = "_FINISHED"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _staging(table_path: str) -> str:
    return os.path.join(os.path.dirname(table_path), "_staged", os.path.basename(table_path))


def replace(rows: DataFrame, table_path: str, overwrite: Callable[[DataFrame], None]) -> None:
    """Puts ``rows`` in place with ``overwrite``, from a complete copy that outlives a stopped job."""
    spark = rows.sparkSession
    copy = os.path.join(_staging(table_path), uuid.uuid4().hex)
    rows.write.parquet(copy)
    overwrite(spark.read.schema(rows.schema).parquet(copy))
    fs, path = _file_system(spark, copy)
    fs.delete(path, True)  # made above, and no longer needed


def finish(spark: SparkSession, table_path: str, overwrite: Callable[[DataFrame], None]) -> int:
    """Repeats overwrites that a stopped job left unfinished; returns how many."""
    fs, folder = _file_system(spark, _staging(table_path))
    if not fs.exists(folder):
        return 0
    copies = [status.getPath().toString() for status in fs.listStatus(folder)]
    # Spark marks a written folder with _SUCCESS; without it the overwrite had not begun.
    left = [c for c in copies if exists(spark, f"{c}/_SUCCESS") and not exists(spark, f"{c}/{FINISHED}")]
    for copy in left:
        overwrite(spark.read.parquet(copy))
        fs.create(_file_system(spark, f"{copy}/{FINISHED}")[1]).close()
    return len(left)
