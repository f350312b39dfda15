"""JSON Lines record files: one JSON object per line, every field present, nulls written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines; splittable, and readable by other engines."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType, array_form: bool = False) -> DataFrame:
    """Read JSON record files with a declared schema (no inference scan).

    ``array_form`` reads files holding one JSON array of records (gzipped
    or not) instead of JSON Lines; such files are not split.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if array_form:
        reader = reader.option("multiLine", True)
    return reader.json(path)
