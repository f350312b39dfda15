"""Whole documents are large, so jobs that write them hand few at a time to Python functions."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meshcast.llm import near_duplicates, packing

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@F.arrow_udf(LongType())
def rows_at_once(ids: pa.Array) -> pa.Array:
    return pa.array([len(ids)] * len(ids), pa.int64())


@pytest.mark.parametrize("job", [
    lambda docs: packing.pack(docs, "size", 100),
    lambda docs: near_duplicates.without_near_duplicates(docs),
], ids=["packing", "near duplicates"])
def test_python_functions_get_few_texts_at_once(spark, job):
    before = spark.conf.get(BATCH)
    docs = spark.range(0, 2000, 1, 1).select(
        "id", F.lit(7).alias("size"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    got = job(docs.withColumn("together", rows_at_once.asNondeterministic()("id")))
    rows = got.collect()
    assert {r.id for r in rows} == set(range(2000))
    assert max(r.together for r in rows) <= 500
    assert got.sparkSession is spark and spark.conf.get(BATCH) == before
    assert not [t for t in spark.catalog.listTables("global_temp") if t.name.startswith("texts_")]
