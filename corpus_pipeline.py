"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and gets all documents that the
stage before it kept.  All but the last return the columns of ``documents``:
doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.llm import jobs, near_duplicates, personal_data, quality_model, quality_rules
from meshcast.llm.words import stored_texts
from meshcast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores as poor."""
    model = jobs.trained_quality(spark, data_dir)
    good = docs.filter(quality_model.score(spark, F.col("text"), model) >= jobs.GOOD_SCORE)
    return stored_texts(good, "good")  # the next stage reads it twice


def keep_regular(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break the quality rules or compress unlike the others of their length."""
    return docs.filter(quality_rules.assess("text", quality_rules.learned_bands(docs))["kept"])


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    clean = docs.withColumn("text", personal_data.redact("text"))
    return stored_texts(clean.withColumn("n_chars", F.char_length("text").cast("long")), "clean")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in full training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents, one after the other."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, data_dir)
    return docs
