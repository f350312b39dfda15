"""The text operators applied to the stored tables, one function of (spark, data_dir) each.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label) and ``conversations`` (conv_id, turn, role, text) lie in
``data_dir`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.llm import (
    byte_bpe, near_duplicates, packing, personal_data, quality_model, quality_rules, repeats, toxicity, url_filter,
    vector_codes,
)
from meshcast.session import stored
from meshcast.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
GOOD_SCORE = 0.7
TOXIC_SCORE = 0.3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE round trip of every document: token count, digest of the ids, digest of the decoded bytes."""
    ranks = byte_bpe.vocabulary_file("byte_bpe_50k.tiktoken")
    both = read_table(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.round_trip(spark, F.col("text"), ranks).alias("code")).select("doc_id", "code.*")
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def rule_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    bands = quality_rules.learned_bands(documents)
    judged = documents.select("doc_id", quality_rules.assess("text", bands).alias("rules"))
    return judged.select("doc_id", "rules.*")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the base kinds' spans, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data.find("text").alias("found"))

    def listed(column: str) -> Column:
        parts = F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    found = found.withColumn("base", of(*personal_data.BASE_KINDS))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("found").alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    rows = stored(read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("id"), near_duplicates.fingerprint("text").alias("fingerprint")), "fingerprints")
    grouped = rows.join(near_duplicates.groups(rows), "fingerprint")
    return grouped.select(F.col("id").alias("doc_id"),
                          F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Documents as token sequences of full length: one row per piece with its place and a checksum of its ids."""
    spark = documents.sparkSession
    definition = byte_bpe.vocabulary_file(WORD_TOKENIZER)
    ids = documents.select("doc_id", packing.token_ids(spark, F.col("text"), definition, END_ID).alias("ids"))
    cut = ids.select("doc_id", F.posexplode(packing.pieces("ids")).alias("piece", "part"))
    return packing.pack(cut.select(
        "doc_id", "piece", (F.col("piece").cast("long") * packing.CAPACITY).alias("start"),
        (F.octet_length("part") / 4).cast("long").alias("length"), F.crc32("part").alias("ids_crc32")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing plan of all documents."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """A quarter of all ids, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_quality(spark: SparkSession, data_dir: str) -> quality_model.AdditiveModel:
    """The quality model learned from the labelled documents that are not held out."""
    return quality_model.train(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "labels").filter(~held_out()))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    model = trained_quality(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), quality_model.score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow by their urls, and the rule or words that decide."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    words = url_filter.common_words(read_table(spark, data_dir, "documents"))
    model = url_filter.trained(URL_RULES, words)
    return pages.select("page_id", url_filter.judge(spark, F.col("url"), model).alias("j")).select("page_id", "j.*")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    documents = read_table(spark, data_dir, "documents")
    examples = toxicity.train(documents, read_table(spark, data_dir, "labels").filter(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"),
                              toxicity.judge(spark, F.col("text"), examples)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id")
    coded = stored(coded, "codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    both = coded.join(by_label.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
    return both.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                       F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def collapse_repeats(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the one with most periods, and digests.

    The digests cover all runs and the text with each run cut down to its first period.
    """
    found = documents.select("doc_id", repeats.find("text").alias("f")).select("doc_id", "f.*")
    # Two different ratios of such counts never round to the same double.
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
