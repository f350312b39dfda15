"""Archived copies of the star schema: records, deduplication, key and integrity checks.

Every archive table carries ``file_id``, the number of its copy.  Ids are
only meaningful inside one copy, so joins between a copy's tables always
include ``file_id``.  Lower file_id wins when copies disagree.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshcast.functions.dates import date_parts, strict_date

# Default dedup key of the records: one fact per day and point.
RECORD_KEY = ("at_date", "point_id")


def denormalize(dates: DataFrame, temperature: DataFrame) -> DataFrame:
    """Flat records: file_id, at_date (the copy's own valid_date text, null when missing), point_id, measures."""
    days = dates.select("file_id", "date_id", F.col("valid_date").alias("at_date"))
    return (temperature.join(days, ["file_id", "date_id"], "left")
            .select("file_id", "at_date", "point_id", "min_temp", "max_temp"))


def dated(records: DataFrame) -> DataFrame:
    """Records whose date text is known."""
    return records.filter(F.col("at_date").isNotNull())


def find_duplicates(records: DataFrame, keys=RECORD_KEY) -> DataFrame:
    """Keys claimed by more than one record, with the number of records ``n``."""
    return (records.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def pick_first_per_key(records: DataFrame, keys=RECORD_KEY) -> DataFrame:
    """One whole record per key: the one of the lowest file_id (nulls kept, gaps never filled).

    A hash aggregate with ``min_by`` per column; the key is unique inside a
    copy, so there are no ties.
    """
    others = [c for c in records.columns if c not in keys and c != "file_id"]
    return (records.groupBy(*keys)
            .agg(F.min("file_id").alias("file_id"), *[F.min_by(c, "file_id").alias(c) for c in others])
            .select(*records.columns))


def pick_first_per_date(records: DataFrame) -> DataFrame:
    """The literal per-date dedup: one record per at_date, lowest file_id, then lowest point_id."""
    order = F.col("file_id").cast("decimal(38,0)") * F.lit(str(10 ** 19)).cast("decimal(38,0)") \
        + F.col("point_id").cast("decimal(38,0)")
    others = [c for c in records.columns if c != "at_date"]
    return (records.groupBy("at_date").agg(*[F.min_by(c, order).alias(c) for c in others])
            .select(*records.columns))


def key_counts(records: DataFrame, stage: str, keys=RECORD_KEY) -> DataFrame:
    """One row: stage, n_rows, n_keys (distinct keys with no null part)."""
    return (records.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct(*[F.col(k) for k in keys]).alias("n_keys"))
            .select(F.lit(stage).alias("stage"), "n_rows", "n_keys"))


def union_points(points: DataFrame) -> DataFrame:
    """Distinct (point_id, lon, lat) over all copies; doubles compare exactly."""
    return points.select("point_id", "lon", "lat").distinct()


def profile_ids(merged: DataFrame) -> DataFrame:
    """Greatest id, row count and distinct id count: all equal when ids are dense and unique."""
    return merged.agg(F.max("point_id").alias("max_id"), F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("point_id").alias("n_ids"))


def conflicting_points(points: DataFrame) -> DataFrame:
    """Triples whose id has another pair or whose pair has another id, with how many copies store them."""
    triples = points.groupBy("point_id", "lon", "lat").agg(F.count_distinct("file_id").alias("copies"))
    ids = triples.groupBy("point_id").agg(F.count(F.lit(1)).alias("_pairs"))
    pairs = triples.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("_ids"))
    out = triples.join(ids, "point_id").join(pairs, ["lon", "lat"])
    return out.filter((F.col("_pairs") > 1) | (F.col("_ids") > 1)).select("point_id", "lon", "lat", "copies")


# Integrity rules of the star schema, checked per copy.
CONSTRAINT_RULES = ("dates_id_repeat", "dates_value_repeat", "dates_bad_date", "points_id_repeat",
                    "points_coord_repeat", "temperature_key_repeat", "temperature_date_orphan",
                    "temperature_point_orphan", "temperature_null_key")


def _repeat_rows(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
    groups = df.groupBy("file_id", *keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return groups.groupBy("file_id").agg(F.sum("n").alias("violations")).withColumn("rule", F.lit(rule))


def copy_ids(*tables: DataFrame) -> DataFrame:
    """Every file_id present in any of the given archive tables."""
    return functools.reduce(DataFrame.unionByName, (t.select("file_id") for t in tables)).distinct()


def check_constraints(dates: DataFrame, points: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per copy and rule, the rows that break the declared keys, uniqueness and foreign keys."""
    found = [
        _repeat_rows(dates, ["date_id"], "dates_id_repeat"),
        _repeat_rows(dates, ["valid_date"], "dates_value_repeat"),
        dates.filter(strict_date(F.col("valid_date")).isNull()).groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("rule", F.lit("dates_bad_date")),
        _repeat_rows(points, ["point_id"], "points_id_repeat"),
        _repeat_rows(points, ["lon", "lat"], "points_coord_repeat"),
        _repeat_rows(temperature, ["date_id", "point_id"], "temperature_key_repeat"),
        temperature.join(dates.select("file_id", "date_id").distinct(), ["file_id", "date_id"], "left_anti")
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("temperature_date_orphan")),
        temperature.join(points.select("file_id", "point_id").distinct(), ["file_id", "point_id"], "left_anti")
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("temperature_point_orphan")),
        temperature.filter(F.col("date_id").isNull() | F.col("point_id").isNull()).groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("rule", F.lit("temperature_null_key")),
    ]
    counts = found[0]
    for part in found[1:]:
        counts = counts.unionByName(part)
    rules = copy_ids(dates, points, temperature).select(
        "file_id", F.explode(F.array(*[F.lit(r) for r in CONSTRAINT_RULES])).alias("rule"))
    out = rules.join(counts, ["file_id", "rule"], "left")
    return out.select("file_id", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def coverage(dates: DataFrame, points: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per copy: dates and their span, points, facts and missing measures."""
    d = dates.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_dates"), F.min("valid_date").alias("first_date"),
                                     F.max("valid_date").alias("last_date"))
    p = points.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_points"))
    t = temperature.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_facts"),
                                           F.count_if(F.col("min_temp").isNull()).alias("n_min_null"),
                                           F.count_if(F.col("max_temp").isNull()).alias("n_max_null"))
    out = copy_ids(dates, points, temperature).join(d, "file_id", "left").join(p, "file_id", "left") \
        .join(t, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_id", F.coalesce("n_dates", zero).alias("n_dates"), "first_date", "last_date",
                      F.coalesce("n_points", zero).alias("n_points"), F.coalesce("n_facts", zero).alias("n_facts"),
                      F.coalesce("n_min_null", zero).alias("n_min_null"),
                      F.coalesce("n_max_null", zero).alias("n_max_null"))


def snapshot_diff(dates: DataFrame, temperature: DataFrame, copy_a: int, copy_b: int) -> DataFrame:
    """Facts added, removed or changed from copy A to copy B, keyed by (valid_date, point_id)."""
    def facts(copy_id):
        t = temperature.filter(F.col("file_id") == copy_id)
        d = dates.filter(F.col("file_id") == copy_id).select("date_id", "valid_date")
        return t.join(d, "date_id").select("valid_date", "point_id", "min_temp", "max_temp")
    a = facts(copy_a).select("valid_date", "point_id", F.col("min_temp").alias("old_min"),
                             F.col("max_temp").alias("old_max"), F.lit(True).alias("_in_a"))
    b = facts(copy_b).select("valid_date", "point_id", F.col("min_temp").alias("new_min"),
                             F.col("max_temp").alias("new_max"), F.lit(True).alias("_in_b"))
    joined = a.join(b, ["valid_date", "point_id"], "full")
    change = (F.when(F.col("_in_a").isNull(), F.lit("added")).when(F.col("_in_b").isNull(), F.lit("removed"))
              .when(~F.col("old_min").eqNullSafe(F.col("new_min")) | ~F.col("old_max").eqNullSafe(F.col("new_max")),
                    F.lit("changed")))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("valid_date", "point_id", "change", "old_min", "old_max", "new_min", "new_max"))


def parse_valid_dates(dates: DataFrame) -> DataFrame:
    """Each archived date with its typed date and parts; null where the text is not a real day."""
    day = strict_date(F.col("valid_date"))
    return dates.select("file_id", "date_id", "valid_date", day.alias("at_date"),
                        *[c for c in date_parts(day)])


def lake_records(dates: DataFrame, temperature: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, left_out): deduplicated lake rows, and records whose date is missing or not a real day.

    kept: at_date date, point_id int, min_temp, max_temp, year, month, day.
    """
    records = denormalize(dates, temperature).withColumn("_day", strict_date(F.col("at_date")))
    left_out = records.filter(F.col("_day").isNull()).drop("_day")
    firsts = pick_first_per_key(records.filter(F.col("_day").isNotNull())
                                .select("file_id", F.col("_day").alias("at_date"), "point_id", "min_temp", "max_temp"))
    kept = firsts.select("at_date", F.col("point_id").cast("int").alias("point_id"), "min_temp", "max_temp",
                         *date_parts(F.col("at_date")))
    return kept, left_out
