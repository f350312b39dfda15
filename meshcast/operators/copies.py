"""Comparing archived copies cheaply: digests that single out changed days, and sketches that estimate overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshcast.session import stored

LG_ENTRIES = 15  # a standard error of about 0.6 % of all keys


def day_digests(dates: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per copy and day: ``digest``, equal for equal facts in any order and under any date_id.

    It is null where a copy stores the day under several date_ids, whose facts
    may overlap.
    """
    fact = F.xxhash64("point_id", "min_temp", "max_temp", F.col("min_temp").isNull(), F.col("max_temp").isNull())
    by_id = temperature.groupBy("file_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(fact.cast("decimal(38,0)")).alias("total"))
    days = by_id.join(dates.select("file_id", "date_id", "valid_date"), ["file_id", "date_id"])
    digest = F.when(F.count(F.lit(1)) == 1, F.concat_ws(":", F.min("n"), F.min("total")))
    return days.groupBy("file_id", "valid_date").agg(digest.alias("digest"))


def differing_days(digests: DataFrame, temperature: DataFrame) -> DataFrame:
    """Days on which a copy and the one before it may differ: old_file_id, new_file_id, valid_date."""
    # One row per copy.
    order = Window.orderBy("file_id")
    pairs = temperature.select("file_id").distinct().select(
        F.lag("file_id").over(order).alias("old_file_id"), F.col("file_id").alias("new_file_id")).filter(
        "old_file_id is not null")
    sides = F.array(F.struct(F.col("old_file_id").alias("file_id"), F.lit("old").alias("side")),
                    F.struct(F.col("new_file_id").alias("file_id"), F.lit("new").alias("side")))
    both = pairs.select("*", F.explode(sides).alias("s")).select("old_file_id", "new_file_id", "s.*").join(digests, "file_id")
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("digest")))
    compared = both.groupBy("old_file_id", "new_file_id", "valid_date").agg(of("old").alias("a"), of("new").alias("b"))
    return compared.filter("a is null or b is null or a != b").drop("a", "b")


def changed_days(dates: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per copy and day that it changed: facts added, removed and changed since the copy before it.

    Only the facts of days whose digests differ are compared.  A key stored
    under two date_ids counts with the fact of the lower one.
    """
    days = stored(differing_days(day_digests(dates, temperature), temperature), "differing-days")
    wanted = days.select("*", F.explode(F.array("old_file_id", "new_file_id")).alias("file_id")).join(
        dates.select("file_id", "date_id", "valid_date"), ["file_id", "valid_date"])
    facts = temperature.join(stored(wanted, "wanted-days"), ["file_id", "date_id"])

    def fact(side: str) -> Column:
        return F.min(F.when(F.col("file_id") == F.col(side), F.struct("date_id", "min_temp", "max_temp"))).alias(side[:3])

    key = ["old_file_id", "new_file_id", "valid_date"]
    both = facts.groupBy(*key, "point_id").agg(fact("old_file_id"), fact("new_file_id"))
    differs = ~(F.col("old.min_temp").eqNullSafe(F.col("new.min_temp")) & F.col("old.max_temp").eqNullSafe(
        F.col("new.max_temp")))
    counted = both.groupBy(*key).agg(
        F.count_if(F.col("old").isNull()).alias("n_added"), F.count_if(F.col("new").isNull()).alias("n_removed"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & differs).alias("n_changed"))
    return counted.filter("n_added + n_removed + n_changed > 0")


def overlap(dates: DataFrame, temperature: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Estimated (day, point) keys that two copies share or that only one holds, for copies with a day in common.

    Each copy's facts are read once into a theta sketch; only sketches meet.
    """
    keys = temperature.select("file_id", "date_id", "point_id").join(
        dates.select("file_id", "date_id", "valid_date"), ["file_id", "date_id"])
    sketches = stored(keys.groupBy("file_id", "valid_date").agg(
        F.theta_sketch_agg(F.xxhash64("valid_date", "point_id"), lg_entries).alias("sketch")), "day-sketches")
    copies = stored(sketches.groupBy("file_id").agg(F.theta_union_agg("sketch", lg_entries).alias("sketch")), "sketches")
    days = sketches.select("file_id", "valid_date")
    pairs = days.withColumnRenamed("file_id", "file_a").join(days.withColumnRenamed("file_id", "file_b"), "valid_date").filter(
        "file_a < file_b").select("file_a", "file_b").distinct()
    both = pairs.join(copies.select(F.col("file_id").alias("file_a"), F.col("sketch").alias("a")), "file_a").join(
        copies.select(F.col("file_id").alias("file_b"), F.col("sketch").alias("b")), "file_b")
    size = F.theta_sketch_estimate
    return both.select("file_a", "file_b", size(F.theta_difference("a", "b")).alias("only_a"),
                       size(F.theta_difference("b", "a")).alias("only_b"), size(F.theta_intersection("a", "b")).alias("shared"))
