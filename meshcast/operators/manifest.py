"""Manifest fetches: which forecast issues were announced, and the downloads they imply.

A fetch is the set of ``target_times`` rows sharing one ``fetched_at``; an
entry names an issue (basetime, validtime) and the products it offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshcast.functions.names import MEASURE_ELEMENTS
from meshcast.functions.urls import fetch_url, landing_name
from meshcast.operators.numbering import dense_number


def latest_fetch(manifest: DataFrame) -> DataFrame:
    """Entries of the most recent fetch, exact repeats collapsed, elements exactly as stored."""
    newest = manifest.agg(F.max("fetched_at").alias("fetched_at"))
    # One-row side of an equi-join: bounded, so broadcast.
    rows = manifest.join(F.broadcast(newest), "fetched_at", "left_semi")
    return rows.select("basetime", "validtime", "elements").distinct()


def announced_elements(manifest: DataFrame, elements=None) -> DataFrame:
    """One row per entry and distinct element it lists (optionally only ``elements``).

    Entries with a null basetime or validtime, or null or empty lists, give nothing.
    """
    listed = F.array_distinct(F.col("elements"))
    if elements is not None:
        listed = F.array_intersect(listed, F.array(*[F.lit(e) for e in elements]))
    return (manifest.filter(F.col("basetime").isNotNull() & F.col("validtime").isNotNull())
            .select("fetched_at", "basetime", "validtime", F.explode(listed).alias("element"))
            .filter(F.col("element").isNotNull()))


def select_element_issues(manifest: DataFrame, elements=MEASURE_ELEMENTS) -> DataFrame:
    """Distinct (basetime, validtime, element) offering a wanted product, first fetch and fetch count."""
    return (announced_elements(manifest, elements)
            .groupBy("basetime", "validtime", "element")
            .agg(F.min("fetched_at").alias("first_fetched_at"), F.count_distinct("fetched_at").alias("fetches")))


def plan_fetches(issues: DataFrame, base_url: str, *more: str) -> DataFrame:
    """The download of each wanted issue: its source URL and landing file name, and columns to keep.

    Nothing is fetched.
    """
    b, v, e = F.col("basetime"), F.col("validtime"), F.col("element")
    return issues.select("basetime", "validtime", "element", fetch_url(base_url, b, v, e).alias("url"),
                         landing_name(b, v, e).alias("file_name"), *more)


def element_catalog(manifest: DataFrame) -> DataFrame:
    """Per announced product: issues and fetches that list it, and the basetime span."""
    listed = announced_elements(manifest)
    issues = listed.select("element", "basetime", "validtime").distinct().groupBy("element") \
        .agg(F.count(F.lit(1)).alias("n_issues"))
    fetches = (listed.groupBy("element")
               .agg(F.count_distinct("fetched_at").alias("n_fetches"),
                    F.min("basetime").alias("first_basetime"), F.max("basetime").alias("last_basetime")))
    return issues.join(fetches, "element").select("element", "n_issues", "n_fetches", "first_basetime",
                                                  "last_basetime")


def stale_spells(manifest: DataFrame) -> DataFrame:
    """Maximal runs of consecutive fetches that announced exactly the same set of issues.

    Fetches are numbered in time order; each fetch is compared with the one
    before it by joining their (basetime, validtime) sets, and spells are
    cut where the sets differ.  Every step is a join or an aggregate, so no
    fetch sequence is ever held by one task.
    """
    pairs = (manifest.filter(F.col("basetime").isNotNull() & F.col("validtime").isNotNull())
             .select("fetched_at", "basetime", "validtime").distinct())
    sizes = pairs.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("n_entries"))
    fetches = (manifest.select("fetched_at").distinct().join(sizes, "fetched_at", "left")
               .withColumn("n_entries", F.coalesce("n_entries", F.lit(0)).cast("long")))
    fetches = dense_number(fetches, ["fetched_at"], "idx")
    indexed = pairs.join(fetches.select("fetched_at", "idx"), "fetched_at")
    prev = indexed.select((F.col("idx") + 1).alias("idx"), "basetime", "validtime")
    matches = indexed.join(prev, ["idx", "basetime", "validtime"]).groupBy("idx").agg(
        F.count(F.lit(1)).alias("matches"))
    before = fetches.select((F.col("idx") + 1).alias("idx"), F.col("n_entries").alias("prev_entries"))
    compared = (fetches.join(before, "idx", "left").join(matches, "idx", "left")
                .withColumn("matches", F.coalesce("matches", F.lit(0))))
    same = (F.col("prev_entries").isNotNull() & (F.col("prev_entries") == F.col("n_entries"))
            & (F.col("matches") == F.col("n_entries")))
    starts = compared.filter(~same).select(F.col("idx").alias("start_idx"), "fetched_at", "n_entries")
    starts = dense_number(starts, ["start_idx"], "k")
    following = starts.select((F.col("k") - 1).alias("k"), F.col("start_idx").alias("next_start"))
    last_idx = fetches.agg(F.max("idx").alias("last_idx"))
    spells = (starts.join(following, "k", "left").join(F.broadcast(last_idx), how="left")
              .withColumn("end_idx", F.coalesce(F.col("next_start") - 1, F.col("last_idx"))))
    ends = fetches.select(F.col("idx").alias("end_idx"), F.col("fetched_at").alias("end_at"))
    return spells.join(ends, "end_idx").select(
        F.col("fetched_at").alias("start_at"), "end_at",
        (F.col("end_idx") - F.col("start_idx") + 1).cast("long").alias("fetches"), "n_entries")


def issue_completeness(manifest: DataFrame, files: DataFrame, elements=MEASURE_ELEMENTS) -> DataFrame:
    """Per announced issue: whether each temperature product was listed and whether it landed."""
    lo, hi = elements
    issues = (manifest.filter(F.col("basetime").isNotNull() & F.col("validtime").isNotNull())
              .groupBy("basetime", "validtime")
              .agg(F.coalesce(F.bool_or(F.array_contains("elements", lo)), F.lit(False)).alias("min_listed"),
                   F.coalesce(F.bool_or(F.array_contains("elements", hi)), F.lit(False)).alias("max_listed")))
    landed = (files.groupBy("basetime", "validtime")
              .agg(F.bool_or(F.col("element") == lo).alias("min_landed"),
                   F.bool_or(F.col("element") == hi).alias("max_landed")))
    out = issues.join(landed, ["basetime", "validtime"], "left")
    return out.select("basetime", "validtime", "min_listed", "max_listed",
                      F.coalesce("min_landed", F.lit(False)).alias("min_landed"),
                      F.coalesce("max_landed", F.lit(False)).alias("max_landed"))


def missing_fetches(issues: DataFrame, files: DataFrame, base_url: str) -> DataFrame:
    """Planned downloads whose name never arrived as a valid file of an accepted run."""
    plan = plan_fetches(issues, base_url, "first_fetched_at")
    arrived = files.select("file_name").distinct()
    return plan.join(arrived, "file_name", "left_anti").select(
        "basetime", "validtime", "element", "file_name", "url", "first_fetched_at")
