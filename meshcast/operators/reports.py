"""Aggregations over landed files and cells used by the delivery and forecast reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshcast.functions.dates import epoch_seconds_utc, strict_date
from meshcast.functions.names import file_name_of, is_counted_name, run_of
from meshcast.functions.values import measure_value
from meshcast.operators.forecast import with_first_file
from meshcast.operators.landing import POS_BITS, features
from meshcast.operators.numbering import dense_number, rank_within
from meshcast.session import freeze


def measure_values(landing: DataFrame) -> DataFrame:
    """Each distinct non-null value text with the integer it denotes and how often it occurs."""
    texts = (features(landing).filter(F.col("value_text").isNotNull())
             .groupBy("value_text").agg(F.count(F.lit(1)).alias("occurrences")))
    return texts.select("value_text", measure_value(F.col("value_text")).alias("value_int"),
                        measure_value(F.col("value_text")).isNotNull().alias("is_valid"), "occurrences")


def run_summary(landing: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per run holding any landed row: counted files, other rows, features, bad files, verdict."""
    every = landing.select(run_of(F.col("file_path")).alias("run"),
                           is_counted_name(file_name_of(F.col("file_path"))).alias("counted"), "landed_at")
    spans = (every.groupBy("run")
             .agg(F.count_if(~F.col("counted")).alias("n_other"),
                  F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")))
    counted = (checks.groupBy("run")
               .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_features").alias("n_features"),
                    F.count_if(~F.col("valid")).alias("n_bad_files")))
    out = spans.join(counted, "run", "left")
    return out.select(
        "run", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"), F.col("n_other").cast("long"),
        F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
        F.coalesce("n_bad_files", F.lit(0)).cast("long").alias("n_bad_files"),
        (F.coalesce("n_bad_files", F.lit(0)) == 0).alias("accepted"), "first_landed_at", "last_landed_at")


def file_profile(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per accepted file: features, distinct exact points, null values and repeated points."""
    per_point = (cells.groupBy("file_path", "lon", "lat")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("nulls")))
    per_file = (per_point.groupBy("file_path")
                .agg(F.sum("n").alias("n_features"), F.count(F.lit(1)).alias("n_points"),
                     F.sum("nulls").alias("n_null_values")))
    out = files.select("file_path").join(per_file, "file_path", "left")
    return out.select(
        "file_path", F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_null_values", F.lit(0)).cast("long").alias("n_null_values"),
        (F.coalesce("n_features", F.lit(0)) - F.coalesce("n_points", F.lit(0))).cast("long").alias("n_repeated"))


def point_first_seen(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per exact pair: its first-arrival id, the file that first brought it, and how many files carry it.

    One pass over the cells: per (pair, file) the first arrival, then per
    pair the least of those and the number of files.
    """
    per_file = (cells.groupBy("lon", "lat", F.shiftright("arrival_key", POS_BITS).alias("_file"))
                .agg(F.min("arrival_key").alias("arrival_key")))
    per_pair = freeze(per_file.groupBy("lon", "lat").agg(F.min("arrival_key").alias("arrival_key"),
                                                          F.count(F.lit(1)).alias("n_files")))
    numbered = dense_number(per_pair, ["arrival_key"], "point_id")
    located = with_first_file(numbered.withColumn("_ord", F.shiftright("arrival_key", POS_BITS)), files, "_ord")
    return located.select("lon", "lat", F.col("point_id").cast("int").alias("point_id"),
                          F.col("first_run"), F.col("first_file").alias("first_file_name"), "n_files")


def rows_affected(files: DataFrame, dates: DataFrame, points: DataFrame) -> DataFrame:
    """Per applied file, the dates and points it added first and the facts it wrote.

    ``dates`` carries ``apply_ord`` of each day's first file; ``points``
    carries ``arrival_key`` of each pair's first feature.
    """
    new_dates = dates.groupBy(F.col("apply_ord").alias("_ord")).agg(F.count(F.lit(1)).alias("_d"))
    new_points = (points.groupBy(F.shiftright("arrival_key", POS_BITS).alias("_ord"))
                  .agg(F.count(F.lit(1)).alias("_p")))
    out = (files.join(new_dates, files["apply_ord"] == new_dates["_ord"], "left").drop("_ord")
           .join(new_points, files["apply_ord"] == new_points["_ord"], "left").drop("_ord"))
    return out.select("run", "file_name", F.coalesce("_d", F.lit(0)).cast("long").alias("dates_inserted"),
                      F.coalesce("_p", F.lit(0)).cast("long").alias("points_inserted"),
                      F.col("n_features").cast("long").alias("facts_upserted"))


def latencies(scanned: DataFrame) -> DataFrame:
    """Seconds from issue to landing of every file whose basetime is a real time."""
    base = epoch_seconds_utc(F.col("basetime"))
    return scanned.filter(F.col("basetime").isNotNull() & base.isNotNull()).select(
        "file_path", "file_name", "element", "landed_at",
        F.floor((F.unix_micros("landed_at") - base * 1_000_000) / 1_000_000).cast("long").alias("latency_seconds"))


def delivery_latency(scanned: DataFrame) -> DataFrame:
    """Seconds from issue to landing per file, and which delivery of its name each file was."""
    ranked = rank_within(latencies(scanned), ["file_name"], ["landed_at", "file_path"], "delivery_no")
    return ranked.select("file_path", "file_name", "element", "latency_seconds",
                         F.col("delivery_no").cast("int").alias("delivery_no"))


def first_runs(files: DataFrame) -> DataFrame:
    """The run that first delivered each issue: validtime, element, basetime, run."""
    return files.groupBy("validtime", "element", "basetime").agg(F.min("run").alias("run"))


def late_issue_files(files: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Accepted files applied after a file of a newer issue for the same validtime and element.

    Files apply run by run, and inside a run an older issue comes first, so
    only earlier runs can hold a newer issue.  Re-deliveries of an issue
    collapse to its first run, so a group holds the few issues that forecast
    one day, however often each was delivered.  ``delivered`` names all
    issues known so far when ``files`` is only a part.
    """
    first = first_runs(files if delivered is None else delivered)
    issues = first.groupBy("validtime", "element").agg(F.collect_list(F.struct("run", "basetime")).alias("issues"))
    earlier = F.filter("issues", lambda i: i["run"] < F.col("run"))
    newest = F.array_max(F.transform(earlier, lambda i: i["basetime"]))
    out = files.join(issues, ["validtime", "element"]).withColumn("newer_basetime", newest)
    return (out.filter(F.col("newer_basetime") > F.col("basetime"))
            .select("file_path", "file_name", "basetime", "newer_basetime"))


def content_digest(features_col: str = "features"):
    """SHA-256 of a file's ordered features: geometry type, coordinates and value text of each.

    They are hashed as JSON with null fields kept, so features without a
    geometry or value count too, and it makes no difference whether a value
    or the whole object around it is null.
    """
    parts = F.transform(F.coalesce(features_col, F.array()), lambda f: F.struct(
        f["geometry"]["type"].alias("t"), f["geometry"]["coordinates"].alias("c"), f["properties"]["value"].alias("v")))
    return F.sha2(F.to_json(parts, {"ignoreNullFields": "false"}), 256)


def redelivery_report(landing: DataFrame, files: DataFrame) -> DataFrame:
    """File names delivered in more than one accepted run, with how many distinct contents they had.

    Every landed file is hashed where it is read, so that digests and never
    features move to the join with the repeated names.
    """
    repeated = (files.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("deliveries"), F.min("run").alias("first_run"),
                     F.max("run").alias("last_run")).filter("first_run < last_run"))
    paths = files.select("file_path", "file_name").join(repeated.select("file_name"), "file_name", "left_semi")
    digests = landing.select("file_path", content_digest().alias("digest")).join(paths, "file_path")
    contents = digests.groupBy("file_name").agg(F.count_distinct("digest").alias("distinct_contents"))
    return repeated.join(contents, "file_name").select(
        "file_name", "deliveries", "distinct_contents", "first_run", "last_run")


def latest_issue_per_date(files: DataFrame) -> DataFrame:
    """Per day and product: newest delivered issue, number of issues, and when the newest landed."""
    out = (files.groupBy("valid_date", "element")
           .agg(F.max("basetime").alias("latest_basetime"), F.count_distinct("basetime").alias("n_issues"),
                F.max(F.struct("basetime", "landed_at")).alias("_m")))
    return out.select("valid_date", "element", "latest_basetime", "n_issues",
                      F.col("_m.landed_at").alias("latest_landed_at"))


def daily_extremes(state: DataFrame) -> DataFrame:
    """Per day of the latest state: points, coldest minimum, warmest maximum, missing measures."""
    return (state.groupBy("valid_date")
            .agg(F.count(F.lit(1)).alias("n_points"), F.min("min_temp").alias("coldest"),
                 F.max("max_temp").alias("warmest"),
                 F.count_if(F.col("min_temp").isNull()).alias("n_min_null"),
                 F.count_if(F.col("max_temp").isNull()).alias("n_max_null")))


def issue_values(cells: DataFrame) -> DataFrame:
    """The winning value per (valid_date, lon, lat, measure) and issue basetime.

    Accepted names carry a 14-digit basetime, so it groups as a number
    (a narrower hash key) and prints back with its leading zeros.
    """
    grouped = (cells.groupBy("valid_date", "lon", "lat", "measure", F.col("basetime").cast("long").alias("_b"))
               .agg(F.max_by("value", "win_key").alias("value")))
    return grouped.select("valid_date", "lon", "lat", "measure",
                          F.lpad(F.col("_b").cast("string"), 14, "0").alias("basetime"), "value")


def forecast_revisions(issues: DataFrame) -> DataFrame:
    """How each forecast cell moved across the issues that covered it."""
    b = F.col("basetime").cast("long")
    out = (issues.groupBy("valid_date", "lon", "lat", "measure")
           .agg(F.count(F.lit(1)).alias("n_issues"), F.min(b).alias("_first"), F.max(b).alias("_last"),
                F.min_by("value", b).alias("first_value"), F.max_by("value", b).alias("last_value"),
                F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    return out.select("valid_date", "lon", "lat", "measure", "n_issues",
                      F.lpad(F.col("_first").cast("string"), 14, "0").alias("first_basetime"),
                      F.lpad(F.col("_last").cast("string"), 14, "0").alias("last_basetime"),
                      "first_value", "last_value", "min_value", "max_value")


def _mean_change(issues: DataFrame, revisions: DataFrame, *groups: Column) -> DataFrame:
    """Mean absolute distance of issue values from the final forecast, per group and lead time in days."""
    final = revisions.select("valid_date", "lon", "lat", "measure", "last_value")
    pairs = (issues.join(final, ["valid_date", "lon", "lat", "measure"])
             .filter(F.col("value").isNotNull() & F.col("last_value").isNotNull()))
    lead = F.datediff(strict_date(F.col("valid_date")), strict_date(F.substring("basetime", 1, 8)))
    return (pairs.groupBy(*groups, "measure", lead.alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.avg(F.abs(F.col("value") - F.col("last_value")).cast("double")).alias("mean_abs_change")))


def lead_time_change(issues: DataFrame, revisions: DataFrame) -> DataFrame:
    """How far forecasts still moved, per measure and lead time."""
    return _mean_change(issues, revisions)


def forecast_skill_by_tile(issues: DataFrame, revisions: DataFrame) -> DataFrame:
    """How far forecasts still moved, per one-degree tile, measure and lead time."""
    return _mean_change(issues, revisions, F.floor("lon").cast("int").alias("tile_lon"),
                        F.floor("lat").cast("int").alias("tile_lat"))


def approx_distinct_points_per_run(cells: DataFrame, exact_below: int = 1000, lg_k: int = 14) -> DataFrame:
    """Estimated distinct exact pairs per accepted run, exact for small runs.

    A DataSketches HLL sketch (2^14 buckets, under 1% relative error) gives
    the estimate; runs estimated under ``exact_below`` are recounted
    exactly, which touches only their few distinct pairs.
    """
    # A 64-bit hash of the exact pair feeds the sketch; collisions are negligible next to its error.
    pair = F.xxhash64("lon", "lat")
    est = cells.groupBy("run").agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("approx_points"))
    small = est.filter(F.col("approx_points") < exact_below).select("run")
    exact = (cells.join(small, "run", "left_semi").groupBy("run", "lon", "lat").agg(F.lit(1).alias("_one"))
             .groupBy("run").agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, "run", "left")
    return out.select("run", F.coalesce("_exact", "approx_points").cast("long").alias("approx_points"))


def approx_latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery delay per product, with exact row counts."""
    q = F.percentile_approx("latency_seconds", [0.5, 0.9, 0.99], accuracy)
    out = (latency.filter(F.col("element").isNotNull()).groupBy("element")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("element", "n", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def latest_issue_coverage(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (valid_date, element): points any accepted issue delivered, points the newest issue delivered, and the gap.

    The newest issue is the greatest basetime among accepted files of that
    day and product; all its deliveries count.
    """
    newest = files.groupBy("valid_date", "element").agg(F.max("basetime").alias("latest_basetime"))
    pts = cells.select("valid_date", "element", "basetime", "lon", "lat").join(newest, ["valid_date", "element"])
    per_point = (pts.groupBy("valid_date", "element", "lon", "lat")
                 .agg(F.max((F.col("basetime") == F.col("latest_basetime")).cast("int")).alias("_in_latest")))
    counts = (per_point.groupBy("valid_date", "element")
              .agg(F.count(F.lit(1)).alias("n_points_any"), F.sum("_in_latest").cast("long").alias("n_points_latest")))
    out = newest.join(counts, ["valid_date", "element"], "left")
    return out.select("valid_date", "element", "latest_basetime",
                      F.coalesce("n_points_any", F.lit(0)).cast("long").alias("n_points_any"),
                      F.coalesce("n_points_latest", F.lit(0)).cast("long").alias("n_points_latest"),
                      (F.coalesce("n_points_any", F.lit(0)) - F.coalesce("n_points_latest", F.lit(0)))
                      .cast("long").alias("n_missing"))
