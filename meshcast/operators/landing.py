"""Landed GeoJSON files: names, load rules, accepted runs and feature cells.

Input is a DataFrame shaped like ``schemas.LANDING_FILES`` (one row per
landed file with its parsed features).  A run is the directory a scrape run
wrote; a run holding any file that breaks a load rule is rejected whole.

File-level work (names, rules) runs row by row with array functions, so it
needs no shuffle.  Only the per-run verdict is a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshcast.functions.dates import date_key, strict_date
from meshcast.functions.names import (
    STRICT_NAME_PATTERN, file_name_of, is_counted_name, measure_of, name_part, run_of,
)
from meshcast.functions.values import measure_value
from meshcast.operators.numbering import dense_numbers
from meshcast.session import freeze


def _feature_list() -> Column:
    return F.coalesce(F.col("features"), F.array())


def _bad_geometry(f: Column) -> Column:
    g = f["geometry"]
    coords = g["coordinates"]
    return (g.isNull() | F.coalesce(g["type"] != F.lit("Point"), F.lit(True)) | coords.isNull()
            | (F.coalesce(F.size(coords), F.lit(0)) != 2)
            | F.get(coords, 0).isNull() | F.get(coords, 1).isNull())


def _bad_value(f: Column) -> Column:
    v = f["properties"]["value"]
    return v.isNotNull() & measure_value(v).isNull()


# Two hashes of a file's path, taken once per file: features are grouped and
# joined by them, not by a long text.
FILE_KEY = ["_key_a", "_key_b"]


def _with_file_key(files: DataFrame) -> DataFrame:
    return files.select("*", F.xxhash64("file_path").alias(FILE_KEY[0]),
                        F.xxhash64(F.lit(1), "file_path").alias(FILE_KEY[1]))


def scan(landing: DataFrame) -> DataFrame:
    """One row per landed ``.geojson`` file with its run and the issue its name carries.

    Names that do not match the pattern get null basetime, validtime and
    element; nothing else is checked here.
    """
    name = file_name_of(F.col("file_path"))
    return (landing
            .select("file_path", "landed_at", name.alias("file_name"))
            .filter(is_counted_name(F.col("file_name")))
            .select("file_path", run_of(F.col("file_path")).alias("run"), "file_name",
                    name_part(F.col("file_name"), 1).alias("basetime"),
                    name_part(F.col("file_name"), 2).alias("validtime"),
                    name_part(F.col("file_name"), 3).alias("element"),
                    measure_of(name_part(F.col("file_name"), 3)).alias("measure"),
                    date_key(name_part(F.col("file_name"), 2)).alias("valid_date"),
                    "landed_at"))


def _feature_flags(landing: DataFrame) -> DataFrame:
    """Per file with features: counts of features breaking the geometry and value rules.

    Exploding and counting keeps the check inside generated code; partial
    aggregation leaves one row per file and task before the shuffle.
    """
    f = F.col("f")
    exploded = _with_file_key(landing).select(*FILE_KEY, F.explode("features").alias("f"))
    return (exploded.groupBy(*FILE_KEY)
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.count_if(_bad_geometry(f)).alias("n_bad_geometry"),
                 F.count_if(_bad_value(f)).alias("n_bad_value")))


def _name_ok(name: Column) -> Column:
    return name.rlike(STRICT_NAME_PATTERN) & strict_date(F.substring(name, 16, 8)).isNotNull()


def _body_ok() -> Column:
    return F.coalesce(F.col("doc_type") == F.lit("FeatureCollection"), F.lit(False)) & F.col("unparsed_body").isNull()


def breaks_a_rule() -> Column:
    """Whether a landed file breaks any load rule, from its own row alone, so that it works on streams."""
    broken = F.exists(_feature_list(), lambda f: _bad_geometry(f) | _bad_value(f))
    return ~_name_ok(file_name_of(F.col("file_path"))) | ~_body_ok() | broken


def file_checks(landing: DataFrame) -> DataFrame:
    """Per landed ``.geojson`` file: its name parts, feature count and the outcome of each load rule.

    Columns: file_path, run, file_name, basetime, validtime, element, measure,
    valid_date, landed_at, n_features, name_ok, body_ok, n_bad_geometry,
    n_bad_value, valid.
    """
    name = F.col("file_name")
    counted = (landing
               .withColumn("file_name", file_name_of(F.col("file_path")))
               .filter(is_counted_name(F.col("file_name"))))
    per_file = counted.select(
        "file_path", run_of(F.col("file_path")).alias("run"), "file_name",
        name_part(name, 1).alias("basetime"), name_part(name, 2).alias("validtime"),
        name_part(name, 3).alias("element"), measure_of(name_part(name, 3)).alias("measure"),
        date_key(name_part(name, 2)).alias("valid_date"), "landed_at",
        _name_ok(name).alias("name_ok"), _body_ok().alias("body_ok"))
    # Feature counts come from the same pass as the feature rules, so the
    # feature arrays are read once; per-file columns above skip them.
    flags = _feature_flags(counted.select("file_path", "features"))
    checked = (_with_file_key(per_file).join(flags, FILE_KEY, "left").drop(*FILE_KEY)
               .withColumn("n_features", F.coalesce("n_features", F.lit(0)).cast("long"))
               .withColumn("n_bad_geometry", F.coalesce("n_bad_geometry", F.lit(0)).cast("long"))
               .withColumn("n_bad_value", F.coalesce("n_bad_value", F.lit(0)).cast("long")))
    return checked.withColumn(
        "valid", F.col("name_ok") & F.col("body_ok") & (F.col("n_bad_geometry") == 0) & (F.col("n_bad_value") == 0))


def violations(checks: DataFrame) -> DataFrame:
    """One row per file and broken rule: run, file_path, file_name, rule, bad_features."""
    rules = F.array(
        F.when(~F.col("name_ok"), F.struct(F.lit("bad_name").alias("rule"), F.lit(0).cast("long").alias("n"))),
        F.when(~F.col("body_ok"), F.struct(F.lit("bad_body").alias("rule"), F.lit(0).cast("long").alias("n"))),
        F.when(F.col("n_bad_geometry") > 0,
               F.struct(F.lit("bad_geometry").alias("rule"), F.col("n_bad_geometry").alias("n"))),
        F.when(F.col("n_bad_value") > 0,
               F.struct(F.lit("bad_value").alias("rule"), F.col("n_bad_value").alias("n"))))
    broken = checks.filter(~F.col("valid")).select(
        "run", "file_path", "file_name", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
    return broken.select("run", "file_path", "file_name", F.col("r.rule").alias("rule"),
                         F.col("r.n").alias("bad_features"))


def validate(landing: DataFrame) -> DataFrame:
    """Every broken load rule of every landed ``.geojson`` file."""
    return violations(file_checks(landing))


def run_verdicts(checks: DataFrame) -> DataFrame:
    """Per run with a counted file: run, n_files, n_bad_files, accepted."""
    return (checks.groupBy("run")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(~F.col("valid")).alias("n_bad_files"))
            .withColumn("accepted", F.col("n_bad_files") == 0))


def accepted_files(landing: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Valid files of accepted runs, numbered in the two orders the loader needs.

    ``apply_ord``: the order files are applied and ids are handed out --
    runs in order, then basetime, validtime, element.
    ``issue_ord``: the order that decides which forecast wins -- basetime,
    validtime, element, then run, so a later delivery of an issue wins.

    ``runs``, when given, limits the result to those runs (a column ``run``).
    The result is materialised: it is small (one row per file) and reused.
    """
    checks = file_checks(landing)
    if runs is not None:
        checks = checks.join(runs.select("run").distinct(), "run", "left_semi")
    checks = freeze(checks.drop("name_ok", "body_ok", "n_bad_geometry", "n_bad_value"))
    verdicts = run_verdicts(checks).filter("accepted").select("run")
    files = checks.join(verdicts, "run", "left_semi").drop("valid")
    return number_files(files)


def number_files(files: DataFrame) -> DataFrame:
    """Valid files of accepted runs with apply_ord and issue_ord (from 0); its rows come from a written table."""
    return dense_numbers(files, {"apply_ord": ["run", "basetime", "validtime", "element"],
                                 "issue_ord": ["basetime", "validtime", "element", "run"]}, start=0)


def features(landing: DataFrame) -> DataFrame:
    """One row per feature of every landed file, whatever its name, with raw geometry and value."""
    exploded = landing.select("file_path", F.posexplode("features").alias("feature_pos", "f"))
    coords = F.col("f.geometry.coordinates")
    return exploded.select(
        "file_path", F.col("feature_pos").cast("long").alias("feature_pos"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.when(coords.isNotNull(), F.size(coords)).alias("n_coords"),
        F.get(coords, 0).alias("lon"), F.get(coords, 1).alias("lat"),
        F.col("f.properties.value").alias("value_text"))


# Feature positions occupy the low 32 bits of an ordering key; the file's
# ordinal the high bits.  Both keys are plain longs, so the aggregates that
# use them stay hash-based.
POS_BITS = 32


def cells(landing: DataFrame, files: DataFrame) -> DataFrame:
    """One forecast cell per feature of an accepted file.

    Columns: file_path, run, file_name, basetime, validtime, element, measure,
    valid_date, feature_pos, lon, lat, value, stamp, win_key, arrival_key.
    ``win_key`` orders competing cells of one (day, point, measure): greater
    stamp, then later run, then later feature.  ``arrival_key`` orders first
    arrivals: runs in order, then basetime, validtime, element, feature.
    """
    meta = files.select("file_path", "run", "file_name", "basetime", "validtime", "element", "measure",
                        "valid_date", "apply_ord", "issue_ord")
    # Features become narrow rows before the join, so that whichever join the
    # planner picks for the per-file table, no feature array is ever moved.
    exploded = _with_file_key(landing).select(*FILE_KEY, F.posexplode("features").alias("feature_pos", "f"))
    narrow = exploded.select(
        *FILE_KEY, F.col("feature_pos").cast("long").alias("feature_pos"),
        F.get(F.col("f.geometry.coordinates"), 0).alias("lon"),
        F.get(F.col("f.geometry.coordinates"), 1).alias("lat"),
        # Accepted files hold only null or whole-number texts, so a numeric
        # cast is exact here and cheaper than the full text rule.  Texts of
        # other files may come by before the join drops them.
        F.col("f.properties.value").try_cast("double").try_cast("int").alias("value"))
    pos = F.col("feature_pos")
    return narrow.join(_with_file_key(meta), FILE_KEY).select(
        "file_path", "run", "file_name", "basetime", "validtime", "element", "measure", "valid_date",
        "feature_pos", "lon", "lat", "value",
        F.concat("basetime", "validtime").alias("stamp"),
        (F.shiftleft(F.col("issue_ord"), POS_BITS) + pos).alias("win_key"),
        (F.shiftleft(F.col("apply_ord"), POS_BITS) + pos).alias("arrival_key"))
