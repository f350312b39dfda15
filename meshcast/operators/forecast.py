"""The forecast state: winning cells, first-arrival ids and the latest value per day and point.

Rules (the same whether files are applied one by one or all at once):

* per (valid_date, lon, lat, measure) the cell with the greatest stamp
  (basetime then validtime) wins; ties go to the later run, then to the
  later feature in the file;
* a winning null is kept: a delivered null erases, an absent cell does not;
* dates and points are numbered 1, 2, ... by first arrival.

Winners come from one hash aggregate keyed by (valid_date, lon, lat) that
picks, per measure, the value with the greatest ``win_key``; partial
aggregation on the map side shrinks re-delivered files before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshcast.operators.landing import POS_BITS
from meshcast.operators.numbering import dense_number
from meshcast.session import freeze

# Measure columns and the elements that feed them.
MEASURES = ("min_temp", "max_temp")


def route_measures(cells: DataFrame, measures=MEASURES) -> DataFrame:
    """Pivot cells to one row per (valid_date, lon, lat) with each measure's winning value.

    Columns: valid_date, lon, lat, arrival_key (the first arrival among the
    row's cells), then ``<m>`` and ``<m>_key`` (the winning cell's ordering
    key) for every measure ``m``.  A measure without cells has null value
    and key.  Two small aggregates per measure keep the hash map narrow.
    """
    aggs = []
    for m in measures:
        key = F.when(F.col("measure") == F.lit(m), F.col("win_key"))
        aggs += [F.max(key).alias(f"{m}_key"), F.max_by("value", key).alias(m)]
    aggs.append(F.min("arrival_key").alias("arrival_key"))
    routed = cells.groupBy("valid_date", "lon", "lat").agg(*aggs)
    return routed.select("valid_date", "lon", "lat", "arrival_key",
                         *[c for m in measures for c in (m, f"{m}_key")])


def with_stamps(routed: DataFrame, files: DataFrame, measures=MEASURES) -> DataFrame:
    """Add ``<m>_stamp`` (basetime followed by validtime of the winning file) from the winning key.

    The high bits of a winning key are the file's issue_ord, so the stamp
    comes from the per-file table.
    """
    stamps = files.select("issue_ord", F.concat("basetime", "validtime").alias("_stamp"))
    out = routed
    for m in measures:
        s = stamps.select(F.col("issue_ord").alias(f"_{m}_ord"), F.col("_stamp").alias(f"{m}_stamp"))
        out = (out.withColumn(f"_{m}_ord", F.shiftright(f"{m}_key", POS_BITS))
               .join(s, f"_{m}_ord", "left").drop(f"_{m}_ord"))
    return out


def first_arrivals(cells: DataFrame) -> DataFrame:
    """Per exact (lon, lat): the arrival key of its first feature (a hash aggregate on a long)."""
    return cells.groupBy("lon", "lat").agg(F.min("arrival_key").alias("arrival_key"))


def with_first_file(df: DataFrame, files: DataFrame, ord_col: str) -> DataFrame:
    """Add first_run and first_file: the accepted file whose apply_ord is ``ord_col``."""
    names = files.select(F.col("apply_ord").alias("_first_ord"), F.col("run").alias("first_run"),
                         F.col("file_name").alias("first_file"))
    return df.join(names, df[ord_col] == names["_first_ord"], "left").drop("_first_ord")


def date_arrivals(files: DataFrame) -> DataFrame:
    """Per valid_date named by an accepted file: the apply_ord of its first file (files without features count)."""
    return files.groupBy("valid_date").agg(F.min("apply_ord").alias("apply_ord"))


def latest_state(cells: DataFrame, points: DataFrame | None = None, measures=MEASURES) -> DataFrame:
    """valid_date, point_id, lon, lat and each measure's winning value.

    Without ``points``, ids are numbered from the routed rows themselves:
    the first arrival of a pair is the least first arrival over its days,
    so the cells are aggregated once.
    """
    routed = route_measures(cells, measures)
    if points is None:
        routed = freeze(routed)
        points = dense_number(first_arrivals(routed), ["arrival_key"], "point_id")
    ids = points.select("lon", "lat", F.col("point_id").cast("int").alias("point_id"))
    return routed.join(ids, ["lon", "lat"]).select("valid_date", "point_id", "lon", "lat", *measures)
