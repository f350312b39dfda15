"""Reports over archived copies of the star schema (nothing is written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.functions.dates import strict_date
from meshcast.functions.geometry import point_wkt
from meshcast.operators import archive as aops, copies
from meshcast.sources.tables import archive, read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = read_table(spark, data_dir, "archive_dates")
    temperature = read_table(spark, data_dir, "archive_temperature")
    return aops.denormalize(dates, temperature)


def denormalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each copy's facts as flat records with the copy number and the date text."""
    return _records(spark, data_dir)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, point) keys that more than one archived record claims."""
    return aops.find_duplicates(aops.dated(_records(spark, data_dir)))


def find_duplicate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal per-date duplicate check: dates carried by more than one record."""
    return aops.find_duplicates(aops.dated(_records(spark, data_dir)), ["at_date"])


def sample_duplicate_dates(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` dates the literal duplicate check flags (a quick look; which ones is open)."""
    return find_duplicate_dates(spark, data_dir).select("at_date").limit(n)


def pick_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per date and point, the whole record of the lowest-numbered copy."""
    return aops.pick_first_per_key(aops.dated(_records(spark, data_dir)))


def pick_first_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal dedup: one record per date from the lowest copy, lowest point id."""
    return aops.pick_first_per_date(aops.dated(_records(spark, data_dir)))


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct key counts before and after deduplication."""
    records = aops.dated(_records(spark, data_dir))
    return aops.key_counts(records, "before").unionByName(
        aops.key_counts(aops.pick_first_per_key(records), "after"))


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` deduplicated records by (date, point), date typed."""
    firsts = aops.pick_first_per_key(aops.dated(_records(spark, data_dir)))
    # A date text that is not a real day becomes null (and sorts last) instead of failing the query.
    typed = firsts.select(strict_date(F.col("at_date")).alias("at_date"), "point_id", "min_temp", "max_temp")
    return typed.orderBy(F.asc_nulls_last("at_date"), F.asc_nulls_last("point_id")).limit(n)


def union_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All copies' points with exact repeats removed."""
    return aops.union_points(read_table(spark, data_dir, "archive_points"))


def profile_point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest id, row count and distinct ids of the merged points."""
    return aops.profile_ids(union_points(spark, data_dir))


def check_point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids mapped to several coordinate pairs, and pairs stored under several ids."""
    return aops.conflicting_points(read_table(spark, data_dir, "archive_points"))


def points_as_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged points with their geometry as well-known text."""
    return union_points(spark, data_dir).select("point_id", point_wkt(F.col("lon"), F.col("lat")).alias("wkt"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per copy and rule: rows that break the schema's keys, uniqueness and foreign keys."""
    return aops.check_constraints(*archive(spark, data_dir))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per copy: days, points, facts and missing measures."""
    return aops.coverage(*archive(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str, copy_a: int | None = None,
                  copy_b: int | None = None) -> DataFrame:
    """Facts added, removed or changed between two copies (default: the two lowest file_ids)."""
    dates, _, temperature = archive(spark, data_dir)
    if copy_a is None or copy_b is None:
        ids = [r[0] for r in aops.copy_ids(dates, temperature).orderBy("file_id").limit(2).collect()]
        copy_a = ids[0] if copy_a is None else copy_a
        copy_b = (ids[1] if len(ids) > 1 else ids[0]) if copy_b is None else copy_b
    return aops.snapshot_diff(dates, temperature, copy_a, copy_b)


def parse_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived date text as a typed date with year, month and day."""
    return aops.parse_valid_dates(read_table(spark, data_dir, "archive_dates"))


def approx_key_profile(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Exact record count and estimated distinct (date, point) keys, to size a dedup.

    A DataSketches HLL sketch with 2^16 buckets (about 0.4% relative error)
    merges per partition, so only small binary sketches cross the network.
    """
    records = aops.dated(_records(spark, data_dir))
    key = F.concat_ws("|", "at_date", F.col("point_id").cast("string"))
    sketch = F.hll_sketch_agg(key, lg_k)
    return records.agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(sketch).alias("approx_keys"))


def near_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coordinate pairs within 1e-5 degrees of each other in both lon and lat."""
    from meshcast.operators.proximity import near_pairs
    return near_pairs(read_table(spark, data_dir, "archive_points"))


def cluster_near_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coordinates grouped into chains of near-equal pairs, with one canonical pair each."""
    from meshcast.operators.proximity import clusters
    return clusters(read_table(spark, data_dir, "archive_points"))


def changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which days each archived copy changed since the copy before it, and how many facts."""
    return copies.changed_days(read_table(spark, data_dir, "archive_dates"),
                               read_table(spark, data_dir, "archive_temperature"))


def copy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated keys that any two archived copies share, and those that only one of them holds."""
    return copies.overlap(read_table(spark, data_dir, "archive_dates"), read_table(spark, data_dir, "archive_temperature"))
