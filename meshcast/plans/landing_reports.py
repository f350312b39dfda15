"""Reports over landed files and the forecast state they imply.  Nothing here writes a table,
except that ``validate_landing`` records rejected runs in a quarantine folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.operators import forecast, landing as lops, reports
from meshcast.session import freeze, scratch_dir
from meshcast.sources.tables import landing_files
from meshcast.sources import quarantine as quarantine_sink


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed .geojson files with their run and the issue and measure their names carry."""
    return lops.scan(landing_files(spark, data_dir))


def validate_landing(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every broken load rule of every landed file; rejected runs are written to a quarantine folder."""
    found = freeze(lops.validate(landing_files(spark, data_dir)))
    quarantine_sink.write_rejected(found, quarantine_dir or scratch_dir(spark, "quarantine"))
    return found.select("run", "file_path", "file_name", "rule", "bad_features")


def read_geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's staging table: one row per feature of every landed file."""
    return lops.features(landing_files(spark, data_dir))


def parse_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw value text, the integer it denotes (or null) and how often it occurs."""
    return reports.measure_values(landing_files(spark, data_dir))


def route_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day and point with each measure's winning value and issue stamp."""
    landing = landing_files(spark, data_dir)
    files = lops.accepted_files(landing)
    routed = forecast.with_stamps(forecast.route_measures(lops.cells(landing, files)), files)
    return routed.select(
        "valid_date", "lon", "lat", "min_temp", "min_temp_stamp", "max_temp", "max_temp_stamp")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per scrape run: files, other rows, features, bad files, accepted or not."""
    landing = landing_files(spark, data_dir)
    return reports.run_summary(landing, lops.file_checks(landing))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file: features, distinct points, null values and repeated points."""
    landing = landing_files(spark, data_dir)
    files = lops.accepted_files(landing)
    return reports.file_profile(files, lops.cells(landing, files))


def point_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact coordinate pair: its id, the delivery that first brought it, and its file count."""
    landing = landing_files(spark, data_dir)
    files = lops.accepted_files(landing)
    return reports.point_first_seen(files, lops.cells(landing, files))


def rows_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applied file of a load from empty tables: dates, points and facts inserted or updated."""
    landing = landing_files(spark, data_dir)
    files = lops.accepted_files(landing)
    cells = lops.cells(landing, files)
    return reports.rows_affected(files, forecast.date_arrivals(files), forecast.first_arrivals(cells))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from issue to landing for every landed file, and its delivery number."""
    return reports.delivery_latency(lops.scan(landing_files(spark, data_dir)))


def late_issue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted files applied after a newer issue for the same day and product."""
    return reports.late_issue_files(lops.accepted_files(landing_files(spark, data_dir)))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names delivered in several accepted runs, and whether their content changed."""
    landing = landing_files(spark, data_dir)
    return reports.redelivery_report(landing, lops.accepted_files(landing))


def latest_issue_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product: the newest accepted issue and when it landed."""
    return reports.latest_issue_per_date(lops.accepted_files(landing_files(spark, data_dir)))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the latest state: coldest minimum, warmest maximum and missing values."""
    landing = landing_files(spark, data_dir)
    return reports.daily_extremes(forecast.latest_state(lops.cells(landing, lops.accepted_files(landing))))


def min_above_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and days of the latest state whose minimum exceeds the maximum."""
    landing = landing_files(spark, data_dir)
    state = forecast.latest_state(lops.cells(landing, lops.accepted_files(landing)))
    return state.filter(F.col("min_temp") > F.col("max_temp"))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point, day and measure: first and last issue, their values and the range of values."""
    landing = landing_files(spark, data_dir)
    cells = lops.cells(landing, lops.accepted_files(landing))
    return reports.forecast_revisions(reports.issue_values(cells))


def lead_time_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute change to the final forecast per measure and lead time."""
    landing = landing_files(spark, data_dir)
    cells = lops.cells(landing, lops.accepted_files(landing))
    issues = reports.issue_values(cells)
    return reports.lead_time_change(issues, reports.forecast_revisions(issues))


def forecast_skill_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute change to the final forecast per one-degree tile, measure and lead time: where forecasts settle late."""
    landing = landing_files(spark, data_dir)
    cells = lops.cells(landing, lops.accepted_files(landing))
    issues = reports.issue_values(cells)
    return reports.forecast_skill_by_tile(issues, reports.forecast_revisions(issues))


def approx_distinct_points_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct coordinate pairs per accepted run."""
    landing = landing_files(spark, data_dir)
    return reports.approx_distinct_points_per_run(lops.cells(landing, lops.accepted_files(landing)))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery delay per product."""
    return reports.approx_latency_quantiles(reports.latencies(lops.scan(landing_files(spark, data_dir))))


def latest_issue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product: points delivered by any issue versus by the newest issue, to spot thinning deliveries."""
    landing = landing_files(spark, data_dir)
    files = lops.accepted_files(landing)
    return reports.latest_issue_coverage(files, lops.cells(landing, files))
