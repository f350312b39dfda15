"""Reports over fetched manifests (``target_times``) and the downloads they plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshcast.operators import landing as lops, manifest as mops
from meshcast.sources.tables import landing_files, target_times

# Source the scraper downloads from; a parameter of the jobs that build URLs.
DEFAULT_BASE_URL = "https://forecast.example/wdist"


def read_latest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest as last fetched: entries of the newest fetch, exact repeats collapsed."""
    return mops.latest_fetch(target_times(spark, data_dir))


def select_element_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct issues offering the minimum or maximum temperature product."""
    return mops.select_element_issues(target_times(spark, data_dir))


def plan_fetches(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One download per wanted issue and product: URL and landing file name."""
    return mops.plan_fetches(mops.select_element_issues(target_times(spark, data_dir)), base_url)


def element_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products the manifests announce, for how many issues and fetches, over which period."""
    return mops.element_catalog(target_times(spark, data_dir))


def manifest_stale_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of consecutive fetches announcing exactly the same issues."""
    return mops.stale_spells(target_times(spark, data_dir))


def issue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per announced issue: products listed and products delivered in accepted runs."""
    files = lops.accepted_files(landing_files(spark, data_dir))
    return mops.issue_completeness(target_times(spark, data_dir), files)


def missing_fetches(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Planned downloads that never arrived as an accepted file."""
    issues = mops.select_element_issues(target_times(spark, data_dir))
    files = lops.accepted_files(landing_files(spark, data_dir))
    return mops.missing_fetches(issues, files, base_url)
