"""Reports over the forecast state built from accepted landing runs (nothing is written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshcast.operators import forecast, landing as lops, spells
from meshcast.sources.tables import landing_files


def latest_forecast_per_point_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest minimum and maximum per point and day from all accepted runs."""
    landing = landing_files(spark, data_dir)
    return forecast.latest_state(lops.cells(landing, lops.accepted_files(landing)))


def ingest_arrival_order_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state a loader reaches that lets each file overwrite its measure unconditionally in listing order.

    Files are listed by path (runs in order, then names), so the last file
    listed wins whatever its issue; compare with the issue-ordered state to
    see where late files change the answer.
    """
    landing = landing_files(spark, data_dir)
    files = lops.accepted_files(landing).withColumn("issue_ord", F.col("apply_ord"))
    return forecast.latest_state(lops.cells(landing, files))


def frost_heat_spells(spark: SparkSession, data_dir: str, frost_below: int = spells.FROST_BELOW,
                      heat_from: int = spells.HEAT_FROM) -> DataFrame:
    """Per point, the stretches of consecutive days that stay freezing or very hot in the latest forecast."""
    landing = landing_files(spark, data_dir)
    state = forecast.route_measures(lops.cells(landing, lops.accepted_files(landing)))
    return spells.frost_and_heat(state, frost_below, heat_from)
