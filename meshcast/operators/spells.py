"""Spells: stretches of consecutive days on which a condition holds at a point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshcast.functions.dates import strict_date

FROST_BELOW = 0
HEAT_FROM = 35


def consecutive_days(days: DataFrame, keys: list[str], extreme: Column) -> DataFrame:
    """One row per longest stretch of consecutive ``day`` values for equal ``keys``, which hold each day once.

    In such a stretch the day and its rank grow together, so their difference
    names the stretch.  A window holds at most a row per calendar day.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    return (days.withColumn("_stretch", F.date_sub("day", rank)).groupBy(*keys, "_stretch")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("n_days"), extreme.alias("extreme")).drop("_stretch"))


def frost_and_heat(state: DataFrame, frost_below: int = FROST_BELOW, heat_from: int = HEAT_FROM) -> DataFrame:
    """Frost and heat spells of a forecast state (valid_date, lon, lat, min_temp, max_temp)."""
    kinds = F.array(
        F.when(F.col("min_temp") < frost_below, F.struct(F.lit("frost").alias("kind"), F.col("min_temp").alias("t"))),
        F.when(F.col("max_temp") >= heat_from, F.struct(F.lit("heat").alias("kind"), F.col("max_temp").alias("t"))))
    days = state.select("lon", "lat", strict_date(F.col("valid_date")).alias("day"),
                        F.explode(F.array_compact(kinds)).alias("k")).select("lon", "lat", "day", "k.*")
    extreme = F.when(F.col("kind") == "frost", F.min("t")).otherwise(F.max("t"))
    return consecutive_days(days, ["kind", "lon", "lat"], extreme).select(
        "kind", "lon", "lat", "start_date", "end_date", "n_days", "extreme")
