"""Forecasts against what stations measured: pairs of both, error statistics and a learned correction.

A station is an exact coordinate pair; it is compared with every forecast
point at most ``radius`` degrees away in longitude and latitude.  Stations are
few next to forecast cells, so the cells are cut down to those near a station
before anything is grouped.

The correction has two parts, both learned from earlier days.  Earlier issues
for the same point and day hold information that the newest lacks, so a
forecast moves towards their mean by a share learned per measure and lead
time.  What then remains at each station on average is its offset; stations
with few pairs lean on the average of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshcast.functions.dates import strict_date
from meshcast.operators.reports import issue_values
from meshcast.session import stored

RADIUS = 0.01
LEAN = 20  # an offset from this many pairs counts half
STATION = ["station_lon", "station_lat"]


def counted_reports(observations: DataFrame) -> DataFrame:
    """The last report per station and day, one row per measure that it holds a number for.

    Columns: station_lon, station_lat, valid_date, measure, measured.
    """
    last = F.max_by(F.struct("min_temp", "max_temp"), F.struct("reported_at", "report_id"))
    days = observations.groupBy(F.col("lon").alias("station_lon"), F.col("lat").alias("station_lat"),
                                F.col("observed_on").alias("valid_date")).agg(last.alias("r"))
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"r.{m}").alias("measured"))
                                   for m in ("min_temp", "max_temp")]))
    rows = days.select(*STATION, "valid_date", measures.alias("m")).select(*STATION, "valid_date", "m.*")
    return rows.filter(F.col("measured").isNotNull() & ~F.isnan("measured"))


def issues_near_stations(cells: DataFrame, stations: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Every issue's value at the points near a station, once per station in reach.

    ``stations`` has lon and lat.  Columns: station_lon, station_lat, lon,
    lat, valid_date, measure, basetime, value, lead_days (null when the issue
    has no real date) and earlier (mean of the earlier issues' values).
    """
    width, reach = max(4 * radius, 1e-6), 1.01 * radius + 1e-9  # a little wide; the exact test follows

    def square(c: Column) -> Column:
        return F.floor(c / width)

    def squares(c: str) -> Column:
        return F.explode(F.sequence(square(F.col(c) - reach), square(F.col(c) + reach)))

    around = stored(stations.select(F.col("lon").alias("station_lon"), F.col("lat").alias("station_lat")).distinct()
                    .select(*STATION, squares("station_lon").alias("sx")).select("*", squares("station_lat").alias("sy")),
                    "stations")
    placed = cells.select("*", square(F.col("lon")).alias("sx"), square(F.col("lat")).alias("sy"))
    issues = issue_values(placed.join(around.select("sx", "sy").distinct(), ["sx", "sy"], "left_semi"))
    before = (Window.partitionBy("valid_date", "lon", "lat", "measure").orderBy("basetime")
              .rowsBetween(Window.unboundedPreceding, -1))
    lead = F.datediff(strict_date(F.col("valid_date")), strict_date(F.substring("basetime", 1, 8)))
    issues = issues.select("*", lead.alias("lead_days"), F.avg("value").over(before).alias("earlier"),
                           square(F.col("lon")).alias("sx"), square(F.col("lat")).alias("sy"))
    close = ((F.abs(F.col("lon") - F.col("station_lon")) <= radius)
             & (F.abs(F.col("lat") - F.col("station_lat")) <= radius))
    return issues.filter("value is not null").join(around, ["sx", "sy"]).filter(close).drop("sx", "sy")


def pairs(issues: DataFrame, reports: DataFrame) -> DataFrame:
    """Issue values with the measured value of the same station, day and measure."""
    return issues.filter("lead_days is not null").join(reports, [*STATION, "valid_date", "measure"])


def accuracy(compared: DataFrame) -> DataFrame:
    """Error statistics per station, measure and lead time."""
    error = F.col("value") - F.col("measured")
    return compared.groupBy(F.col("station_lon").alias("lon"), F.col("station_lat").alias("lat"), "measure",
                            "lead_days").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(error > 0).alias("n_above"), F.count_if(error < 0).alias("n_below"),
        F.avg(F.abs(error)).alias("mean_abs_error"), F.sqrt(F.avg(error * error)).alias("rmse"))


def _change() -> Column:
    """How far the earlier issues lie from the value; none says nothing."""
    return F.coalesce(F.col("earlier") - F.col("value"), F.lit(0.0))


def _looked_up(rows: DataFrame, table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds the table's value for the keys and the measure, else that of the measure's row without keys, else 0."""
    common = table.filter(F.col(keys[0]).isNull()).select("measure", F.col(value).alias("common"))
    own = table.filter(F.col(keys[0]).isNotNull())
    return rows.join(own, [*keys, "measure"], "left").join(common, "measure", "left").withColumn(
        value, F.coalesce(value, "common", F.lit(0.0))).drop("common")


def _moved(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds ``moved``: the value after its step towards the earlier issues."""
    return _looked_up(rows, shares, ["lead_days"], "share").withColumn(
        "moved", F.col("value") + F.col("share") * _change()).drop("share")


def learn(compared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shares, offsets) of the correction, from pairs of forecasts and measured values.

    shares: lead_days, measure, share.  offsets: station_lon, station_lat,
    measure, offset.  The row without a lead time or station holds for those
    that had no pairs.
    """
    left = F.col("measured") - F.col("value")
    slope = F.coalesce(F.regr_slope(left, _change()), F.lit(0.0))
    shares = stored(compared.rollup("measure", "lead_days").agg(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), slope)).alias("share")).filter("measure is not null"), "shares")
    rest = _moved(compared, shares).withColumn("rest", F.col("measured") - F.col("moved"))
    sums = stored(rest.groupBy(*STATION, "measure").agg(F.sum("rest").alias("total"), F.count("rest").alias("n")), "rests")
    common = sums.groupBy("measure").agg((F.sum("total") / F.sum("n")).alias("common"))
    own = sums.join(common, "measure").select(
        *STATION, "measure", ((F.col("total") + LEAN * F.col("common")) / (F.col("n") + LEAN)).alias("offset"))
    missing = [F.lit(None).cast("double").alias(c) for c in STATION]
    return shares, own.unionByName(common.select(*missing, "measure", F.col("common").alias("offset")))


def correct(issues: DataFrame, shares: DataFrame, offsets: DataFrame) -> DataFrame:
    """Adds ``corrected``: what the stations will measure, judging by the learned tables."""
    return _looked_up(_moved(issues, shares), offsets, STATION, "offset").withColumn(
        "corrected", F.col("moved") + F.col("offset")).drop("moved", "offset")
