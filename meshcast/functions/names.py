"""Landing paths and file names.

A landed file sits at ``<landing>/<run directory>/<file name>``; the name
``{basetime}-{validtime}-{element}.geojson`` alone carries the forecast issue
and the product.  Run directories sort in run order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name pattern that recovers basetime, validtime and element (lazy element
# match, so the element always ends in "_point").
LANDING_NAME_PATTERN = r"^([0-9]{14})-([0-9]{14})-([A-Za-z0-9_]+?_point)[.]geojson$"

# The two temperature products the loader accepts, as manifests name them.
MEASURE_ELEMENTS = ("min_temp_point", "max_temp_point")

# A loadable name: two 14-digit times and one of the accepted products.
STRICT_NAME_PATTERN = r"^[0-9]{14}-[0-9]{14}-(min_temp_point|max_temp_point)[.]geojson$"


def file_name_of(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def run_of(path: Column) -> Column:
    """The run directory: the path before its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_counted_name(name: Column) -> Column:
    """Only names ending in '.geojson' are landed files; partial downloads are not."""
    return name.endswith(".geojson")


def name_part(name: Column, group: int) -> Column:
    """Group ``group`` of LANDING_NAME_PATTERN, null when the name does not match."""
    return F.when(name.rlike(LANDING_NAME_PATTERN), F.regexp_extract(name, LANDING_NAME_PATTERN, group))


def measure_of(element: Column) -> Column:
    """Measure column an element feeds: the element without its final '_point'."""
    return F.regexp_replace(element, "_point$", "")
