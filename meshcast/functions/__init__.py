"""Column expressions shared by the operators; all run inside the JVM except point_wkt."""

from meshcast.functions.names import (
    LANDING_NAME_PATTERN, MEASURE_ELEMENTS, STRICT_NAME_PATTERN, file_name_of, is_counted_name,
    measure_of, run_of,
)
from meshcast.functions.values import measure_value
from meshcast.functions.dates import date_key, date_parts, epoch_seconds_utc, strict_date
from meshcast.functions.geometry import point_wkt
from meshcast.functions.urls import fetch_url, landing_name

__all__ = [
    "LANDING_NAME_PATTERN", "MEASURE_ELEMENTS", "STRICT_NAME_PATTERN", "file_name_of",
    "is_counted_name", "measure_of", "run_of", "measure_value", "date_key", "date_parts",
    "epoch_seconds_utc", "strict_date", "point_wkt", "fetch_url", "landing_name",
]
