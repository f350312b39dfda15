"""Download addresses and landing names of forecast issues."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fetch_url(base_url: str, basetime: Column, validtime: Column, element: Column) -> Column:
    """``{base}/{basetime}/none/{validtime}/surf/{element}/data.geojson?id={element}``."""
    return F.concat(F.lit(base_url), F.lit("/"), basetime,
                    F.lit("/none/"), validtime, F.lit("/surf/"), element,
                    F.lit("/data.geojson?id="), element)


def landing_name(basetime: Column, validtime: Column, element: Column) -> Column:
    """``{basetime}-{validtime}-{element}.geojson``."""
    return F.concat(basetime, F.lit("-"), validtime, F.lit("-"), element, F.lit(".geojson"))
