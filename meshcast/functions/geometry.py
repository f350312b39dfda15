"""Point geometry as well-known text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _plain(x: float) -> str:
    # Round the exact binary value to 15 places, then drop trailing zeros
    # and a trailing point: 43.0 -> '43', -0.5 -> '-0.5'.
    text = format(x, ".15f").rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


@pandas_udf(StringType())
def _wkt(lon: pd.Series, lat: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else f"POINT ({_plain(a)} {_plain(b)})"
           for a, b in zip(lon.tolist(), lat.tolist())]
    return pd.Series(out, dtype=object)


def point_wkt(lon: Column, lat: Column) -> Column:
    """'POINT (lon lat)' with plain decimals rounded to 15 places.

    A vectorised (Arrow-batched) helper: Spark's own number formatting works
    from the shortest decimal form of a double rather than its exact value.
    """
    return _wkt(lon, lat)
