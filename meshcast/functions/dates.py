"""Date keys and dates, with no time zone involved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(validtime: Column) -> Column:
    """The day a forecast is for: the first eight characters of its validtime."""
    return F.substring(validtime, 1, 8)


def strict_date(text: Column) -> Column:
    """The date an exact 8-digit ``yyyyMMdd`` text names, null for anything else.

    The round trip through ``date_format`` rejects impossible days such as
    20240231 whatever the parser's leniency.
    """
    parsed = F.call_function("try_to_date", text, F.lit("yyyyMMdd"))
    ok = text.rlike(r"^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == text)
    return F.when(ok, parsed)


def date_parts(day: Column) -> list[Column]:
    """year, month and day of a date, as lake partition columns."""
    return [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")]


def epoch_seconds_utc(text: Column) -> Column:
    """Seconds since 1970-01-01T00:00:00 UTC of a ``yyyyMMddHHmmss`` text, null unless it is a real time.

    Computed from the parts, so the session time zone plays no part.
    """
    day = strict_date(F.substring(text, 1, 8))
    hh = F.substring(text, 9, 2).try_cast("int")
    mi = F.substring(text, 11, 2).try_cast("int")
    ss = F.substring(text, 13, 2).try_cast("int")
    ok = text.rlike(r"^[0-9]{14}$") & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    return F.when(ok, days * 86400 + hh * 3600 + mi * 60 + ss)
