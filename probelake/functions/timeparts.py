"""Calendar parts of a timestamp, as stored in the time dimension.

All parts follow the session time zone, which jobs pin to UTC.  Each part
is NULL for a NULL time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour(ts: Column) -> Column:
    """Hour of the day, 0-23."""
    return F.hour(ts).cast("int")


def day(ts: Column) -> Column:
    """Day of the month, 1-31."""
    return F.dayofmonth(ts).cast("int")


def weekday(ts: Column) -> Column:
    """Day of the week with 1 = Sunday and 7 = Saturday."""
    return F.dayofweek(ts).cast("int")


def week(ts: Column) -> Column:
    """ISO week of the year, 1-53 (2018-12-31 is week 1)."""
    return F.weekofyear(ts).cast("int")


def month(ts: Column) -> Column:
    """Month, 1-12."""
    return F.month(ts).cast("int")


def year(ts: Column) -> Column:
    """Calendar year (not the ISO week-numbering year)."""
    return F.year(ts).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def calendar_parts(ts: Column) -> list[Column]:
    """The six parts of the time dimension, named as its columns."""
    return [
        hour(ts).alias("hour"),
        day(ts).alias("day"),
        weekday(ts).alias("weekday"),
        week(ts).alias("week"),
        month(ts).alias("month"),
        year(ts).alias("year"),
    ]
