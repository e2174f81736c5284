"""Date and time helpers for timezone-naive timestamps.

Point-of-sale timestamps have no time zone. Spark's `date_trunc` and `timestamp_diff` are avoided
because they convert to the session time zone, which shifts times in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; `lit` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to its calendar date."""
    return as_column(time).cast("date")


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def week_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the start of the week (Monday)."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of the month."""
    return F.trunc(day_of(time), "month")


def month_number(day: ColumnOrName) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return F.year(day) * 12 + F.month(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday: 1 for Monday through 7 for Sunday."""
    return F.weekday(day) + 1


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")
