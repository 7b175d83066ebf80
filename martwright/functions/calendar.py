"""Calendar periods and durations for timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``months_between`` convert through the session time zone, where
a daylight saving transition can shift a timestamp. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_date, trunc, unix_date

from martwright.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12


def to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def start_of_week(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to 00:00 on the Monday of its week."""
    return start_of_day(trunc(to_day(timestamp), "week"))


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to 00:00 on the first day of its month."""
    return start_of_day(trunc(to_day(timestamp), "month"))


def day_index(timestamp: ColumnOrName) -> Column:
    """Return the number of days since the Unix epoch."""
    return unix_date(to_day(timestamp))


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month index, counted from January of year 0."""
    return F.year(timestamp) * MONTHS_PER_YEAR + F.month(timestamp) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Return the start of the month for a given :func:`month_index`."""
    index_col = as_column(index)
    year = floor(index_col / MONTHS_PER_YEAR)
    month = index_col % MONTHS_PER_YEAR + 1
    return start_of_day(make_date(year, month, lit(1)))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (month_index(end) - month_index(start)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as an exact decimal, negative if ``end`` is before ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
