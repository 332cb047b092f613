"""Date and time functions in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.numbers import floor_divide


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(instant), to_micros(duration))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_year(instant: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(instant))
