"""Date, month and time-bucketing helpers, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    format_string,
    from_utc_timestamp,
    left,
    length,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

UTC = "UTC"
MILLISECOND = dt.timedelta(milliseconds=1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // dt.timedelta(microseconds=1)


def utc_midnight(day: dt.date) -> dt.datetime:
    """Return midnight UTC on `day`, for timestamp filters that allow predicate pushdown."""
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def slot_number(timestamp: Column | str, interval: dt.timedelta) -> Column:
    """Return the time bucket index: the number of intervals since the epoch, rounded down."""
    epoch_micros = unix_micros(timestamp)
    width = lit(to_micros(interval))
    return call_function("div", epoch_micros - pmod(epoch_micros, width), width)


def slot_start(timestamp: Column | str, interval: dt.timedelta) -> Column:
    """Floor a timestamp to a multiple of `interval` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def day_of(timestamp: Column | str, time_zone: Column | str = UTC) -> Column:
    """Return a timestamp's date in `time_zone`, accounting for daylight saving time."""
    if isinstance(time_zone, Column) or time_zone != UTC:
        timestamp = from_utc_timestamp(timestamp, time_zone)
    return date_from_unix_date(slot_number(timestamp, DAY).cast("int"))


def format_day(day: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return (col(day) if isinstance(day, str) else day).cast("string")


def format_year_month(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as yyyy-MM."""
    return format_string("%04d-%02d", year, month)


def format_month(day: Column | str) -> Column:
    """Format a date as yyyy-MM, preserving nulls."""
    date_str = format_day(day)
    return left(date_str, length(date_str) - len("-dd"))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)
