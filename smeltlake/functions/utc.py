"""UTC date and time functions, computed from epoch time to be independent of time zone settings."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def midnight(value: date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return lit(datetime.combine(value, time(), timezone.utc))


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def next_midnight_day(timestamp: Column | str) -> Column:
    """Return the date of the first midnight at or after a timestamp."""
    return date_add(day(timestamp_micros(unix_micros(timestamp) - 1)), 1)


def month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day(timestamp), "month")


def quarter(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's calendar quarter."""
    return trunc(day(timestamp), "quarter")


def hour(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def slot(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return floor(unix_seconds(timestamp) / (60 * minutes))


def is_weekend(value: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(value) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    return timestamp_add(
        "SECOND", second_of_day, day(timestamp).cast("timestamp_ntz")
    ).cast("string")
