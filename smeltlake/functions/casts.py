"""Parse dates, timestamps and numbers from strings. Invalid input returns null instead of raising.

Spark's built-in casts accept values that the feed formats do not allow (`2024`, `NaN`, `1d`, time
zone names), so each value is validated against a regex first. Surrounding spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, regexp_extract, substring, trim, when

# Supported formats: an ISO date with an optional time and offset, a decimal number, an integer.
DATE_FORMAT = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_FORMAT = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
OFFSET_FORMAT = r"(?:Z|[+-]\d{2}:[0-5]\d)"
TIMESTAMP_FORMAT = rf"{DATE_FORMAT}(?:[T ]{TIME_OF_DAY_FORMAT}{OFFSET_FORMAT}?)?"
DECIMAL_FORMAT = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_FORMAT = r"[+-]?\d++"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a timestamp. The offset defaults to UTC and the time to midnight."""
    value = trim(text)
    has_offset = value.endswith("Z") | substring(value, -6, 1).isin("+", "-")
    default_suffix = (
        when(length(value) == 10, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    )
    return when(
        matches(value, TIMESTAMP_FORMAT),
        concat(value, default_suffix).try_cast("timestamp"),
    )


def parse_date(text: Column | str) -> Column:
    """Parse the date part of an ISO date or datetime, ignoring any offset."""
    value = trim(text)
    return when(
        matches(value, TIMESTAMP_FORMAT), substring(value, 1, 10).try_cast("date")
    )


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    value = trim(text)
    return when(matches(value, DECIMAL_FORMAT), value.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part."""
    return regexp_extract(
        trim(text), rf"\A({INTEGER_FORMAT})(?:\.\d*+)?\z", 1
    ).try_cast("int")
