"""Parsing and validation of deployment timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

from shoalmark.functions.missing import as_column

# The format required by the standard: YYYY-MM-DDThh:mm:ssTZD.
_STANDARD_FORMAT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
# A 24-hour time with a UTC offset of at most 14 hours.
_VALID_TIME_PATTERN = (
    r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
)
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column | str) -> Column:
    """Parse a string in the standard format as a timestamp, or return null if it is invalid."""
    text = as_column(text)
    is_well_formed = (
        text.rlike(_STANDARD_FORMAT)
        & text.rlike(_VALID_TIME_PATTERN)
        & ~text.startswith("0000")
    )
    return when(is_well_formed, text.try_cast("timestamp_ltz"))


def classify_date_time(text: Column | str) -> Column:
    """Classify as 'missing', 'malformed' (bad format), 'impossible' (out of range) or 'valid'."""
    text = as_column(text)
    return (
        when(text.isNull(), "missing")
        .when(~text.rlike(_STANDARD_FORMAT), "malformed")
        .when(parse_timestamp(text).isNull(), "impossible")
        .otherwise("valid")
    )


def leading_year(text: Column | str) -> Column:
    """Parse the first four characters as a year, or return null if they are not all digits."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{4}"), text.substr(1, 4).try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
