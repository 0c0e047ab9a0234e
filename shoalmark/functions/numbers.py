"""Numeric parsing of manually entered text, and arithmetic that never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, try_divide, when

from shoalmark.functions.missing import as_column

# A plain cast would also accept 'NaN', 'Infinity', hexadecimal and suffixes such as '12d'.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces; null if invalid."""
    text = as_column(text).cast("string")
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_code(text: Column | str) -> Column:
    """Parse a catalogue code as a decimal truncated to an integer; null on 32-bit overflow."""
    return parse_decimal(text).try_cast("int")


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def positive_part(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def clamp(value: Column, bound: float) -> Column:
    """Clamp ``value`` to the range ``[-bound, bound]``."""
    return greatest(least(value, lit(bound)), lit(-bound))
