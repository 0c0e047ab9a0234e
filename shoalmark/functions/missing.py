"""Null handling for survey data: NaN counts as missing, as does a sum with a missing input."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnan, lit, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    value = as_column(value)
    return when(~isnan(value), value)


def is_present(value: Column | str) -> Column:
    """Check whether a value is neither null nor NaN. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, using a range predicate that pushes down to Parquet."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_finite_positive(value: Column | str) -> Column:
    """Check whether a value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_one_of(value: Column | str, options: Iterable) -> Column:
    """Test membership, returning false for null so that a negated filter keeps the row."""
    value = as_column(value)
    return value.isNotNull() & value.isin(*options)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def strict_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum over rows matching ``where``, returning null if none match or any has a null value."""
    value = as_column(value)
    where = lit(True) if where is None else where
    return when(count_if(where & value.isNull()) == 0, F.sum(when(where, value)))
