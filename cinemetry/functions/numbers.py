"""Numeric helpers: finiteness checks, bucketing, and parsing that never raises on invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, trim, try_subtract, when

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Ordered from narrowest to widest: each type accepts any string that the previous types accept.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null for null. Both comparisons are pushed down to Parquet scans."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether ``value`` is finite and positive.

    ``> 0`` alone would accept NaN, which Spark sorts above every number.
    """
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def bucket(value: Column, width: int, toward_zero: bool = False) -> Column:
    """Round an integer down to a multiple of ``width``; for width 10, -5 becomes -10, or 0 with ``toward_zero``."""
    return try_subtract(
        value, value % width if toward_zero else pmod(value, lit(width))
    )


def parse_plain(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, allowing a fractional part for ``double``.

    Padding, exponents, "NaN" and out-of-range values yield null.
    """
    if data_type == "double":
        return when(
            text.rlike(PLAIN_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def coerce_number(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing surrounding spaces and an exponent. Invalid input yields null."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(NUMBER_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def narrowest_type(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that can represent ``text``, or null for null."""
    is_integer = text.rlike(INTEGER_PATTERN)
    return (
        when(is_integer & text.try_cast("int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            INFERRED_TYPES.index("bigint"),
        )
        .when(
            (text == "NaN") | text.rlike(NUMBER_PATTERN), INFERRED_TYPES.index("double")
        )
        .when(text.isNotNull(), INFERRED_TYPES.index("string"))
    )
