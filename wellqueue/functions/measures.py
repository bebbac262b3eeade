"""Expressions for numeric measures. Invalid and non-finite values become null so they never meet a threshold."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

# Stricter than a cast, which also accepts "12d", "0x1p3" and surrounding control characters.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither infinite nor NaN. Spark orders NaN above all other values."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Return ``number`` if it is finite, otherwise null."""
    return when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, ignoring surrounding spaces; null for input like ``N/A``, ``12,4`` or ``95%``."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_measure(text: Column) -> Column:
    """Like `parse_decimal`, but also return null for values that overflow a double."""
    return finite(parse_decimal(text))


def deferment(expected_gas: str, actual_gas: str) -> Column:
    """Return expected minus actual gas, which is negative when a well exceeds expectations."""
    return col(expected_gas) - col(actual_gas)


def total(value: Column | str) -> Column:
    """Sum a measure, returning 0 for groups with no non-null values."""
    return coalesce(F.sum(value), lit(0.0))


def clamp(value: Column, low: float, high: float, default: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high`` after replacing null with ``default``."""
    return greatest(
        lit(float(low)), least(lit(float(high)), coalesce(value, lit(float(default))))
    )
