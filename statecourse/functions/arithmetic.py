"""Arithmetic expressions that return null for undefined results, regardless of the session's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_divide, when

from statecourse.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the floating-point quotient, or null if the denominator is zero."""
    return try_divide(as_column(numerator), as_column(denominator))


def safe_sqrt(value: ColumnOrName) -> Column:
    """Return the square root, or null if the value is negative."""
    value = as_column(value)
    return when(value >= 0, sqrt(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def hours_to_radians(hours: ColumnOrName) -> Column:
    """Convert hours since midnight to a phase angle in radians, with a 24-hour period."""
    return as_column(hours) * (2 * math.pi / 24)
