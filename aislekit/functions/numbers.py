"""Numeric expressions that are safe under ANSI mode and on NaN or infinite input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_CRITICAL = 3.841


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive and finite (safe to log-transform), otherwise null."""
    return when(finite_or_null(column) > 0, col(column))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def argmax(scores: Column | str) -> Column:
    """Return the 0-based index of an array's maximum, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")
