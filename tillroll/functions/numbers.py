"""Sums and ratios that handle empty input and do not fail in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, lit, nanvl, try_divide


def as_double(value: Column) -> Column:
    """Cast the value to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0.

    Dividing last ensures that equal fractions produce the same double, so they tie in rankings.
    """
    return try_divide(numerator * 100.0, denominator)


def format_percent(value: Column) -> Column:
    """Format a percentage as a string like ``7.50%`` using half-even rounding. Return null for null input."""
    return concat(bround(value, 2).cast("decimal(20,2)").cast("string"), lit("%"))
