"""Distributed exact quantiles.

Spark's ``percentile`` collects every distinct value of a group in a single task. This module counts and ranks
the distinct values across tasks, so a quantile becomes a regular aggregate that selects the required ranks.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillroll.operators.windows import group_sum, sliced_window, sum_before

MEDIAN = Fraction(1, 2)
TERTILES = (Fraction(1, 3), Fraction(2, 3))
QUARTILES = {"p25": Fraction(1, 4), "p50": MEDIAN, "p75": Fraction(3, 4)}


def value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``value`` of the column per group, with its frequency as ``weight``."""
    return df.groupBy(*group_cols, col(column).alias("value")).agg(
        count("*").alias("weight")
    )


def cumulative_distribution(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative counts to the output of ``value_counts``, as required by the aggregates in this module.

    ``below`` is the number of smaller values; ``total`` and ``mean`` are the group's count and average. Nulls
    are kept with weight 0, so that an all-null group still has a row.
    """
    value, weight = col("value"), col("weight")
    cumulative_df = sliced_window(
        counts_df.withColumn("weight", when(value.isNull(), 0).otherwise(weight)),
        group_cols,
        ["value"],
        below=sum_before(weight),
        total=group_sum(weight),
        mass=group_sum(value.cast("double") * weight),
    )
    return cumulative_df.withColumn("mean", try_divide("mass", "total")).drop("mass")


def lower_quantile(share: Fraction) -> Column:
    """Return an aggregate for the value at zero-based position ``floor(share * (n - 1))``."""
    position, _ = _quantile_position(share)
    return _value_at(position)


def quantile(share: Fraction) -> Column:
    """Return an aggregate for the value at position ``share * (n - 1)``, using linear interpolation."""
    position, remainder = _quantile_position(share)
    lower = _value_at(position)
    upper = coalesce(_value_at(position + 1), lower)
    return lower + (upper - lower) * F.max(remainder) / share.denominator


def sample_stddev() -> Column:
    """Return an aggregate for the sample standard deviation, which is null for fewer than two values."""
    sum_of_squares = F.sum(col("weight") * F.pow(col("value") - col("mean"), 2))
    return sqrt(try_divide(sum_of_squares, F.max("total") - 1))


def _quantile_position(share: Fraction) -> tuple[Column, Column]:
    """Return the position's integer part and the numerator of its fractional part, using integer arithmetic."""
    numerator = (col("total") - 1) * share.numerator
    return (
        call_function("div", numerator, lit(share.denominator)),
        numerator % share.denominator,
    )


def _value_at(position: Column) -> Column:
    contains_position = (col("below") <= position) & (
        position < col("below") + col("weight")
    )
    return F.max(when(contains_position, col("value")))
