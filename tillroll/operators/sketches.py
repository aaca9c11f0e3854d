"""Single-pass approximate aggregates whose cost is independent of cardinality.

Each scan task produces sketches of a few hundred kilobytes. They are merged per shard first, because the sketches
of a million tasks would overload the single task that runs the final aggregation.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import as_double, sum_or_zero
from tillroll.operators.frames import single_row_df, named_struct, union_all
from tillroll.operators.quantiles import QUARTILES

# A KLL sketch of this size has a rank error of at most 0.02%, with 99% confidence.
_KLL_SIZE = 2**14

# A theta sketch of 2^14 hashes is exact up to that many distinct values, with a standard error of 0.8% above that.
_THETA_LOG_SIZE = 14

_SHARDS = 1024


def estimate_quantiles(df: DataFrame, probabilities: Iterable[Fraction]) -> DataFrame:
    """Return one row per column of a numeric table, with its exact count, min and max and approximate quantiles.

    ``cuts`` holds one value from the column per probability, and is null if the column has no values.
    """
    ranks = expr(
        f"array({', '.join(f'{float(probability)}D' for probability in probabilities)})"
    )

    def build_sketch(name: str) -> Column:
        kll = kll_sketch_agg_double(name, _KLL_SIZE)
        return named_struct(
            n=F.count(name), low=F.min(name), high=F.max(name), kll=kll
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        shard_stats = col(name)
        count = sum_or_zero(shard_stats["n"])
        kll = kll_merge_agg_double(shard_stats["kll"], _KLL_SIZE)
        return named_struct(
            column_name=name,
            value_count=count,
            min_value=F.min(shard_stats["low"]),
            cuts=when(count > 0, kll_sketch_get_quantile_double(kll, ranks)),
            max_value=F.max(shard_stats["high"]),
        )

    return (
        df.select(
            _shard_id(), *[as_double(col(name)).alias(name) for name in df.columns]
        )
        .groupBy("_shard")
        .agg(*map(build_sketch, df.columns))
        .agg(array(*map(merge_sketches, df.columns)).alias("columns"))
        .select(inline("columns"))
    )


def approx_quartiles(df: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of every column of a numeric table."""
    quartile_cols = [
        col("cuts")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    summary_df = estimate_quantiles(df, QUARTILES.values())
    return summary_df.select(
        "column_name", "value_count", "min_value", *quartile_cols, "max_value"
    )


def approx_key_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct customer, product and invoice counts per month and overall (period ``all``).

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    key_cols = {
        "customers": "customer_id",
        "products": "stock_code",
        "invoices": "invoice_no",
    }

    def build_sketch(name: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        value = col(key_cols[name])
        return theta_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _THETA_LOG_SIZE
        ).alias(name)

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, _THETA_LOG_SIZE)).alias(name)

    sketches_df = (
        lines.select(
            _shard_id(),
            month_start(col("invoice_date")).alias("month"),
            *key_cols.values(),
        )
        .groupBy("month", "_shard")
        .agg(F.count("*").alias("line_count"), *map(build_sketch, key_cols))
        .withColumn("period", explode(array(month_label(col("month")), lit("all"))))
    )
    default_total_df = single_row_df(
        lines.sparkSession, lit("all").alias("period"), lit(0).alias("line_count")
    )
    return (
        union_all([sketches_df, default_total_df])
        .groupBy("period")
        .agg(F.sum("line_count").alias("line_count"), *map(estimate_distinct, key_cols))
    )


def _shard_id() -> Column:
    return (spark_partition_id() % _SHARDS).alias("_shard")
