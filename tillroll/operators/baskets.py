"""Aggregate clean lines into baskets, keyed by invoice number, customer and country.

Baskets are built from *totals*: partial aggregates that can be merged in any order, so the batch, incremental and
streaming jobs share one definition.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    size,
    try_divide,
    xxhash64,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup_join
from tillroll.schemas import BASKET_KEYS, PRICE

# A line is cheap if its unit price is strictly below this.
CHEAP_BELOW = 1

PRODUCT_KEYS = [*BASKET_KEYS, "stock_code"]

# An invoice is split into shards of about LINES_PER_SHARD lines once it would fill _MIN_SHARDS of them.
LINES_PER_SHARD = 1000
_MIN_SHARDS = 16

_SUMS = (
    "line_count",
    "priced_lines",
    "cheap_lines",
    "basket_size",
    "price_sum",
    "total_value",
)


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Keep lines where all three basket keys are non-null."""
    for key in BASKET_KEYS:
        lines = lines.filter(col(key).isNotNull())
    return lines


def aggregate_baskets(lines: DataFrame, cheap_below: float = CHEAP_BELOW) -> DataFrame:
    """Return one row per basket with its size, prices, value, latest timestamp and return flag."""
    return summarise_totals(basket_totals(lines, cheap_below))


def basket_headers(lines: DataFrame) -> DataFrame:
    """Return only each basket's keys, latest timestamp and return flag. The output can be re-aggregated as lines."""
    return filter_basket_lines(lines).groupBy(BASKET_KEYS).agg(*_header_aggregates())


def basket_totals(
    lines: DataFrame,
    cheap_below: float = CHEAP_BELOW,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Compute each basket's totals from all of its lines.

    Counting products with ``collect_set`` shuffles one row per basket, whereas ``count_distinct`` shuffles one
    per line. To keep every set small, skewed invoices are first sharded by product, so distinct counts are
    additive. Invoice sizes are estimated from a sample, which affects only the partitioning, never the result.
    """
    totals = _line_totals(lines, cheap_below)
    product_count = (
        size(collect_set("stock_code")).cast("long").alias("unique_products")
    )
    skewed_invoices = (
        totals.select("invoice_no")
        .sample(1 / lines_per_shard, seed=0)
        .groupBy("invoice_no")
        .agg(count("*").alias("shards"))
        .filter(col("shards") >= _MIN_SHARDS)
    )
    if skewed_invoices.isEmpty():
        return totals.groupBy(BASKET_KEYS).agg(*_merge_aggregates(), product_count)
    shard_id = pmod(xxhash64("stock_code"), col("shards"))
    shards = lookup_join(totals, skewed_invoices, ["invoice_no"], "left").groupBy(
        *BASKET_KEYS, shard_id
    )
    return merge_totals(shards.agg(*_merge_aggregates(), product_count))


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Keep lines where all ``PRODUCT_KEYS`` are non-null. These count towards a basket's distinct products."""
    return filter_basket_lines(lines).filter(col("stock_code").isNotNull())


def partial_totals(
    new_lines: DataFrame, new_products: DataFrame, cheap_below: float = CHEAP_BELOW
) -> DataFrame:
    """Return unmerged totals for new lines and for products not previously seen in their baskets."""
    product_counts = new_products.select(*BASKET_KEYS, lit(1).alias("unique_products"))
    return union_all(
        [_line_totals(new_lines, cheap_below).drop("stock_code"), product_counts]
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per basket. Supports streaming input."""
    return totals.groupBy(BASKET_KEYS).agg(
        *_merge_aggregates(), sum_or_zero("unique_products").alias("unique_products")
    )


def summarise_totals(totals: DataFrame) -> DataFrame:
    """Derive the public basket columns. Price statistics are per line and unweighted; a null price is not cheap."""
    # Use a single division of whole numbers so that equal averages produce identical doubles.
    scale_factor = 10**PRICE.scale
    avg_price = try_divide(
        (col("price_sum") * scale_factor).cast("double"),
        col("priced_lines") * scale_factor,
    )
    return totals.select(
        *BASKET_KEYS,
        "basket_size",
        "unique_products",
        avg_price.alias("avg_price"),
        col("max_price").cast("double"),
        col("min_price").cast("double"),
        col("total_value").cast("double"),
        (col("cheap_lines") / col("line_count")).alias("cheap_item_share"),
        "invoice_date",
        "is_return",
    )


def _line_totals(lines: DataFrame, cheap_below: float) -> DataFrame:
    price = col("unit_price")
    return filter_basket_lines(lines).select(
        *PRODUCT_KEYS,
        lit(1).alias("line_count"),
        price.isNotNull().cast("int").alias("priced_lines"),
        (price < lit(Decimal(str(cheap_below)))).cast("int").alias("cheap_lines"),
        col("quantity").alias("basket_size"),
        price.alias("price_sum"),
        col("total_price").alias("total_value"),
        price.alias("max_price"),
        price.alias("min_price"),
        "invoice_date",
        "is_return",
    )


def _merge_aggregates() -> list[Column]:
    return [
        *[sum_or_zero(name).alias(name) for name in _SUMS],
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        *_header_aggregates(),
    ]


def _header_aggregates() -> list[Column]:
    is_return = coalesce(bool_or("is_return"), lit(False))
    return [F.max("invoice_date").alias("invoice_date"), is_return.alias("is_return")]
