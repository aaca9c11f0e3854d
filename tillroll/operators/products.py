"""Aggregate and rank products by sales and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, bool_or, col, desc, when

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.windows import top_n
from tillroll.runtime.scratch import materialize

TOP_COUNT = 10


def product_totals(lines: DataFrame, by: str = "description") -> DataFrame:
    """Sum the signed units and value of each product's sales and returns, and flag whether it has any of each."""
    is_return = col("is_return")
    return lines.groupBy(by).agg(
        sum_or_zero(when(~is_return, col("quantity"))).alias("units_sold"),
        sum_or_zero(when(is_return, col("quantity"))).alias("units_returned"),
        sum_or_zero(when(~is_return, col("total_price")))
        .cast("double")
        .alias("value_sold"),
        sum_or_zero(when(is_return, col("total_price")))
        .cast("double")
        .alias("value_returned"),
        bool_or(~is_return).alias("has_sales"),
        bool_or(is_return).alias("has_returns"),
    )


def top_sold(totals: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Select the top descriptions in ``product_totals`` by gross units sold, before returns."""
    return _top_by_units(totals.filter("has_sales"), "units_sold", desc("units"), limit)


def top_returned(totals: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Select the top descriptions in ``product_totals`` by units returned, reported as negative numbers."""
    return _top_by_units(
        totals.filter("has_returns"), "units_returned", asc("units"), limit
    )


def top_overlap(totals: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Select the best sellers in ``product_totals`` that are also among the most returned."""
    totals = materialize(totals.drop("value_sold", "value_returned"))
    sold = top_sold(totals, limit).toDF("description", "units_sold", "sold_place")
    returned = top_returned(totals, limit).toDF(
        "description", "units_returned", "returned_place"
    )
    return sold.join(returned, "description").select(
        "description", "units_sold", "units_returned", "sold_place", "returned_place"
    )


def return_exposure(lines: DataFrame) -> DataFrame:
    """Compute sold and returned units and value per stock code, along with the unit return rate."""
    totals = product_totals(lines.filter(col("stock_code").isNotNull()), "stock_code")
    return_rate = when(
        col("units_sold") > 0, -col("units_returned") / col("units_sold")
    )
    return totals.drop("has_sales", "has_returns").withColumn(
        "returned_share", return_rate
    )


def _top_by_units(
    totals: DataFrame, units_col: str, order_by: Column, limit: int
) -> DataFrame:
    return top_n(
        totals.select("description", col(units_col).alias("units")),
        limit,
        [order_by, "description"],
    )
