"""Match returns to sales.

A return is a separate invoice with no reference to the original sale. The match is inferred: both must have the
same known customer and product, and the return must be later than the sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillroll.functions.dates import days, whole_days_between
from tillroll.operators.baskets import filter_basket_lines
from tillroll.operators.joins import Lookup, as_of_join, lookup_join
from tillroll.operators.windows import group_sum, sliced_window, sum_before
from tillroll.runtime.scratch import materialize
from tillroll.schemas import ANONYMOUS, BASKET_KEYS

RETURN_HORIZON_DAYS = 30

PURCHASE_KEYS = ["customer_id", "stock_code"]
_MOMENT = [*PURCHASE_KEYS, "invoice_date"]


def is_traceable() -> Column:
    """Return whether a clean line has an invoice number and a known customer."""
    return col("invoice_no").isNotNull() & (col("customer_id") != ANONYMOUS)


def is_traceable_sale() -> Column:
    """Return whether a clean line or basket is a sale that a return could be matched to."""
    return is_traceable() & ~col("is_return")


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Left join each traceable return line to the customer's latest prior sale of the product, and add the delay.

    Timestamp ties are broken by the lowest invoice number. A sale can match multiple returns.
    """
    return_cols = [
        "invoice_no",
        "customer_id",
        "stock_code",
        "quantity",
        "invoice_date",
    ]
    returns = materialize(lines.filter(_is_traceable_return()).select(return_cols))
    candidates = _filter_sales_of_returned_products(
        lines.filter(is_traceable_sale()).select(*_MOMENT, "invoice_no"), returns
    )
    matches = as_of_join(
        returns.select(_MOMENT), candidates, PURCHASE_KEYS, "invoice_date"
    ).select(
        *_MOMENT,
        col("match.invoice_no").alias("sale_invoice_no"),
        col("match.invoice_date").alias("sale_date"),
    )
    delay = whole_days_between(col("sale_date"), col("invoice_date"))
    return lookup_join(returns, matches, _MOMENT, "left").select(
        *return_cols, "sale_invoice_no", "sale_date", delay.alias("delay_days")
    )


def delay_profile(matches: DataFrame) -> DataFrame:
    """Count the matched returns from ``match_returns_to_sales`` per ``delay_days``, with their cumulative share."""
    count = col("return_lines")
    counts_df = (
        matches.dropna(subset="delay_days")
        .groupBy("delay_days")
        .agg(F.count("*").alias("return_lines"))
    )
    cumulative_df = sliced_window(
        counts_df,
        [],
        ["delay_days"],
        sooner=sum_before(count),
        matched=group_sum(count),
    )
    return cumulative_df.select(
        "delay_days",
        count,
        ((col("sooner") + count) / col("matched")).alias("cumulative_share"),
    )


def returned_sales(
    sales: DataFrame, returns: DataFrame, horizon_days: int = RETURN_HORIZON_DAYS
) -> DataFrame:
    """Select the distinct sale lines followed by a return within the horizon, and add ``first_return_date``."""
    joined_df = as_of_join(
        sales, returns.select(_MOMENT), PURCHASE_KEYS, "invoice_date", forward=True
    )
    return joined_df.select(
        *sales.columns, col("match.invoice_date").alias("first_return_date")
    ).filter(col("first_return_date") <= col("invoice_date") + days(horizon_days))


def label_returned_within(
    lines: DataFrame, horizon_days: int = RETURN_HORIZON_DAYS
) -> DataFrame:
    """Label each traceable sale basket; ``label`` is 1 if any of its products was returned within the horizon.

    The label is null if the horizon extends past the end of the data (right-censored), even if a return is
    already known: labelling only the early returns of those sales would bias a model.
    """
    returns = materialize(lines.filter(_is_traceable_return()).select(_MOMENT))
    sales = filter_basket_lines(lines.filter(is_traceable_sale())).select(
        *BASKET_KEYS, "stock_code", "invoice_date"
    )
    returned_df = returned_sales(
        _filter_sales_near_returns(sales, returns, horizon_days), returns, horizon_days
    )
    max_invoice_date = lines.agg(F.max("invoice_date")).scalar()
    is_horizon_complete = col("invoice_date") + days(horizon_days) <= max_invoice_date
    return (
        sales.withColumn("returned", lit(0))
        .unionByName(returned_df.select(*sales.columns, lit(1).alias("returned")))
        .groupBy(BASKET_KEYS)
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.max("returned").alias("returned"),
        )
        .select(
            *BASKET_KEYS,
            "invoice_date",
            when(is_horizon_complete, col("returned")).alias("label"),
        )
    )


def cancelled_orders(lines: DataFrame) -> DataFrame:
    """Find the sales that are fully reversed by a later credit note, each with the earliest such note.

    A credit note reverses a sale if it has the same customer and country and the opposite quantity of every product
    at every price. It is matched to the latest prior sale that it reverses; timestamp ties are broken by the lowest
    invoice number. Anonymous and undated baskets are excluded, as are those with a null product or quantity.
    """
    baskets = materialize(_fingerprint_baskets(lines))
    join_keys = ["customer_id", "country", "content"]
    credit_notes = baskets.filter("is_return").select(
        *join_keys, "invoice_date", "invoice_no"
    )
    sales = baskets.filter("NOT is_return").select(
        *credit_notes.columns, "basket_size", "total_value"
    )
    return (
        as_of_join(credit_notes, sales, join_keys, "invoice_date")
        .dropna(subset="match")
        .groupBy("customer_id", "country", "match")
        .agg(F.min(struct("invoice_date", "invoice_no")).alias("credit"))
        .select(
            "match.invoice_no",
            "customer_id",
            "country",
            "match.invoice_date",
            "match.basket_size",
            "match.total_value",
            col("credit.invoice_no").alias("credit_invoice_no"),
            col("credit.invoice_date").alias("credit_date"),
        )
    )


def _fingerprint_baskets(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each basket's items, using absolute quantities.

    A basket is kept only if every item has a product and a quantity with the expected sign: positive for sales,
    negative for returns. Item hashes are combined with XOR, which is order-independent, so a basket's items never
    need to be collected in one task.
    """
    items = (
        filter_basket_lines(lines.filter(is_traceable()))
        .groupBy(*BASKET_KEYS, "is_return", "stock_code", "unit_price")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("value"),
            F.max("invoice_date").alias("invoice_date"),
            bool_and(isnotnull("stock_code") & isnotnull("quantity")).alias("complete"),
        )
    )
    units = when(col("is_return"), -col("units")).otherwise(col("units"))
    hashes = [
        bit_xor(xxhash64(lit(salt), "stock_code", "unit_price", units))
        for salt in range(2)
    ]
    return (
        items.groupBy(*BASKET_KEYS, "is_return")
        .agg(
            array(*hashes).alias("content"),
            F.max("invoice_date").alias("invoice_date"),
            F.sum("units").alias("basket_size"),
            F.sum("value").cast("double").alias("total_value"),
            bool_and(col("complete") & (units > 0)).alias("plain"),
        )
        .filter("plain")
    )


def _is_traceable_return() -> Column:
    return is_traceable() & col("is_return")


def _filter_sales_of_returned_products(
    sales: DataFrame, returns: DataFrame, *extra_keys: str
) -> DataFrame:
    """Pre-filter sales on the join keys of the returns. Most sales have no matching return and need not be sorted."""
    return Lookup.of_keys(returns, [*PURCHASE_KEYS, *extra_keys]).candidates(sales)


def _filter_sales_near_returns(
    sales: DataFrame, returns: DataFrame, horizon_days: int
) -> DataFrame:
    """Pre-filter sales using horizon-sized time buckets: only a return in the same or the next bucket can match."""
    bucket = floor(unix_date(col("invoice_date").cast("date")) / max(horizon_days, 1))
    exploded_df = returns.withColumn("period", explode(array(bucket - 1, bucket)))
    return _filter_sales_of_returned_products(
        sales.withColumn("period", bucket), exploded_df, "period"
    ).drop("period")
