"""Build the order feature table for the models and split it into training and test sets by time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    inline,
    lit,
    month,
    quarter,
    try_divide,
    weekday,
    when,
)

from tillroll.functions.dates import is_before
from tillroll.operators.baskets import CHEAP_BELOW, aggregate_baskets, summarise_totals
from tillroll.operators.frames import named_struct
from tillroll.operators.history import checkpointed_history, median_gap
from tillroll.operators.joins import lookup_join
from tillroll.operators.windows import with_rank
from tillroll.runtime.scratch import materialize
from tillroll.schemas import BASKET_KEYS

DEFAULT_CUTOFF = date(2011, 10, 1)

# Allowed model inputs. Signed size and value are excluded because their sign leaks the return label.
MODEL_FEATURES = (
    "country",
    "unique_products",
    "avg_price",
    "max_price",
    "min_price",
    "cheap_item_share",
    "diversity",
    "month",
    "weekday",
    "hour",
    "is_weekend",
    "quarter",
    "recency",
    "abs_basket_size",
    "abs_total_value",
)
SIGNED_FEATURES = ("basket_size", "total_value")

ORDER_COLUMNS = [
    *BASKET_KEYS,
    "basket_size",
    "unique_products",
    "avg_price",
    "max_price",
    "min_price",
    "total_value",
    "cheap_item_share",
    "invoice_date",
    "is_return",
    "diversity",
    "month",
    "weekday",
    "hour",
    "is_weekend",
    "quarter",
    "past_orders",
    "past_returns",
    "return_rate",
    "prev_date",
    "recency",
    "abs_basket_size",
    "abs_total_value",
]

_SATURDAY = 5


def order_features(
    lines: DataFrame, cheap_below: float = CHEAP_BELOW, totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate clean lines into one row per basket with all ``ORDER_COLUMNS`` and ``gap_days``.

    ``recency`` is ``gap_days`` with nulls imputed by the median. The history is checkpointed, so the result
    is cheap to reuse. Precomputed ``basket_totals`` of these lines can be passed as ``totals``.
    """
    baskets = (
        aggregate_baskets(lines, cheap_below)
        if totals is None
        else summarise_totals(totals)
    )
    history = checkpointed_history(baskets, lines)
    return with_features(history, median_gap(history)).select(
        *ORDER_COLUMNS, "gap_days"
    )


def with_features(history: DataFrame, imputed_gap: float | None) -> DataFrame:
    """Add the remaining model features to baskets that already have their history columns."""
    return with_magnitudes(with_calendar(history)).withColumn(
        "recency", recency(imputed_gap)
    )


def recency(imputed_gap: float | None) -> Column:
    """Return the days since the customer's previous order, or ``imputed_gap`` where that is null."""
    return coalesce(col("gap_days").cast("double"), lit(imputed_gap))


def get_imputed_gap(orders: DataFrame) -> float | None:
    """Return the median that ``order_features`` imputed for null gaps. Every customer's first basket holds it."""
    imputed_row = orders.filter(col("gap_days").isNull()).select("recency").first()
    return imputed_row.recency if imputed_row else None


def with_calendar(baskets: DataFrame) -> DataFrame:
    """Add month, weekday (Monday is 0), hour, weekend flag and quarter. Undated baskets get a weekend flag of 0."""
    invoice_date = col("invoice_date")
    return baskets.withColumns(
        {
            "month": month(invoice_date),
            "weekday": weekday(invoice_date),
            "hour": hour(invoice_date),
            "is_weekend": when(weekday(invoice_date) >= _SATURDAY, 1).otherwise(0),
            "quarter": quarter(invoice_date),
        }
    )


def with_magnitudes(baskets: DataFrame) -> DataFrame:
    """Add the absolute size and value, and ``diversity``: unique products per unit, null where units net to zero."""
    abs_size = F.abs("basket_size")
    return baskets.withColumns(
        {
            "abs_basket_size": abs_size,
            "abs_total_value": F.abs("total_value"),
            "diversity": try_divide("unique_products", abs_size),
        }
    )


def return_label() -> Column:
    """Build the target label: 1 for a basket that is a return, else 0."""
    return col("is_return").cast("int")


def is_training(cutoff: date) -> Column:
    """Return whether a basket is dated before the cutoff. Baskets at the cutoff or undated belong to the test set."""
    return is_before(col("invoice_date"), cutoff)


def split_name(cutoff: date) -> Column:
    """Return the name of a basket's split: ``train`` or ``test``."""
    return when(is_training(cutoff), "train").otherwise("test")


def split_by_time(
    baskets: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split baskets into training and test sets at the cutoff."""
    return baskets.filter(is_training(cutoff)), baskets.filter(~is_training(cutoff))


def dataset_shapes(baskets: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return row and column counts of the order table, feature matrix and both splits, without computing features."""
    is_train = is_training(cutoff)
    num_features = len(MODEL_FEATURES)
    shapes = array(
        named_struct(
            dataset="baskets", row_count=count("*"), column_count=len(ORDER_COLUMNS)
        ),
        named_struct(
            dataset="features", row_count=count("*"), column_count=num_features
        ),
        named_struct(
            dataset="train", row_count=count_if(is_train), column_count=num_features
        ),
        named_struct(
            dataset="test", row_count=count_if(~is_train), column_count=num_features
        ),
    )
    return baskets.agg(shapes.alias("shapes")).select(inline("shapes"))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return the count and share of baskets per ``label`` in each ``split`` and overall (as split ``all``)."""
    return (
        labelled.groupBy("split", "label")
        .count()
        .withColumn("split", explode(array("split", lit("all"))))
        .groupBy("split", "label")
        .agg(F.sum("count").alias("baskets"))
        .withColumn(
            "share", col("baskets") / F.sum("baskets").over(Window.partitionBy("split"))
        )
    )


def with_country_codes(baskets: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``country_code``, the country's zero-based index in name order, and a ``seen_in_train`` flag."""
    baskets = materialize(baskets)
    countries = baskets.groupBy("country").agg(
        bool_or(is_training(cutoff)).alias("seen_in_train")
    )
    codes = with_rank(countries, ["country"]).select(
        "country", (col("place") - 1).alias("country_code"), "seen_in_train"
    )
    return lookup_join(baskets, codes, ["country"])
