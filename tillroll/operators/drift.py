"""Measure feature drift relative to the orders the model was trained on."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.features import DEFAULT_CUTOFF, MODEL_FEATURES, is_training
from tillroll.operators.frames import named_struct
from tillroll.operators.windows import group_sum, sliced_window, sum_before

# Rounding precision, so that ratios differing only by floating-point error count as one value.
DECIMALS = 9

_KEYS = ["month_start", "feature"]


def feature_drift(orders: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compare each feature's training distribution with its distribution in each month from the cutoff on.

    Returns the non-null and null counts of both samples and their ``distance``: the exact Kolmogorov-Smirnov statistic
    for numeric features and the total variation distance for the country. Both range from 0 to 1, and are null if
    either sample has no values. Undated orders are excluded.
    """
    test_month = when(~is_training(cutoff), month_start(col("invoice_date"))).alias(
        "month_start"
    )
    feature_structs = [
        (
            named_struct(
                feature=name, number=lit(None).cast("double"), category=col(name)
            )
            if name == "country"
            else named_struct(
                feature=name,
                number=col(name).cast("double"),
                category=lit(None).cast("string"),
            )
        )
        for name in MODEL_FEATURES
    ]
    feature_values = orders.dropna(subset="invoice_date").select(
        test_month, inline(array(*feature_structs))
    )

    # Aggregate the training values once and replicate only their counts for each month.
    months = orders.select(test_month).agg(collect_set("month_start")).scalar()
    is_train = isnull("month_start")
    has_value = isnotnull("number") | isnotnull("category")
    conditions = {
        "in_train": is_train & has_value,
        "train_nulls": is_train & ~has_value,
        "in_month": ~is_train & has_value,
        "month_nulls": ~is_train & ~has_value,
    }
    counts = (
        feature_values.groupBy(feature_values.columns)
        .count()
        .withColumn("months", when(is_train, months).otherwise(array("month_start")))
        .withColumn("month", explode("months"))
        .groupBy(
            "month", "feature", F.round("number", DECIMALS).alias("rounded"), "category"
        )
        .agg(
            *[
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumnRenamed("month", "month_start")
    )

    train_count = col("in_train")
    month_count = col("in_month")
    cumulative_counts = sliced_window(
        counts,
        _KEYS,
        ["rounded", "category"],
        train_below=sum_before(train_count),
        month_below=sum_before(month_count),
        train_total=group_sum(train_count),
        month_total=group_sum(month_count),
    )
    pmf_diff = try_divide(train_count, "train_total") - try_divide(
        month_count, "month_total"
    )
    cdf_diff = try_divide("train_below", "train_total") - try_divide(
        "month_below", "month_total"
    )
    distance = when(col("feature") == "country", F.sum(F.abs(pmf_diff)) / 2).otherwise(
        F.max(F.abs(cdf_diff))
    )
    return cumulative_counts.groupBy(_KEYS).agg(
        F.sum(train_count).alias("train_values"),
        F.sum("train_nulls").alias("train_nulls"),
        F.sum(month_count).alias("month_values"),
        F.sum("month_nulls").alias("month_nulls"),
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
    )
