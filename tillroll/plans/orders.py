"""Queries for basket aggregation, feature engineering, labelling and training data checks."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.dataset import write_model_dataset
from tillroll.jobs.monitoring import write_drift_report
from tillroll.operators import (
    baskets,
    evaluation,
    features,
    history,
    profiling,
    returns,
)
from tillroll.operators.features import (
    DEFAULT_CUTOFF,
    MODEL_FEATURES,
    ORDER_COLUMNS,
    SIGNED_FEATURES,
)
from tillroll.plans.inputs import (
    load_clean_ledger,
    load_ledger_orders,
    load_raw_and_clean,
)
from tillroll.runtime.scratch import materialize, new_scratch_path
from tillroll.schemas import BASKET_KEYS
from tillroll.sources.tables import CLEAN_CSV_RECORDS


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its basket, calendar and customer history features."""
    return load_ledger_orders(spark, data_dir).select(ORDER_COLUMNS)


def build_model_dataset(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write training and test sets built from the pre-cleaned CSV files and return both as one DataFrame."""
    output = output or new_scratch_path(spark, "model_dataset")
    return write_model_dataset(
        spark, CLEAN_CSV_RECORDS.path(data_dir), output
    ).flattened()


def aggregate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its size, prices, value, timestamp and return flag."""
    return baskets.aggregate_baskets(load_clean_ledger(spark, data_dir))


def basket_calendar_and_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's calendar and size features, using absolute values to avoid leaking the return label."""
    calendar_columns = ["month", "weekday", "hour", "is_weekend", "quarter"]
    basket_features = features.with_magnitudes(
        features.with_calendar(aggregate_baskets(spark, data_dir))
    )
    return basket_features.select(
        *BASKET_KEYS,
        *calendar_columns,
        "abs_basket_size",
        "abs_total_value",
        "diversity",
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, compute the customer's prior orders, prior returns and days since the previous order."""
    return history.with_history(_load_basket_headers(spark, data_dir)).select(
        history.HISTORY_COLUMNS
    )


def order_history_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past-return counts that leak across customer boundaries, to reconcile tables with that bug."""
    carry_over_history = history.with_carried_over_returns(
        history.with_history(_load_basket_headers(spark, data_dir))
    )
    return carry_over_history.select(
        *BASKET_KEYS, "past_orders", "past_returns", "return_rate"
    )


def impute_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing gaps between orders with the overall median and, separately, the training set median."""
    gaps = materialize(
        customer_order_history(spark, data_dir).select(
            *BASKET_KEYS, "invoice_date", "gap_days"
        )
    )
    train, _ = features.split_by_time(gaps)
    return gaps.select(
        *BASKET_KEYS,
        "gap_days",
        features.recency(history.median_gap(gaps)).alias("recency"),
        features.recency(history.median_gap(train)).alias("recency_train_fit"),
    )


def encode_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order's country as a stable category code and flag whether it appears in the training set."""
    return features.with_country_codes(_load_basket_headers(spark, data_dir)).select(
        *BASKET_KEYS, "country_code", "seen_in_train"
    )


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for every dataset, from the raw lines to the training and test sets."""
    lines_by_stage = load_raw_and_clean(spark, data_dir)
    return profiling.shapes(lines_by_stage).unionByName(
        features.dataset_shapes(baskets.basket_headers(lines_by_stage["clean"]))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the return label, overall and per train/test split."""
    split_and_label_columns = {
        "split": features.split_name(DEFAULT_CUTOFF),
        "label": features.return_label(),
    }
    return features.class_balance(
        _load_basket_headers(spark, data_dir).withColumns(split_and_label_columns)
    )


def model_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model feature's data type and missing values in the training and test sets."""
    train, test = features.split_by_time(order_features(spark, data_dir))
    return profiling.column_profile(
        {"train": train.select(*MODEL_FEATURES), "test": test.select(*MODEL_FEATURES)}
    )


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for target leakage before training by measuring how well each numeric feature alone predicts the label."""
    numeric_features = [
        name for name in SIGNED_FEATURES + MODEL_FEATURES if name != "country"
    ]
    return evaluation.screen_for_leakage(
        order_features(spark, data_dir), numeric_features
    )


def returned_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale by whether the customer returned any of its products within 30 days."""
    return returns.label_returned_within(load_clean_ledger(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the customer's latest prior purchase of that product and compute the delay."""
    return returns.match_returns_to_sales(load_clean_ledger(spark, data_dir))


def return_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return delay distribution to show what share of returns a horizon such as 30 days covers."""
    return returns.delay_profile(match_returns_to_sales(spark, data_dir))


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales fully reversed by a credit note, which inflate both best-seller and return metrics."""
    return returns.cancelled_orders(load_clean_ledger(spark, data_dir))


def feature_drift_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each model feature's monthly drift relative to the training set."""
    return write_drift_report(
        load_clean_ledger(spark, data_dir),
        output or new_scratch_path(spark, "feature_drift"),
    )


def _load_basket_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_headers(load_clean_ledger(spark, data_dir))
