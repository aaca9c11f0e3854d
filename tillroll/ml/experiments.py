"""Time-based train/test experiments and diagnostics for the resulting models.

``orders`` is always the output of ``tillroll.operators.features.order_features``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    exp,
    least,
    lit,
    log1p,
    make_ym_interval,
    when,
)

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.ml.model import DEFAULT_SETTINGS, ReturnModel, TreeSettings, train_model
from tillroll.operators import evaluation
from tillroll.operators.features import (
    DEFAULT_CUTOFF,
    MODEL_FEATURES,
    SIGNED_FEATURES,
    recency,
    return_label,
    split_by_time,
    get_imputed_gap,
)
from tillroll.operators.frames import union_all
from tillroll.operators.history import median_gap
from tillroll.operators.returns import RETURN_HORIZON_DAYS
from tillroll.operators.windows import top_n
from tillroll.runtime.concurrency import run_concurrently
from tillroll.runtime.scratch import materialize
from tillroll.schemas import BASKET_KEYS

BACKTEST_CUTOFFS = (date(2011, 9, 1), date(2011, 10, 1), date(2011, 11, 1))
TOP_FEATURES = 15

# Probability floor that keeps the log loss of a confidently wrong prediction finite.
MIN_PROBABILITY = 1e-15

# Boosting caches each basket's binned features, three rounds of scores and its residual, all as Java objects.
CACHED_BYTES_PER_BASKET = 300


@dataclass(frozen=True)
class Experiment:
    """A fitted model with its labelled training and test sets."""

    model: ReturnModel
    train: DataFrame
    test: DataFrame

    def test_scores(self) -> DataFrame:
        """Return the test baskets with their predictions."""
        return self.model.score(self.test)


def split_labelled_orders(
    orders: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split orders into training and test sets, with ``true_return`` marking baskets that are themselves returns."""
    return split_by_time(orders.withColumn("true_return", return_label()), cutoff)


def estimate_fit_cache_bytes(train: DataFrame) -> int:
    """Estimate the bytes cached during training. Data that spills to disk is re-read for each tree level."""
    return train.count() * CACHED_BYTES_PER_BASKET


def train_return_model(
    orders: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> Experiment:
    """Train a model on the baskets before the cutoff to classify whether a basket is a return."""
    train, test = split_labelled_orders(orders, cutoff)
    return Experiment(
        train_model(train, settings, usual_gap=get_imputed_gap(orders)), train, test
    )


def train_return_horizon_model(
    orders: DataFrame,
    labels: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
    horizon_days: int = RETURN_HORIZON_DAYS,
) -> Experiment:
    """Train a model to predict which sales lead to a return, using ``labels`` from ``returns.label_returned_within``.

    Sales in the last ``horizon_days`` before the cutoff are excluded, as their labels would leak test-period data.
    """
    known_labels = labels.filter(col("label").isNotNull()).select(
        *BASKET_KEYS, col("label").alias("true_return")
    )
    sales = materialize(orders.join(known_labels, BASKET_KEYS))
    train, _ = split_by_time(sales, cutoff - timedelta(days=horizon_days))
    _, test = split_by_time(sales, cutoff)
    model = train_model(train, settings, usual_gap=get_imputed_gap(orders))
    return Experiment(replace(model, horizon_days=horizon_days), train, test)


def split_importance(
    spark: SparkSession, model: ReturnModel, count: int = TOP_FEATURES
) -> DataFrame:
    """Return the top features by split count. Unused features are omitted."""
    split_counts = model.split_counts()
    importance = spark.createDataFrame(
        [
            (feature, num_splits, split_counts.total())
            for feature, num_splits in split_counts.items()
        ],
        "feature string, splits bigint, total_splits bigint",
    )
    return top_n(importance, count, [desc("splits"), "feature"])


def losses_by_round(experiment: Experiment) -> DataFrame:
    """Compute the mean training and test log loss after each boosting round."""
    is_train = col("is_train")
    all_baskets = experiment.train.withColumn("is_train", lit(True)).unionByName(
        experiment.test.withColumn("is_train", lit(False))
    )
    true_class_log_odds = when(evaluation.is_positive(), col("log_odds")).otherwise(
        -col("log_odds")
    )
    loss = least(log1p(exp(-true_class_log_odds)), lit(-math.log(MIN_PROBABILITY)))
    return (
        experiment.model.log_odds_by_round(
            all_baskets, keep=["is_train", "true_return"]
        )
        .groupBy("round_no")
        .agg(
            count_if(is_train).alias("train_baskets"),
            count_if(~is_train).alias("test_baskets"),
            avg(when(is_train, loss)).alias("train_loss"),
            avg(when(~is_train, loss)).alias("test_loss"),
        )
    )


def learning_curve(
    orders: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``losses_by_round`` for ``train_return_model``. An empty training set gives no model and null losses."""
    train, test = split_labelled_orders(orders, cutoff)
    if not train.isEmpty():
        return losses_by_round(train_return_model(orders, cutoff, settings))
    return orders.sparkSession.range(1, settings.trees + 1).select(
        col("id").cast("int").alias("round_no"),
        _count(0).alias("train_baskets"),
        _count(test.count()).alias("test_baskets"),
        *[lit(None).cast("double").alias(name) for name in ("train_loss", "test_loss")],
    )


def compare_signed_features(
    orders: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare test ROC AUC with and without the signed features to measure their target leakage."""
    train, test = split_labelled_orders(orders, cutoff)
    variants = {"unsigned": MODEL_FEATURES, "signed": MODEL_FEATURES + SIGNED_FEATURES}

    def evaluate_variant(name: str) -> DataFrame:
        result = _evaluate_holdout(train, test, settings, variants[name]).drop(
            "train_returns"
        )
        return result.select(
            lit(name).alias("variant"),
            lit(len(variants[name])).alias("feature_count"),
            "*",
        )

    return union_all(
        run_concurrently(
            orders.sparkSession,
            evaluate_variant,
            variants,
            estimate_fit_cache_bytes(train),
        ).values()
    )


def backtest(
    orders: DataFrame,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each cutoff, train on all earlier baskets and evaluate on the following month.

    No data after a cutoff leaks into its model, even through the median used to impute missing gaps.
    """

    def evaluate_cutoff(cutoff: date) -> DataFrame:
        train, holdout = split_labelled_orders(orders, cutoff)
        test = holdout.filter(
            col("invoice_date")
            < timestamp_ntz_literal(cutoff) + make_ym_interval(months=lit(1))
        )
        imputed = recency(median_gap(train))
        result = _evaluate_holdout(
            train.withColumn("recency", imputed),
            test.withColumn("recency", imputed),
            settings,
        )
        return result.select(
            timestamp_ntz_literal(cutoff).cast("date").alias("cutoff"), "*"
        )

    largest_train, _ = split_by_time(orders, max(cutoffs))
    return union_all(
        run_concurrently(
            orders.sparkSession,
            evaluate_cutoff,
            cutoffs,
            estimate_fit_cache_bytes(largest_train),
        ).values()
    )


def _evaluate_holdout(
    train: DataFrame,
    test: DataFrame,
    settings: TreeSettings,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return one row with each set's basket and return counts and the test ROC AUC (null if either lacks a class)."""
    positives, negatives = train.agg(*evaluation.class_counts()).first()
    if positives and negatives:
        scored = train_model(train, settings, features=features).score(test)
        metrics = evaluation.roc_auc(evaluation.threshold_counts(scored))
    else:
        test_counts = test.agg(*evaluation.class_counts()).toDF(
            "positives", "negatives"
        )
        metrics = test_counts.withColumn("roc_auc", lit(None).cast("double"))
    return metrics.select(
        _count(positives + negatives).alias("train_baskets"),
        _count(positives).alias("train_returns"),
        (col("positives") + col("negatives")).alias("test_baskets"),
        col("positives").alias("test_returns"),
        "roc_auc",
    )


def _count(number: int) -> Column:
    return lit(number).cast("long")
