"""Training and diagnostic queries for the return classifier.

Each query trains the models it needs. Training is deterministic, so results are consistent across queries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import prediction
from tillroll.jobs.end_to_end import run_end_to_end
from tillroll.jobs.tuning import CANDIDATES, Candidate, tune_model
from tillroll.ml import experiments
from tillroll.ml.model import DEFAULT_SETTINGS, TreeSettings
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import deduplicate_deliveries
from tillroll.plans.inputs import (
    load_clean_ledger,
    train_ledger_experiment,
    load_ledger_orders,
)
from tillroll.runtime import files
from tillroll.runtime.scratch import new_scratch_path
from tillroll.schemas import BASKET_KEYS
from tillroll.sources.tables import LINE_DELIVERIES, RAW_CSV_RECORDS


def train_and_predict_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_SETTINGS,
    output: str | None = None
) -> DataFrame:
    """Train on the orders before the cutoff, then score, evaluate and export all later orders."""
    output = output or new_scratch_path(spark, "return_model")
    return prediction.train_and_predict(
        load_clean_ledger(spark, data_dir), output, settings=settings
    )


def predict_return_within_30_days(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_SETTINGS,
    output: str | None = None
) -> DataFrame:
    """Predict whether each sale after the cutoff will have a product returned within 30 days."""
    output = output or new_scratch_path(spark, "return_horizon_model")
    return prediction.predict_returns_within(
        load_clean_ledger(spark, data_dir), output, settings=settings
    )


def returns_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_SETTINGS,
    output: str | None = None
) -> DataFrame:
    """Run the resumable end-to-end pipeline from raw CSV files to exported predictions."""
    output = output or new_scratch_path(spark, "end_to_end")
    return run_end_to_end(
        spark, RAW_CSV_RECORDS.path(data_dir), output, settings=settings
    )


def model_diagnostics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_SETTINGS,
    output: str | None = None
) -> DataFrame:
    """Write the tables for the model's four diagnostic charts and return a one-row summary."""
    experiment = train_ledger_experiment(spark, data_dir, settings)
    output = output or new_scratch_path(spark, "diagnostics")
    return prediction.write_diagnostics(
        experiment.model, experiment.test_scores(), output
    )


def feature_split_importance(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the model's features by the number of tree splits that use them."""
    return experiments.split_importance(
        spark, train_ledger_experiment(spark, data_dir, settings).model
    )


def boosting_round_losses(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute training and test loss per boosting round to check for convergence and overfitting."""
    return experiments.learning_curve(
        load_ledger_orders(spark, data_dir), settings=settings
    )


def leakage_model_comparison(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much target leakage from signed quantities and values inflates the test ROC AUC."""
    return experiments.compare_signed_features(
        load_ledger_orders(spark, data_dir), settings=settings
    )


def rolling_cutoff_backtest(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the test ROC AUC of models retrained at three monthly cutoffs."""
    return experiments.backtest(load_ledger_orders(spark, data_dir), settings=settings)


def tune_return_model(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[Candidate] = CANDIDATES,
    output: str | None = None
) -> DataFrame:
    """Validate hyperparameters and low-price thresholds on September data, then refit, test and save the best model."""
    return tune_model(
        load_clean_ledger(spark, data_dir),
        output or new_scratch_path(spark, "tuning"),
        candidates,
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_SETTINGS,
    output: str | None = None
) -> DataFrame:
    """Save a model trained on the ledger, reload it and score the orders that have delivered lines."""
    delivered_lines = deduplicate_deliveries(
        clean_lines(LINE_DELIVERIES.read(spark, data_dir))
    )
    output = output or new_scratch_path(spark, "new_scores")
    model_path = files.join(output, prediction.MODEL)
    train_ledger_experiment(spark, data_dir, settings).model.save(spark, model_path)
    return prediction.score_new_lines(
        load_clean_ledger(spark, data_dir), delivered_lines, model_path, output
    ).select(
        *BASKET_KEYS,
        "abs_basket_size",
        "recency",
        "true_return",
        "predicted_return",
        "prob_return"
    )
