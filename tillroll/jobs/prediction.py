"""Model jobs for training, scoring, evaluation and prediction export.

Each job writes to its ``output`` directory: ``predictions`` as CSV, ``roc_auc`` and ``classification_report`` as
Parquet and, for training jobs, the ``model``. Each job returns its predictions.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by

from tillroll.ml import experiments
from tillroll.ml.model import DEFAULT_SETTINGS, ReturnModel, TreeSettings
from tillroll.operators import evaluation
from tillroll.operators.baskets import CHEAP_BELOW, aggregate_baskets, basket_headers
from tillroll.operators.features import (
    DEFAULT_CUTOFF,
    order_features,
    return_label,
    with_features,
)
from tillroll.operators.history import with_gaps
from tillroll.operators.joins import Lookup
from tillroll.operators.returns import RETURN_HORIZON_DAYS, label_returned_within
from tillroll.runtime import files
from tillroll.runtime.scratch import materialize
from tillroll.schemas import BASKET_KEYS, PREDICTION
from tillroll.sources import sinks

MODEL = "model"
PREDICTIONS = "predictions"


def train_and_predict(
    lines: DataFrame,
    output: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
    cheap_below: float = CHEAP_BELOW,
) -> DataFrame:
    """Train a return classifier on orders before the cutoff and score the remaining orders."""
    experiment = experiments.train_return_model(
        order_features(lines, cheap_below), cutoff, settings
    )
    return _publish_experiment(experiment, cheap_below, output)


def predict_returns_within(
    lines: DataFrame,
    output: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
    horizon_days: int = RETURN_HORIZON_DAYS,
    cheap_below: float = CHEAP_BELOW,
) -> DataFrame:
    """Train a model to predict returns within the horizon, and score sales with known outcomes from the cutoff on."""
    orders_df = order_features(lines, cheap_below)
    labels_df = label_returned_within(lines, horizon_days)
    experiment = experiments.train_return_horizon_model(
        orders_df, labels_df, cutoff, settings, horizon_days
    )
    return _publish_experiment(experiment, cheap_below, output)


def score_new_lines(
    existing_df: DataFrame, new_df: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score every basket that has a line in ``new_df`` with a saved model, and return the scores with features.

    Both inputs hold clean lines. ``existing_df`` supplies the rest of those baskets and their customers' histories.
    A model with a horizon scores only sales to known customers. Their outcomes are not yet known, so the label is
    null and no evaluation metrics are written.
    """
    model = ReturnModel.load(existing_df.sparkSession, model_path)
    existing_df = existing_df.drop("description")
    new_df = materialize(new_df.select(existing_df.columns))
    updated_keys = Lookup.of_keys(new_df, BASKET_KEYS)
    history_df = basket_headers(
        updated_keys.exclude(
            Lookup.of_keys(new_df, ["customer_id"]).filter(existing_df)
        )
    )
    updated_df = aggregate_baskets(
        materialize(updated_keys.filter(existing_df).unionByName(new_df)),
        model.cheap_below,
    )
    scored_df = model.score(
        with_features(with_gaps(updated_df, history_df), model.usual_gap).filter(
            model.applies()
        )
    )
    if model.horizon_days is None:
        return publish_predictions(
            scored_df.withColumn("true_return", return_label()), output
        )
    predictions_df = materialize(
        scored_df.withColumn("true_return", lit(None).cast("int"))
    )
    sinks.export_predictions(predictions_df, files.join(output, PREDICTIONS))
    return predictions_df


def publish_predictions(scored_df: DataFrame, output: str) -> DataFrame:
    """Export scored baskets, then write and log their ROC AUC and classification report."""
    scored_df = materialize(scored_df)
    sinks.export_predictions(scored_df, files.join(output, PREDICTIONS))
    metrics = {
        "roc_auc": evaluation.roc_auc(evaluation.threshold_counts(scored_df)),
        "classification_report": evaluation.classification_report(scored_df),
    }
    sinks.write_summaries(metrics, output)
    return scored_df


def write_diagnostics(
    model: ReturnModel, scored_df: DataFrame, output: str
) -> DataFrame:
    """Write the tables for a model's four diagnostic charts and return a one-row summary.

    The tables are ``roc_curve``, ``precision_recall_curve``, ``confusion_matrix`` and ``feature_importance``.
    """
    scored_df = materialize(scored_df.select("true_return", "prob_return"))
    threshold_counts_df = materialize(evaluation.threshold_counts(scored_df))
    chart_tables = {
        "roc_curve": evaluation.roc_curve(threshold_counts_df),
        "precision_recall_curve": evaluation.precision_recall_curve(
            threshold_counts_df
        ),
        "confusion_matrix": evaluation.confusion_matrix(scored_df),
        "feature_importance": experiments.split_importance(
            scored_df.sparkSession, model
        ),
    }
    written_tables = sinks.write_tables(chart_tables, output)
    auc = (
        evaluation.curve_area(written_tables["roc_curve"]).select("curve_area").scalar()
    )
    top_feature = (
        written_tables["feature_importance"].agg(min_by("feature", "place")).scalar()
    )
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return evaluation.confusion_counts(scored_df).select(
        (tn + fp + fn + tp).alias("test_baskets"),
        (fn + tp).alias("positives"),
        auc.alias("curve_area"),
        "*",
        top_feature.alias("top_feature"),
    )


def _publish_experiment(
    experiment: experiments.Experiment, cheap_below: float, output: str
) -> DataFrame:
    replace(experiment.model, cheap_below=cheap_below).save(
        experiment.test.sparkSession, files.join(output, MODEL)
    )
    return publish_predictions(
        experiment.test_scores().select(PREDICTION.names), output
    )
