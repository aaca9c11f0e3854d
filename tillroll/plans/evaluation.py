"""Queries that evaluate and export the scores of a previously trained model."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.prediction import PREDICTIONS
from tillroll.operators import binned_evaluation, evaluation
from tillroll.runtime.scratch import new_scratch_path
from tillroll.sources import sinks
from tillroll.sources.tables import SCORED_ORDERS


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the positive and negative class counts."""
    return evaluation.roc_auc(_load_threshold_counts(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant points."""
    return evaluation.roc_curve(_load_threshold_counts(spark, data_dir))


def roc_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trapezoidal area under ``roc_curve`` to verify that dropping points preserves the AUC."""
    return evaluation.curve_area(roc_curve(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve."""
    return evaluation.precision_recall_curve(_load_threshold_counts(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the classification threshold that maximizes F1."""
    return evaluation.best_f1_threshold(_load_threshold_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and averages."""
    return evaluation.classification_report(SCORED_ORDERS.read(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by actual and predicted class."""
    return evaluation.confusion_matrix(SCORED_ORDERS.read(spark, data_dir))


def evaluation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, precision, recall and F1 per country."""
    return evaluation.evaluate_groups(SCORED_ORDERS.read(spark, data_dir), ["country"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.001 without sorting the scores."""
    return binned_evaluation.approx_roc_auc(SCORED_ORDERS.read(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a downsampled ROC curve for plotting."""
    return binned_evaluation.approx_roc_curve(SCORED_ORDERS.read(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed return rates in ten score bins to assess probability calibration."""
    return evaluation.calibration(SCORED_ORDERS.read(spark, data_dir))


def export_predictions_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert scores to predicted classes, export them as CSV and return the reloaded export."""
    predictions = evaluation.with_predicted_class(SCORED_ORDERS.read(spark, data_dir))
    return sinks.export_predictions(
        predictions, output or new_scratch_path(spark, PREDICTIONS)
    )


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_counts(SCORED_ORDERS.read(spark, data_dir))
