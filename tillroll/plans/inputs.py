"""Input loading and model training helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.ml.experiments import Experiment, train_return_model
from tillroll.ml.model import TreeSettings
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import order_features
from tillroll.sources.tables import INVOICE_LINES


def load_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ledger's invoice lines."""
    return clean_lines(INVOICE_LINES.read(spark, data_dir))


def load_raw_and_clean(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the ledger's invoice lines before and after cleaning."""
    raw_lines = INVOICE_LINES.read(spark, data_dir)
    return {"raw": raw_lines, "clean": clean_lines(raw_lines)}


def load_ledger_orders(
    spark: SparkSession, data_dir: str, totals: DataFrame | None = None
) -> DataFrame:
    """Load the ledger's orders with all features, reusing its precomputed basket ``totals`` if provided."""
    return order_features(load_clean_ledger(spark, data_dir), totals=totals)


def train_ledger_experiment(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings,
    totals: DataFrame | None = None,
) -> Experiment:
    """Train the return classifier on ledger orders before the default cutoff."""
    return train_return_model(
        load_ledger_orders(spark, data_dir, totals), settings=settings
    )
