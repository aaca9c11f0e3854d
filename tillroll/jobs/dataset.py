"""Feature engineering job that builds labelled training and test sets from clean lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tillroll.jobs.cleaning import CLEAN_REJECTED_RECORDS
from tillroll.operators import features, profiling
from tillroll.operators.baskets import CHEAP_BELOW
from tillroll.runtime import files
from tillroll.schemas import CLEAN_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_lines


@dataclass(frozen=True)
class ModelDataset:
    """Train and test sets with ``invoice_no``, ``customer_id``, ``label`` and a ``features`` struct of model inputs."""

    train: DataFrame
    test: DataFrame

    def flattened(self) -> DataFrame:
        """Union both sets into one DataFrame with a column per feature and a ``split`` column."""
        combined = self.train.withColumn("split", lit("train")).unionByName(
            self.test.withColumn("split", lit("test"))
        )
        return combined.select(
            "invoice_no", "customer_id", "features.*", "label", "split"
        )


def write_model_dataset(
    spark: SparkSession,
    clean_path: str,
    output: str,
    cutoff: date = features.DEFAULT_CUTOFF,
    cheap_below: float = CHEAP_BELOW,
    date_formats: Sequence[str] = (),
) -> ModelDataset:
    """Write ``train`` and ``test`` with their ``shapes`` and ``class_balance`` summaries under ``output``.

    The input lines are used as is and not cleaned again. Features are computed before the split because a
    test order's history includes training orders.
    """
    rejected_path = files.join(output, CLEAN_REJECTED_RECORDS)
    lines = load_lines(
        spark,
        clean_path,
        CLEAN_LINE,
        rejected_path,
        reused=True,
        date_formats=date_formats,
    )
    train, test = features.split_by_time(
        features.order_features(lines, cheap_below), cutoff
    )
    columns = [
        "invoice_no",
        "customer_id",
        features.return_label().alias("label"),
        struct(*features.MODEL_FEATURES).alias("features"),
    ]
    splits = sinks.write_tables(
        {"train": train.select(columns), "test": test.select(columns)}, output
    )
    dataset = ModelDataset(**splits)
    summaries = {
        "shapes": profiling.shapes(
            {name: df.select("features.*") for name, df in splits.items()}
        ),
        "class_balance": features.class_balance(dataset.flattened()),
    }
    sinks.write_summaries(summaries, output)
    return dataset
