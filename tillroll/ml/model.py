"""Gradient-boosted trees that predict ``true_return`` from basket features.

At a split, Spark routes a category with no rows at that node to the branch with the higher label. The trees are
therefore trained on the inverted label, which biases rare countries towards the majority class: no return.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tillroll.ml.boosting import fit_trees
from tillroll.ml.encoding import FeatureEncoder
from tillroll.operators.baskets import CHEAP_BELOW
from tillroll.operators.evaluation import with_predicted_class
from tillroll.operators.features import MODEL_FEATURES
from tillroll.operators.returns import is_traceable_sale
from tillroll.runtime import files
from tillroll.runtime.scratch import materialize
from tillroll.schemas import BASKET_KEYS

TREE_LABEL = "no_return"

_ROWS_FOR_ONE_TASK = 6400
_MAX_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    bins: int = 64
    min_leaf_rows: int = 10
    # Every split on country stores a set of categories, so training fails above this cardinality.
    category_limit: int = 10_000


DEFAULT_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class ReturnModel:
    """Fitted trees, their hyperparameters and the state needed to compute the same features at inference time.

    ``usual_gap`` imputes missing recency values, and ``cheap_below`` is the price under which a line counts as cheap.
    The model predicts whether a basket is a return or, if ``horizon_days`` is set, whether a return will follow.
    """

    trees: GBTClassificationModel
    encoder: FeatureEncoder
    usual_gap: float | None
    horizon_days: int | None = None
    cheap_below: float = CHEAP_BELOW
    settings: TreeSettings = DEFAULT_SETTINGS

    def applies(self) -> Column:
        """Return a predicate for eligible baskets. Horizon models apply only to sales to known customers."""
        return lit(True) if self.horizon_days is None else is_traceable_sale()

    def score(self, baskets: DataFrame) -> DataFrame:
        """Add ``prob_return`` and ``predicted_return``. Rows with null features or unseen countries are scored too."""
        probability = vector_to_array(col("probability"))[0].alias("prob_return")
        scored = self.trees.transform(self.encoder.encode(baskets))
        return with_predicted_class(scored.select(*baskets.columns, probability))

    def log_odds_by_round(self, baskets: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per basket and ``round_no``, with the ``log_odds`` of a return after that many trees."""
        # Leaf indices follow debug string order. Weighted leaf values sum to half the log odds of the inverted label.
        leaf_values = [
            -2
            * weight
            * np.array(re.findall(r"Predict: (\S+)", tree.toDebugString), float)
            for tree, weight in zip(
                self.trees.trees, self.trees.treeWeights, strict=True
            )
        ]

        def accumulate_log_odds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf_ids = (
                    batch["leaves"]
                    .flatten()
                    .to_numpy()
                    .astype(np.intp)
                    .reshape(-1, len(leaf_values))
                )
                log_odds = np.cumsum(
                    [
                        values[ids]
                        for values, ids in zip(leaf_values, leaf_ids.T, strict=True)
                    ],
                    axis=0,
                )
                by_basket = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(leaf_values), log_odds.T.ravel()
                )
                yield batch.drop_columns("leaves").append_column("sums", by_basket)

        predictions = self.trees.transform(
            self.encoder.encode(baskets), {self.trees.leafCol: "leaves"}
        )
        basket_leaves = predictions.select(
            *keep, vector_to_array(col("leaves")).alias("leaves")
        )
        return (
            basket_leaves.mapInArrow(
                accumulate_log_odds,
                basket_leaves.withColumnRenamed("leaves", "sums").schema,
            )
            .select(*keep, posexplode("sums").alias("round_no", "log_odds"))
            .withColumn("round_no", col("round_no") + 1)
        )

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature across all trees."""
        feature_indices = re.findall(r"If \(feature (\d+) ", self.trees.toDebugString)
        return Counter(self.encoder.features[int(index)] for index in feature_indices)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the folder's latest version. ``load`` returns the previous one until the save commits."""
        trees_dir = files.unique_name("trees")
        countries_dir = files.unique_name("countries")
        self.trees.save(files.join(folder, trees_dir))
        self.encoder.countries().write.parquet(files.join(folder, countries_dir))
        metadata = {
            "trees": trees_dir,
            "countries": countries_dir,
            "features": self.encoder.features,
            "usual_gap": self.usual_gap,
            "horizon_days": self.horizon_days,
            "cheap_below": self.cheap_below,
            "settings": asdict(self.settings),
        }
        _versions(spark, folder).append(metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ReturnModel":
        """Load the latest model version from the folder."""
        metadata = _versions(spark, folder).latest()
        if metadata is None:
            raise FileNotFoundError(f"No model has been saved in {folder}")
        if "countries" not in metadata:
            raise ValueError(
                f"The model in {folder} is from a version that merged rare countries; train it again"
            )
        trees = GBTClassificationModel.load(files.join(folder, metadata["trees"]))
        encoder = FeatureEncoder(
            metadata["features"],
            spark.read.parquet(files.join(folder, metadata["countries"])),
        )
        settings = TreeSettings(**metadata["settings"])
        return cls(
            trees,
            encoder,
            metadata["usual_gap"],
            metadata["horizon_days"],
            metadata["cheap_below"],
            settings,
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a committed model."""
        return _versions(spark, folder).latest() is not None


def train_model(
    baskets: DataFrame,
    settings: TreeSettings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    usual_gap: float | None = None,
) -> ReturnModel:
    """Fit the classifier to all given baskets. Row order and partitioning do not affect the model."""
    encoder = FeatureEncoder.fit(baskets, features)
    if not encoder.baskets:
        raise ValueError(
            "There are no training baskets; check the input and the cutoff"
        )
    if encoder.categories > settings.category_limit:
        raise ValueError(
            f"{encoder.categories} countries are more than the category limit, {settings.category_limit}"
        )
    classifier = GBTClassifier(
        labelCol=TREE_LABEL,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
        maxBins=max(settings.bins, encoder.categories),
        minInstancesPerNode=settings.min_leaf_rows,
    )
    # Spark samples rows by position, so repartition and sort by key, then checkpoint, to make sampling deterministic.
    partitioned = encoder.encode(baskets).repartition(
        _task_count(encoder.baskets), *BASKET_KEYS
    )
    label = (1 - col("true_return")).alias(TREE_LABEL)
    examples = materialize(
        partitioned.sortWithinPartitions(BASKET_KEYS).select("features", label)
    )
    trees = fit_trees(classifier, examples, encoder.baskets, len(features))
    return ReturnModel(trees, encoder, usual_gap, settings=settings)


def _task_count(num_rows: int) -> int:
    """Choose the number of training tasks. Boosting runs hundreds of short jobs, so task count and size scale together.

    The result is a power of two and is independent of cluster size, which would otherwise change the model.
    """
    num_tasks = max(
        1, math.sqrt(num_rows / _ROWS_FOR_ONE_TASK), num_rows / _MAX_ROWS_PER_TASK
    )
    return 2 ** math.ceil(math.log2(num_tasks))


def _versions(spark: SparkSession, folder: str) -> files.Journal:
    return files.Journal(spark, files.join(folder, "journal"))
