"""Reproduce the seeded binning and sampling of a ``GBTClassifier`` so that block-based training matches it.

PySpark does not expose split thresholds or feature subsets, so they come from Spark ML's internal JVM helpers.
"""

import json
from collections.abc import Iterator

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, rand, transform


class Sampling:
    """The bins and random samples that the classifier would use for the checkpointed examples.

    A value's bin index is the number of its feature's ``thresholds`` below it. A ``categorical`` feature has one bin
    per category index.
    """

    def __init__(self, classifier: GBTClassifier, examples: DataFrame) -> None:
        self._classifier = classifier
        self._jvm = examples.sparkSession._jvm
        java_estimator = classifier._to_java()
        jdf = examples._jdf
        categories = self._helper("ml.util.MetadataUtils").getCategoricalFeatures(
            jdf.schema().apply("features")
        )
        algo = self._helper("mllib.tree.configuration.Algo").Classification()
        instances = self._helper("ml.util.DatasetUtils").extractInstances(
            java_estimator, jdf, self._jvm.scala.Some(2)
        )
        metadata = self._helper("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            instances,
            java_estimator.getOldBoostingStrategy(categories, algo).treeStrategy(),
            1,
            classifier.getFeatureSubsetStrategy(),
        )
        random_forest = self._helper("ml.tree.impl.RandomForest")
        self._features_per_node = metadata.numFeaturesPerNode()
        self.categorical = {
            feature
            for feature in range(metadata.numFeatures())
            if metadata.isCategorical(feature)
        }
        self.thresholds = [
            (
                np.arange(metadata.numSplits(feature), dtype=float)
                if feature in self.categorical
                else np.array([split.threshold() for split in splits])
            )
            for feature, splits in enumerate(
                random_forest.findSplits(instances, metadata, classifier.getSeed())
            )
        ]
        self.bin_counts = [len(thresholds) + 1 for thresholds in self.thresholds]

    def row_draws(self) -> Column:
        """Return a boolean array column marking which trees sample each row. Rows must keep their original position."""
        seed = self._classifier.getSeed()
        subsampling_rate = self._classifier.getSubsamplingRate()
        draws = [
            rand(seed + tree_index + 1)
            for tree_index in range(max(self._classifier.getMaxIter(), 1))
        ]
        return transform(array(*draws), lambda draw: draw < subsampling_rate)

    def feature_draws(self, tree_index: int) -> Iterator[list[int]]:
        """Yield the candidate feature subset for each successive node of tree ``tree_index``."""
        num_features = len(self.thresholds)
        jvm = self._jvm
        next_seed = jvm.java.util.Random(
            self._classifier.getSeed() + tree_index
        ).nextLong
        features = jvm.scala.runtime.RichInt(0).until(num_features)
        class_tag = jvm.scala.reflect.ClassTag.Int()
        sample = self._helper("util.random.SamplingUtils").reservoirSampleAndCount
        to_str = jvm.java.util.Arrays.toString
        while True:
            yield json.loads(
                to_str(
                    sample(
                        features.iterator(),
                        self._features_per_node,
                        next_seed(),
                        class_tag,
                    )._1()
                )
            )

    def _helper(self, name: str) -> JavaObject:
        return getattr(getattr(self._jvm, f"org.apache.spark.{name}$"), "MODULE$")
