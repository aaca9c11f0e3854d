"""Histogram-based training of a ``GBTClassifier`` on large datasets, using cached columnar blocks.

MLlib's ``fit`` caches several Java objects per row and scans them all for every level of every tree.
This module caches columns of bin indices and runs one job per level to aggregate their histograms, computing only the
smaller of two sibling nodes. The driver collects only histograms, whose size is independent of the row count.

Thresholds, row sampling, feature sampling and split selection match MLlib, so the trees do too. They can diverge only
through floating-point rounding, e.g. between splits of exactly equal gain. This module picks the first such split,
whereas MLlib's choice depends on the order in which Spark merges partial aggregates. Subsequent trees then differ too.
"""

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.ml import blocks
from tillroll.ml.sampling import Sampling
from tillroll.runtime import files
from tillroll.runtime.scratch import new_scratch_path

BLOCK_FIT_SETTING = "spark.tillroll.blockFitRows"
# Python tasks have more startup overhead than JVM tasks, which outweighs the speedup below this row count.
DEFAULT_BLOCK_FIT_ROWS = 1_000_000

_MAX_TREE_CELLS = 2**21
_MAX_ROWS_PER_TASK = 4_000_000
_MAX_COLLECTED_BYTES = 32 * 1024 * 1024
_TREES_PER_CHECKPOINT = 20

_SAVED_NODE = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """A tree node and its residual statistics. A split routes ``left_bins`` to ``left``, other bins to ``left + 1``."""

    count: int
    total: float
    squares: float = 0.0
    feature: int = -1
    left_bins: Sequence[int] = ()
    left: int = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.total / max(self.count, 1)

    @property
    def variance(self) -> float:
        return max(self.squares / max(self.count, 1) - self.mean**2, 0.0)


def fit_trees(
    classifier: GBTClassifier, train_df: DataFrame, rows: int, features: int
) -> GBTClassificationModel:
    """Fit the classifier to checkpointed training data with the given row and feature counts.

    Falls back to MLlib's ``fit`` if the row count is below ``BLOCK_FIT_SETTING``, or if a tree level is too wide for
    a single histogram, since MLlib aggregates such levels in batches.
    """
    spark = train_df.sparkSession
    is_small = rows < int(
        spark.conf.get(BLOCK_FIT_SETTING, str(DEFAULT_BLOCK_FIT_ROWS))
    )
    if (
        is_small
        or 2 ** classifier.getMaxDepth() * features * classifier.getMaxBins()
        > _MAX_TREE_CELLS
    ):
        return classifier.fit(train_df)

    sampling = Sampling(classifier, train_df)
    trees = []
    weights = [1.0] + [classifier.getStepSize()] * (classifier.getMaxIter() - 1)
    blocks_rdd = _distribute_blocks(train_df, classifier.getLabelCol(), sampling, rows)
    cached_rdds = []
    scale = blocks.residual_scale(rows)
    try:
        for tree_id, (weight, subsets) in enumerate(
            zip(weights, _prefetch_feature_subsets(sampling, classifier), strict=True)
        ):
            # Blocks are already binary. A serialized cache would compress them, then decompress them for every level.
            cached_rdds.append(blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_id and tree_id % _TREES_PER_CHECKPOINT == 0:
                blocks_rdd.checkpoint()
            tree, prev_leaf_squares = _grow(
                blocks_rdd, tree_id, classifier, sampling, subsets, scale
            )
            if tree_id:
                _set_leaf_squares(trees[-1], prev_leaf_squares, scale)
                cached_rdds.pop(0).unpersist()
            trees.append(tree)
            updates = weight * np.array([node.mean for node in tree])
            blocks_rdd = blocks_rdd.map(
                partial(
                    blocks.add_tree,
                    tree_id,
                    _build_routes(tree, sampling),
                    updates,
                    scale,
                )
            )
        _set_leaf_squares(
            trees[-1], blocks_rdd.map(itemgetter("squares")).reduce(np.add), scale
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_spark_model(spark, classifier, sampling, trees, weights)


def _distribute_blocks(
    train_df: DataFrame, label: str, sampling: Sampling, rows: int
) -> RDD:
    """Pack the training data into blocks and repartition evenly. The partition count is a multiple of the core count."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    input_df = train_df.select(
        vector_to_array(col("features")), sampling.row_draws(), label
    )
    return (
        input_df.toDF("values", "draws", "label")
        .mapInArrow(partial(blocks.pack, sampling.thresholds), "block binary")
        .rdd.zipWithUniqueId()
        .map(lambda row_with_id: (row_with_id[1], row_with_id[0].block))
        .partitionBy(num_cores * math.ceil(rows / num_cores / _MAX_ROWS_PER_TASK))
        .values()
        .map(pickle.loads)
    )


def _prefetch_feature_subsets(
    sampling: Sampling, classifier: GBTClassifier
) -> Iterator[Iterator[list[int]]]:
    """Yield each tree's feature subsets, prefetched while the previous tree trains since they take many JVM calls."""

    def sample_subsets(number: int) -> list[list[int]]:
        return list(
            islice(sampling.feature_draws(number), 2 ** classifier.getMaxDepth() - 1)
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(sample_subsets, 0)
        for tree_id in range(1, classifier.getMaxIter()):
            subsets, future = future.result(), pool.submit(sample_subsets, tree_id)
            yield iter(subsets)
        yield iter(future.result())


def _grow(
    rows: RDD,
    number: int,
    classifier: GBTClassifier,
    sampling: Sampling,
    draws: Iterator[list[int]],
    scale: int,
) -> tuple[list[_Node], np.ndarray]:
    """Grow one tree level by level. Return its nodes and the previous tree's per-leaf sums of squared residuals."""
    bin_offsets = np.cumsum([0, *sampling.bin_counts])

    def aggregate_level(routes: blocks.Routes, node_ids: list[int]) -> list[np.ndarray]:
        partials_rdd = rows.mapPartitions(
            partial(blocks.level_sums, number, routes, node_ids, bin_offsets, scale)
        )
        fits_on_driver = (
            partials_rdd.getNumPartitions() * bin_offsets[-1] * len(node_ids) * 2 * 8
            <= _MAX_COLLECTED_BYTES
        )
        return (
            partials_rdd.reduce(blocks.add_sums)
            if fits_on_driver
            else partials_rdd.treeReduce(blocks.add_sums, depth=3)
        )

    def build_node(histogram: np.ndarray) -> _Node:
        count, total = histogram.sum(axis=1).tolist()
        return _Node(count, total / scale)

    (root_histogram,), (squares,), prev_leaf_squares = aggregate_level([], [0])
    tree, level_stats = [build_node(root_histogram[:, : bin_offsets[1]])], {
        0: (root_histogram, squares)
    }
    for depth in range(1, classifier.getMaxDepth() + 1):
        splits = []
        for node_id, (histogram, squares) in level_stats.items():
            node = tree[node_id]
            feature_histograms = np.split(histogram, bin_offsets[1:-1], axis=1)
            node.squares = int(squares) / scale
            # A pure node (all residuals equal) becomes a leaf without consuming a feature subset.
            if _is_pure(node, histogram, scale):
                continue
            _choose_split(
                node,
                feature_histograms,
                next(draws),
                sampling,
                classifier.getMinInstancesPerNode(),
                scale,
            )
            if node.left_bins:
                node.left, split_hist = len(tree), feature_histograms[node.feature]
                tree += [
                    build_node(split_hist[:, node.left_bins]),
                    build_node(np.delete(split_hist, node.left_bins, axis=1)),
                ]
                splits.append(
                    (
                        node_id,
                        *sorted(
                            [node.left, node.left + 1],
                            key=lambda child_id: tree[child_id].count,
                        ),
                    )
                )
        if not splits or depth == classifier.getMaxDepth():
            break
        *aggregates, _ = aggregate_level(
            _build_routes(tree, sampling), [smaller_id for _, smaller_id, _ in splits]
        )
        child_stats = {}
        for (parent_id, smaller_id, larger_id), *stats in zip(
            splits, *aggregates, strict=True
        ):
            child_stats |= {
                smaller_id: stats,
                larger_id: list(map(np.subtract, level_stats[parent_id], stats)),
            }
        # Nodes consume feature subsets in reverse creation order.
        level_stats = {
            node_id: child_stats[node_id]
            for node_id in sorted(child_stats, reverse=True)
        }
    return tree, prev_leaf_squares


def _set_leaf_squares(tree: Sequence[_Node], squares: np.ndarray, scale: int) -> None:
    for node, total in zip(tree, squares.tolist(), strict=True):
        if not node.left_bins:
            node.squares = total / scale


def _is_pure(node: _Node, histogram: np.ndarray, scale: int) -> bool:
    """Return whether all non-empty bins have the same mean and the variance is within the residuals' rounding error."""
    counts, totals = histogram[:, histogram[0] > 0]
    return len(np.unique(totals // counts)) <= 1 and node.variance * scale <= 0.5 + abs(
        node.mean
    )


def _choose_split(
    node: _Node,
    histograms: list[np.ndarray],
    features: list[int],
    sampling: Sampling,
    min_rows: int,
    scale: int,
) -> None:
    """Set the node's split to the one that reduces variance most with at least ``min_rows`` per child, if any."""
    for feature in features:
        counts, totals = histograms[feature]
        bin_order = np.arange(len(counts))
        if feature in sampling.categorical:
            bin_order = np.argsort(
                np.where(counts > 0, totals / np.maximum(counts, 1), np.inf),
                kind="stable",
            )
        n_left = counts[bin_order].cumsum()
        left_total = totals[bin_order].cumsum()
        n_right = n_left[-1] - n_left
        right_total = left_total[-1] - left_total
        mean_diff = (
            left_total / np.maximum(n_left, 1) - right_total / np.maximum(n_right, 1)
        ) / scale
        gains = (
            (np.minimum(n_left, n_right) >= min_rows)
            * (n_left / node.count)
            * (n_right / node.count)
            * mean_diff**2
        )
        best_idx = gains.argmax()
        if gains[best_idx] > max(node.gain, 0):
            node.feature, node.left_bins, node.gain = (
                feature,
                bin_order[: best_idx + 1].tolist(),
                float(gains[best_idx]),
            )


def _build_routes(tree: Sequence[_Node], sampling: Sampling) -> blocks.Routes:
    def encode_split(node: _Node) -> int | np.ndarray:
        if node.feature not in sampling.categorical:
            return node.left_bins[-1]
        return (
            np.bincount(node.left_bins, minlength=sampling.bin_counts[node.feature])
            == 0
        )

    return [
        (node_id, node.left, node.feature, encode_split(node))
        for node_id, node in enumerate(tree)
        if node.left_bins
    ]


def _to_spark_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    sampling: Sampling,
    trees: list[list[_Node]],
    weights: list[float],
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them as a ``GBTClassificationModel``."""

    def build_metadata(class_name: str, uid: str, params: dict) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "paramMap": params,
            "defaultParamMap": {},
        }
        dimensions = {"numFeatures": len(sampling.thresholds), "numTrees": len(trees)}
        return json.dumps(
            {**metadata, **dimensions, "sparkVersion": spark.version, "timestamp": 0}
        )

    model_dir = new_scratch_path(spark, "trees")
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, sampling)
    ]
    tree_rows = [
        (
            tree_id,
            build_metadata(
                "regression.DecisionTreeRegressionModel",
                f"{classifier.uid}_{tree_id}",
                {},
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", classifier.uid, params
    )
    spark.createDataFrame(node_rows, _SAVED_NODE).write.parquet(
        files.join(model_dir, "data")
    )
    spark.createDataFrame(tree_rows, "_1 int, _2 string, _3 double").write.parquet(
        files.join(model_dir, "treesMetadata")
    )
    files.write_text(
        spark, files.join(model_dir, "metadata", "part-00000"), model_metadata
    )
    return GBTClassificationModel.load(model_dir)


def _serialize_nodes(tree: Sequence[_Node], sampling: Sampling) -> Iterator[tuple]:
    for node_id, node in enumerate(tree):
        if not node.left_bins:
            split = (-1, [], -1)
        elif node.feature in sampling.categorical:
            split = (
                node.feature,
                list(map(float, node.left_bins)),
                sampling.bin_counts[node.feature],
            )
        else:
            split = (
                node.feature,
                [float(sampling.thresholds[node.feature][node.left_bins[-1]])],
                -1,
            )
        impurity_stats = [float(node.count), node.total, node.squares]
        right_id = node.left + 1 if node.left_bins else -1
        yield node_id, node.mean, node.variance, impurity_stats, node.count, node.gain, node.left, right_id, split
