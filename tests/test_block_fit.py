"""Tests that block-based training builds the same trees as GBTClassifier, without per-row caching and iteration."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tests import awkward_data
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_rows,
    auc_of,
    make_df,
    settings,
    collect_sorted,
)
from tillroll.jobs.prediction import write_diagnostics
from tillroll.ml import blocks, boosting
from tillroll.ml.model import TreeSettings, train_model
from tillroll.plans import deliveries, models

FEATURES = ["country", "avg_price", "recency", "hour", "diversity"]
TREES = TreeSettings(trees=10, depth=3, min_leaf_rows=200)


@contextmanager
def in_blocks(spark):
    """Force block-based training for any input size, and fail if the row-based ``GBTClassifier.fit`` is called."""
    row_fit_patch = mock.patch.object(
        GBTClassifier, "fit", side_effect=AssertionError("fitted row by row")
    )
    with settings(spark, {boosting.BLOCK_FIT_SETTING: "0"}), row_fit_patch:
        yield


@pytest.fixture(scope="module")
def baskets(spark):
    """Generate enough synthetic baskets to trigger threshold sampling, with noisy labels to avoid tied splits."""
    rng, count = np.random.default_rng(1), 12_000
    country = rng.integers(7, size=count)
    hour = rng.integers(24, size=count)
    price, recency, diversity = rng.random((3, count))
    label = rng.random(count) < 0.1 + 0.2 * (country % 2) + 0.3 * price * (
        hour > 9
    ) + 0.2 * (recency < 0.1)
    columns = [
        values.tolist()
        for values in (country, price, recency, hour, diversity, label.astype(int))
    ]
    rows = [
        (
            str(invoice_no),
            "7",
            str(country_code),
            avg_price,
            None if recency_value < 0.1 else recency_value,
            *rest,
        )
        for invoice_no, (country_code, avg_price, recency_value, *rest) in enumerate(
            zip(*columns, strict=True)
        )
    ]
    keys = "invoice_no string, customer_id string, country string"
    return make_df(
        spark,
        rows,
        f"{keys}, avg_price double, recency double, hour int, diversity double, true_return int",
    )


@pytest.fixture(scope="module")
def both_models(spark, baskets):
    with in_blocks(spark), mock.patch.object(boosting, "_TREES_PER_CHECKPOINT", 4):
        block_model = train_model(baskets, TREES, features=FEATURES)
    return block_model, train_model(baskets, TREES, features=FEATURES)


def test_block_fit_predictions_match_gbt_classifier(baskets, both_models):
    actual, expected = (
        dict(collect_sorted(model.score(baskets), "invoice_no", "prob_return"))
        for model in both_models
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_block_partitioning_does_not_change_model(
    spark, baskets, both_models, monkeypatch
):
    monkeypatch.setattr(boosting, "_MAX_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(boosting, "_MAX_COLLECTED_BYTES", 0)
    with in_blocks(spark):
        retrained = train_model(
            baskets.repartition(3),
            TreeSettings(2, 3, min_leaf_rows=200),
            features=FEATURES,
        )
    for actual, expected in zip(
        retrained.trees.trees, both_models[0].trees.trees[:2], strict=True
    ):
        assert (
            actual.toDebugString.splitlines()[1:]
            == expected.toDebugString.splitlines()[1:]
        )


def test_blocks_are_cached_deserialized(spark, baskets):
    original_grow, levels = boosting._grow, []

    def grow_spy(rows, *args):
        levels.append(rows.getStorageLevel())
        return original_grow(rows, *args)

    with in_blocks(spark), mock.patch.object(boosting, "_grow", grow_spy):
        train_model(baskets, TreeSettings(trees=2, depth=1), features=FEATURES)
    assert [
        (level.useMemory, level.useDisk, level.deserialized) for level in levels
    ] == [(True, True, True)] * 2


@pytest.mark.parametrize("kept", ["invoice_no = '0'", "true_return = 1"])
def test_single_class_input_produces_trees_without_splits(spark, baskets, kept):
    with in_blocks(spark):
        model = train_model(
            baskets.filter(kept), TreeSettings(trees=3, row_share=1), features=FEATURES
        )
    assert not model.split_counts()
    assert (
        model.score(baskets.filter(kept))
        .filter("predicted_return != true_return")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [1, 2**25 - 1, 2**25, 10**11])
def test_residual_sums_do_not_overflow_or_lose_precision(rows):
    max_residual = 16 * blocks.residual_scale(rows)
    assert max_residual * rows < 2**63 and max_residual * blocks.BLOCK_ROWS <= 2**53


def test_block_fit_streaming_scores_match_batch_scores(spark, awkward_dir):
    with in_blocks(spark):
        streamed = deliveries.stream_score_baskets(
            spark, awkward_dir, settings=SMALL_TREE_SETTINGS
        )
        batch = models.score_with_saved_model(
            spark, awkward_dir, settings=SMALL_TREE_SETTINGS
        )
    assert_rows(streamed, batch.select(streamed.columns))


def test_block_fit_diagnostics_match_gbt_classifier(baskets, both_models, tmp_path):
    actual, expected = (
        write_diagnostics(model, model.score(baskets), str(tmp_path / model.trees.uid))
        for model in both_models
    )
    assert_rows(actual, expected)


def test_block_fit_feature_importances_match_gbt_classifier(both_models):
    actual, expected = both_models
    assert (
        actual.split_counts() == expected.split_counts()
        and actual.split_counts()["country"]
    )
    assert actual.trees.featureImportances.toArray() == pytest.approx(
        expected.trees.featureImportances.toArray()
    )


def test_block_fit_learns_to_predict_returns(spark, tmp_path):
    data_dir = awkward_data.write_learnable_ledger(tmp_path)
    with in_blocks(spark):
        assert (
            auc_of(
                models.predict_return_within_30_days(
                    spark, data_dir, settings=SMALL_TREE_SETTINGS
                )
            )
            > 0.85
        )
