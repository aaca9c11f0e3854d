"""Tests that jobs fit models sequentially when caching all their training data at once would exceed memory."""

import threading

import pytest
from pyspark.ml.classification import GBTClassifier

from tests import awkward_data
from tillroll.jobs.tuning import Candidate
from tillroll.ml.model import TreeSettings
from tillroll.plans import models
from tillroll.runtime import concurrency

STUMP = TreeSettings(trees=1, depth=1)


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    return awkward_data.write_learnable_ledger(tmp_path_factory.mktemp("ledger"))


@pytest.fixture
def fitting_threads(monkeypatch):
    """Simulate a low-memory cluster and record the thread that runs each fit."""
    threads, original_fit = [], GBTClassifier.fit

    def spy_fit(classifier, dataset):
        threads.append(threading.current_thread())
        return original_fit(classifier, dataset)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    monkeypatch.setattr(concurrency, "cache_capacity", lambda spark: 1000)
    return threads


def test_tuning_candidates_are_fitted_sequentially(spark, ledger_dir, fitting_threads):
    models.tune_return_model(
        spark, ledger_dir, candidates=[Candidate(STUMP), Candidate(TreeSettings(1, 2))]
    )
    first, second, _ = fitting_threads
    assert first is second


def test_backtest_models_are_fitted_sequentially(spark, ledger_dir, fitting_threads):
    models.rolling_cutoff_backtest(spark, ledger_dir, settings=STUMP)
    first, second, third = fitting_threads
    assert first is second is third


def test_signed_and_unsigned_models_are_fitted_sequentially(
    spark, ledger_dir, fitting_threads
):
    models.leakage_model_comparison(spark, ledger_dir, settings=STUMP)
    first, second = fitting_threads
    assert first is second
