"""Tests that every model query learns a known signal in a synthetic ledger and generalizes to held-out orders."""

from datetime import date

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests import awkward_data
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_rows,
    at,
    auc_of,
    make_df,
    make_line,
    sample_data_dir,
    collect_sorted,
)
from tillroll.incremental.orders import BasketScores
from tillroll.jobs import prediction
from tillroll.jobs.tuning import Candidate
from tillroll.ml.model import ReturnModel, TreeSettings, train_model
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import models
from tillroll.plans.inputs import (
    load_clean_ledger,
    train_ledger_experiment,
    load_ledger_orders,
)
from tillroll.runtime.concurrency import run_concurrently
from tillroll.schemas import DELIVERY, RAW_LINE
from tillroll.sources.tables import INVOICE_LINES


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    return awkward_data.write_learnable_ledger(tmp_path_factory.mktemp("learnable"))


@pytest.mark.parametrize(
    "query", [models.predict_return_within_30_days, models.returns_end_to_end]
)
def test_predictions_have_high_auc_on_held_out_orders(spark, learnable_dir, query):
    assert auc_of(query(spark, learnable_dir, settings=SMALL_TREE_SETTINGS)) > 0.85


def test_saved_horizon_model_scores_new_sales_with_null_labels(
    spark, learnable_dir, tmp_path
):
    base_lines = load_clean_ledger(spark, learnable_dir)
    output = tmp_path / "forecasts"
    prediction.predict_returns_within(
        base_lines, str(tmp_path), settings=SMALL_TREE_SETTINGS
    )
    new_rows = [
        make_line("cheap", price="2"),
        make_line("dear", price="30"),
        make_line("Cnew"),
        make_line("anonymous", customer=None),
    ]

    predictions = prediction.score_new_lines(
        base_lines,
        clean_lines(make_df(spark, new_rows, RAW_LINE)),
        str(tmp_path / "model"),
        str(output),
    )

    assert collect_sorted(
        predictions, "invoice_no", "true_return", "predicted_return"
    ) == [("cheap", None, 0), ("dear", None, 1)]
    assert [table.name for table in output.iterdir()] == ["predictions"]

    scores_table = BasketScores(
        spark,
        str(tmp_path / "scores"),
        ReturnModel.load(spark, str(tmp_path / "model")),
    )
    scores_table.initialize(INVOICE_LINES.read(spark, learnable_dir))
    scores_table.apply(
        make_df(
            spark,
            [(i, at("2012-01-01"), *row) for i, row in enumerate(new_rows)],
            DELIVERY,
        )
    )
    assert_rows(scores_table.read(), predictions.select(scores_table.read().columns))
    with pytest.raises(ValueError, match="another model"):
        BasketScores(
            spark,
            str(tmp_path / "scores"),
            train_ledger_experiment(spark, learnable_dir, SMALL_TREE_SETTINGS).model,
        )


def test_tuning_refits_and_saves_first_best_candidate(spark, learnable_dir, tmp_path):
    baseline = Candidate(TreeSettings(trees=1, depth=0))
    best = Candidate(SMALL_TREE_SETTINGS, cheap_below=2.5)
    comparison = models.tune_return_model(
        spark, learnable_dir, candidates=[baseline, best, best], output=str(tmp_path)
    )
    first, second, third = sorted(comparison.collect())
    assert (first.valid_auc, first.chosen, first.test_auc) == (0.5, False, None)
    assert second.chosen and min(second.valid_auc, second.test_auc) > 0.85
    assert (third.valid_auc, third.chosen, third.test_auc) == (
        second.valid_auc,
        False,
        None,
    )

    expected = duckdb.read_parquet(INVOICE_LINES.path(learnable_dir)).query(
        "invoice_lines",
        """SELECT count(*) FILTER (day < '2011-09-01'), count(*) FILTER (date_trunc('month', day) = '2011-09-01'),
                  count(*) FILTER (day >= '2011-10-01' OR day IS NULL), avg(share) FILTER (day < '2011-09-01')
           FROM (SELECT max(invoice_date) AS day, avg((unit_price < 2.5)::INT) AS share
                 FROM invoice_lines WHERE unit_price > 0 AND invoice_no || country IS NOT NULL
                 GROUP BY invoice_no, customer_id, country)""",
    )
    assert_rows([second[5:9]], expected.fetchall())
    saved_model = ReturnModel.load(spark, str(tmp_path / "model"))
    assert (saved_model.settings, saved_model.cheap_below) == (SMALL_TREE_SETTINGS, 2.5)


def test_tuning_on_empty_input_returns_null_auc(spark, empty_dir):
    comparison = models.tune_return_model(spark, empty_dir)
    assert collect_sorted(
        comparison, "candidate", "fit_baskets", "valid_auc", "chosen", "test_auc"
    ) == [
        (candidate_no, 0, None, candidate_no == 1, None) for candidate_no in (1, 2, 3)
    ]


def test_full_models_meet_auc_thresholds_on_large_sample(spark):
    data_dir = sample_data_dir("sf0.1")
    queries = [
        models.leakage_model_comparison,
        models.returns_end_to_end,
        models.predict_return_within_30_days,
    ]
    comparison, from_csv, within_30_days = run_concurrently(
        spark, lambda query: query(spark, data_dir), queries
    ).values()
    auc_by_variant = dict(collect_sorted(comparison, "variant", "roc_auc"))
    assert (
        0.86 <= auc_by_variant["unsigned"] < 0.99 and auc_by_variant["signed"] >= 0.98
    )
    assert auc_of(from_csv) >= 0.80
    assert auc_of(within_30_days) >= 0.72


def test_unsigned_model_has_high_auc_and_leakage_inflates_signed_auc(
    spark, learnable_dir
):
    comparison = models.leakage_model_comparison(
        spark, learnable_dir, settings=SMALL_TREE_SETTINGS
    )
    auc_by_variant = dict(collect_sorted(comparison, "variant", "roc_auc"))
    assert 0.85 < auc_by_variant["unsigned"] < auc_by_variant["signed"]


def test_backtest_auc_matches_manually_trained_model(spark, learnable_dir):
    auc_by_cutoff = dict(
        collect_sorted(
            models.rolling_cutoff_backtest(
                spark, learnable_dir, settings=SMALL_TREE_SETTINGS
            ),
            "cutoff",
            "roc_auc",
        )
    )
    assert min(auc_by_cutoff.values()) > 0.85

    orders = load_ledger_orders(spark, learnable_dir)
    train_filter = "invoice_date < '2011-09-01'"
    median_gap = float(
        np.median(
            collect_sorted(orders.filter(train_filter).select("gap_days").dropna())
        )
    )
    orders = orders.withColumns(
        {
            "recency": coalesce("gap_days", lit(median_gap)),
            "true_return": col("is_return").cast("int"),
        }
    )
    september_orders = orders.filter(
        "year(invoice_date) = 2011 AND month(invoice_date) = 9"
    )
    reference_predictions = train_model(
        orders.filter(train_filter), SMALL_TREE_SETTINGS
    ).score(september_orders)
    assert auc_by_cutoff[date(2011, 9, 1)] == pytest.approx(
        auc_of(reference_predictions)
    )
