"""Tests for the return classifier. Behaviour tests train a few shallow trees; the accuracy test trains the full model."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, format_string, lit, when

from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_rows,
    auc_of,
    connect_duckdb,
    make_df,
    make_line,
    get_physical_plan,
    sample_data_dir,
    shuffled_batches,
    collect_sorted,
    write_parquet,
)
from tillroll.jobs import prediction
from tillroll.ml import experiments
from tillroll.ml.model import TREE_LABEL, ReturnModel, TreeSettings, train_model
from tillroll.operators import evaluation, features
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.frames import union_all
from tillroll.plans import deliveries, models, orders_sql
from tillroll.plans.inputs import load_clean_ledger
from tillroll.runtime.scratch import materialize
from tillroll.schemas import BASKET_KEYS, DELIVERY, PREDICTION, RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.tables import INVOICE_LINES, LINE_DELIVERIES
from tillroll.streaming.base import read_deliveries
from tillroll.streaming.tables import StreamingBasketScores

STREAMED_COLUMNS = [
    *BASKET_KEYS,
    "abs_basket_size",
    "recency",
    "predicted_return",
    "prob_return",
]


@pytest.fixture(scope="module")
def orders(spark, awkward_dir):
    return features.order_features(load_clean_ledger(spark, awkward_dir))


@pytest.fixture(scope="module")
def experiment(orders):
    return experiments.train_return_model(orders, settings=SMALL_TREE_SETTINGS)


@pytest.fixture(scope="module")
def delivered_scores(spark, awkward_dir, experiment):
    """Score the delivered baskets with the in-memory model, recomputing all features from all lines."""
    delivered_lines = clean_lines(LINE_DELIVERIES.read(spark, awkward_dir).distinct())
    all_orders = features.order_features(
        union_all([load_clean_ledger(spark, awkward_dir), delivered_lines])
    )
    affected_orders = all_orders.join(
        delivered_lines, BASKET_KEYS, "left_semi"
    ).withColumns(
        {
            "recency": features.recency(experiment.model.usual_gap),
            "true_return": features.return_label(),
        }
    )
    return materialize(experiment.model.score(affected_orders))


def test_full_model_predicts_held_out_returns_without_leakage(spark, tmp_path):
    lines = load_clean_ledger(spark, sample_data_dir("sf0.01"))
    predictions = prediction.train_and_predict(lines, str(tmp_path))

    auc = auc_of(predictions)
    assert 0.75 <= auc < 0.99
    assert spark.read.parquet(
        str(tmp_path / "roc_auc")
    ).first().roc_auc == pytest.approx(auc)
    assert spark.read.parquet(str(tmp_path / "classification_report")).count() == 5
    assert collect_sorted(
        sinks.read_csv(spark, str(tmp_path / "predictions"), PREDICTION)
    ) == collect_sorted(predictions)
    trees = ReturnModel.load(spark, str(tmp_path / "model")).trees
    assert (trees.getNumTrees, trees.getMaxDepth(), trees.numFeatures) == (100, 6, 15)


def test_every_test_basket_gets_one_prediction(spark, awkward_dir, experiment):
    predictions = models.train_and_predict_returns(
        spark, awkward_dir, settings=SMALL_TREE_SETTINGS
    )
    test_baskets = connect_duckdb(awkward_dir).sql(
        f"""SELECT invoice_no, customer_id, country, is_return::INT FROM ({orders_sql.AGGREGATE_BASKETS})
            WHERE invoice_date >= '2011-10-01' OR invoice_date IS NULL"""
    )
    assert_rows(
        predictions.select(*BASKET_KEYS, "true_return"), test_baskets.fetchall()
    )
    assert all(
        0 <= p <= 1 and c == (p > 0.5)
        for c, p in collect_sorted(predictions, "predicted_return", "prob_return")
    )
    assert_rows(predictions, experiment.test_scores().select(PREDICTION.names))


def test_training_is_independent_of_row_order_and_test_labels(orders, experiment):
    flipped_label = col("is_return") == features.is_training(features.DEFAULT_CUTOFF)
    retrained = experiments.train_return_model(
        orders.withColumn("is_return", flipped_label).repartition(5),
        settings=SMALL_TREE_SETTINGS,
    )
    assert_rows(retrained.model.score(experiment.test), experiment.test_scores())


def test_country_is_categorical_and_handles_rare_and_unseen_values(spark):
    is_common = col("id") < 2000
    baskets = spark.range(2510).select(
        col("id").cast("string").alias("invoice_no"),
        lit("7").alias("customer_id"),
        when(is_common, col("id") % 20)
        .otherwise(col("id"))
        .cast("string")
        .alias("country"),
        lit(None).cast("double").alias("recency"),
        (is_common & (col("id") % 2 == 1)).cast("int").alias("true_return"),
    )
    model = train_model(baskets, SMALL_TREE_SETTINGS, features=["country", "recency"])

    scored = model.score(
        union_all(
            [
                baskets,
                baskets.filter("true_return = 0").withColumn("country", lit("new")),
            ]
        )
    )
    assert collect_sorted(
        scored.select("true_return", "predicted_return").distinct()
    ) == [(0, 0), (1, 1)]
    assert model.trees.trees[0].depth == 1


def test_high_cardinality_country_keeps_one_category_per_value(
    spark, either_plan, tmp_path
):
    country = expr("id div 20")
    baskets = spark.range(320 * 20 + 1).select(
        col("id").cast("string").alias("invoice_no"),
        lit("7").alias("customer_id"),
        format_string("%03d", country).alias("country"),
        (country == 319).cast("int").alias("true_return"),
    )
    model = train_model(baskets, SMALL_TREE_SETTINGS, features=["country"])
    assert collect_sorted(model.encoder.countries()) == [
        (f"{code:03d}", code, 20 if code < 320 else 1) for code in range(321)
    ]
    assert (
        collect_sorted(model.score(baskets).filter("predicted_return = 1"), "country")
        == [("319",)] * 20
    )

    model.save(spark, str(tmp_path))
    assert_rows(
        ReturnModel.load(spark, str(tmp_path)).score(baskets), model.score(baskets)
    )
    with pytest.raises(ValueError, match="321 countries"):
        train_model(baskets, TreeSettings(category_limit=300), features=["country"])


def test_learning_curve_has_null_losses_for_empty_training_set(orders):
    losses = experiments.learning_curve(orders, date(2000, 1, 1))
    basket_count = orders.count()
    assert collect_sorted(losses) == [
        (round_no, 0, basket_count, None, None) for round_no in range(1, 101)
    ]


def test_empty_training_set_raises(orders):
    with pytest.raises(ValueError, match="no training baskets"):
        experiments.train_return_model(orders, date(2000, 1, 1), SMALL_TREE_SETTINGS)


def test_single_basket_yields_no_splits_and_empty_test_set(spark, tmp_path):
    single_order = features.order_features(
        clean_lines(make_df(spark, [make_line()], RAW_LINE))
    )
    experiment = experiments.train_return_model(
        single_order, settings=TreeSettings(trees=12)
    )

    summary = prediction.write_diagnostics(
        experiment.model, experiment.test_scores(), str(tmp_path)
    )
    assert collect_sorted(summary) == [(0, 0, None, 0, 0, 0, 0, None)]
    for (
        _,
        train_baskets,
        test_baskets,
        train_loss,
        test_loss,
    ) in experiments.losses_by_round(experiment).collect():
        assert (train_baskets, test_baskets, test_loss) == (1, 0, None)
        assert 0 <= train_loss <= np.log(2)


def test_loading_partially_saved_model_raises(spark, tmp_path):
    (tmp_path / "fit-half-written").mkdir()
    with pytest.raises(FileNotFoundError, match="No model"):
        ReturnModel.load(spark, str(tmp_path))


def test_feature_importance_matches_saved_tree_split_counts(
    spark, awkward_dir, experiment, tmp_path
):
    experiment.model.trees.save(str(tmp_path / "trees"))
    split_nodes = spark.read.parquet(str(tmp_path / "trees" / "data")).filter(
        "nodeData.leftChild >= 0"
    )
    split_counts = collect_sorted(
        split_nodes.groupBy("nodeData.split.featureIndex").count()
    )
    ranking = sorted(
        (-splits, features.MODEL_FEATURES[index]) for index, splits in split_counts
    )
    total_splits = split_nodes.count()

    assert_rows(
        models.feature_split_importance(
            spark, awkward_dir, settings=SMALL_TREE_SETTINGS
        ),
        [
            (name, -splits, total_splits, rank)
            for rank, (splits, name) in enumerate(ranking, start=1)
        ],
    )


def test_boosting_round_losses_match_model_log_loss(spark, awkward_dir, experiment):
    losses = collect_sorted(
        models.boosting_round_losses(spark, awkward_dir, settings=SMALL_TREE_SETTINGS)
    )
    rounds, train_sizes, test_sizes, train_loss, test_loss = np.array(losses).T
    model = experiment.model
    assert list(rounds) == list(range(1, SMALL_TREE_SETTINGS.trees + 1))
    for baskets, sizes, loss in (
        (experiment.train, train_sizes, train_loss),
        (experiment.test, test_sizes, test_loss),
    ):
        labels, scores = np.array(
            collect_sorted(model.score(baskets), "true_return", "prob_return")
        ).T
        assert set(sizes) == {len(labels)}
        assert loss[-1] == pytest.approx(
            -np.log(np.where(labels, scores, 1 - scores)).mean()
        )
        examples = model.encoder.encode(baskets).withColumn(
            TREE_LABEL, 1 - col("true_return")
        )
        assert 2 * loss == pytest.approx(model.trees.evaluateEachIteration(examples))
    assert train_loss[-1] < train_loss[0]


def test_loss_plan_udf_count_is_independent_of_tree_count(experiment):
    def count_udf_calls(model):
        return get_physical_plan(
            model.log_odds_by_round(experiment.test, ["true_return"])
        ).count("UDF(")

    assert count_udf_calls(experiment.model) == count_udf_calls(
        train_model(experiment.train, TreeSettings(trees=1, depth=1))
    )


def test_diagnostics_write_chart_tables_and_return_summary(
    spark, awkward_dir, experiment, tmp_path
):
    scored = experiment.test_scores()
    tn, fp, fn, tp = evaluation.confusion_counts(scored).first()
    _, top_feature = min(
        (-splits, name) for name, splits in experiment.model.split_counts().items()
    )
    expected = [(scored.count(), fn + tp, auc_of(scored), tn, fp, fn, tp, top_feature)]

    assert_rows(
        prediction.write_diagnostics(experiment.model, scored, str(tmp_path)), expected
    )
    chart_tables = {
        "roc_curve",
        "precision_recall_curve",
        "confusion_matrix",
        "feature_importance",
    }
    assert {path.name for path in tmp_path.iterdir()} == chart_tables
    assert_rows(
        models.model_diagnostics(spark, awkward_dir, settings=SMALL_TREE_SETTINGS),
        expected,
    )


def test_signed_features_cause_target_leakage(spark, sample_dir):
    signed, unsigned = collect_sorted(
        models.leakage_model_comparison(spark, sample_dir, settings=SMALL_TREE_SETTINGS)
    )
    assert (signed[:2], unsigned[:2]) == (("signed", 17), ("unsigned", 15))
    assert signed[2:5] == unsigned[2:5]
    assert unsigned[5] < 0.95 < signed[5]


def test_backtest_evaluates_each_model_on_the_following_month(spark, awkward_dir):
    results = collect_sorted(
        models.rolling_cutoff_backtest(spark, awkward_dir, settings=SMALL_TREE_SETTINGS)
    )
    assert [result[0] for result in results] == list(experiments.BACKTEST_CUTOFFS)
    for cutoff, *sizes, auc in results:
        train_filter, test_filter = (
            f"invoice_date < '{cutoff}'",
            f"date_trunc('month', invoice_date) = '{cutoff}'",
        )
        count_exprs = [
            f"count(*) FILTER ({date_filter} AND {label_filter})"
            for date_filter in (train_filter, test_filter)
            for label_filter in ("true", "is_return")
        ]
        expected = connect_duckdb(awkward_dir).sql(
            f"SELECT {', '.join(count_exprs)} FROM ({orders_sql.AGGREGATE_BASKETS})"
        )
        assert [tuple(sizes)] == expected.fetchall()
        train_baskets, train_returns, test_baskets, test_returns = sizes
        assert (auc is not None) == (
            0 < train_returns < train_baskets and 0 < test_returns < test_baskets
        )
    assert any(result[-1] is not None for result in results)


def test_backtest_auc_is_null_without_both_classes(orders):
    results = experiments.backtest(
        orders.filter("NOT is_return"),
        [date(2000, 1, 1), date(2011, 10, 1)],
        SMALL_TREE_SETTINGS,
    )
    assert (
        collect_sorted(results, "train_returns", "test_returns", "roc_auc")
        == [(0, 0, None)] * 2
    )


def test_horizon_model_trains_only_on_labels_matured_before_cutoff(
    spark, awkward_dir, monkeypatch
):
    training_rows = []

    def train_model_spy(baskets, *args, **kwargs):
        training_rows.extend(collect_sorted(baskets, *BASKET_KEYS, "true_return"))
        return train_model(baskets, *args, **kwargs)

    def get_expected_labels(date_condition):
        labels = connect_duckdb(awkward_dir).sql(orders_sql.RETURNED_WITHIN_30_DAYS)
        return (
            labels.filter(f"label IS NOT NULL AND invoice_date {date_condition}")
            .select(*BASKET_KEYS, "label")
            .fetchall()
        )

    monkeypatch.setattr(experiments, "train_model", train_model_spy)
    predictions = models.predict_return_within_30_days(
        spark, awkward_dir, settings=SMALL_TREE_SETTINGS
    )

    assert_rows(training_rows, get_expected_labels("< '2011-09-01'"))
    assert_rows(
        predictions.select(*BASKET_KEYS, "true_return"),
        get_expected_labels(">= '2011-10-01'"),
    )


def test_saved_model_scores_match_original_model(spark, awkward_dir, delivered_scores):
    scored = models.score_with_saved_model(
        spark, awkward_dir, settings=SMALL_TREE_SETTINGS
    )
    assert_rows(scored, delivered_scores.select(scored.columns))


def test_streaming_scores_match_batch_scores(spark, awkward_dir, delivered_scores):
    scored = deliveries.stream_score_baskets(
        spark, awkward_dir, settings=SMALL_TREE_SETTINGS
    )
    assert_rows(scored, delivered_scores.select(STREAMED_COLUMNS))


def test_late_lines_rescore_baskets_across_restarts(
    spark, awkward_dir, experiment, delivered_scores, tmp_path
):
    model_path = str(tmp_path / "model")
    input_dir = tmp_path / "inbox"
    experiment.model.save(spark, model_path)
    input_dir.mkdir()
    for batch_id, rows in enumerate(shuffled_batches(awkward_dir, 3)):
        write_parquet(input_dir / f"{batch_id}.parquet", rows, DELIVERY)
        table = StreamingBasketScores(
            spark,
            str(tmp_path / "scores"),
            INVOICE_LINES.read(spark, awkward_dir),
            model_path,
        )
        scored = table.catch_up(read_deliveries(spark, str(input_dir)))
    assert_rows(scored, delivered_scores.select(STREAMED_COLUMNS))
