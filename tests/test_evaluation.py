import math

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from tests.support import assert_rows, make_df, pairwise_auc, collect_sorted
from tillroll.operators import binned_evaluation, evaluation
from tillroll.plans import evaluation as queries

SCORED_SCHEMA = "true_return int, prob_return double"


@pytest.fixture
def scored(spark):
    rows = [
        (1, 0.9),
        (1, 0.8),
        (0, 0.8),
        (1, 0.5),
        (0, 0.3),
        (0, 0.2),
        (0, 0.1),
        (1, math.nan),
        (1, None),
    ]
    return make_df(spark, rows, SCORED_SCHEMA)


def test_curves_and_auc_match_hand_computed_values(scored, either_plan):
    counts = evaluation.threshold_counts(scored)
    roc = evaluation.roc_curve(counts)
    assert collect_sorted(evaluation.roc_auc(counts)) == [(3, 4, 0.875)]
    assert collect_sorted(roc, "fpr", "tpr") == [
        (0, 0),
        (0, 1 / 3),
        (1 / 4, 2 / 3),
        (1 / 4, 1),
        (1, 1),
    ]
    assert_rows(evaluation.curve_area(roc), [(5, 0.875)])
    assert collect_sorted(
        evaluation.precision_recall_curve(counts), "threshold", "precision", "recall"
    ) == [
        (0.1, 3 / 7, 1),
        (0.2, 1 / 2, 1),
        (0.3, 3 / 5, 1),
        (0.5, 3 / 4, 1),
        (0.8, 2 / 3, 2 / 3),
        (0.9, 1, 1 / 3),
        (None, 1, 0),
    ]
    assert collect_sorted(evaluation.best_f1_threshold(counts)) == [
        (0.5, 3, 1, 0.75, 1, 6 / 7)
    ]


def test_classification_report_and_confusion_matrix_match_hand_computed_values(scored):
    assert_rows(
        evaluation.classification_report(scored),
        [
            ("0", *[3 / 4] * 3, 4),
            ("1", *[2 / 3] * 3, 3),
            ("accuracy", None, None, 5 / 7, 7),
            ("macro avg", *[17 / 24] * 3, 7),
            ("weighted avg", *[5 / 7] * 3, 7),
        ],
    )
    assert collect_sorted(evaluation.confusion_matrix(scored)) == [
        ("No Return", "No Return", 3),
        ("No Return", "Return", 1),
        ("Return", "No Return", 1),
        ("Return", "Return", 2),
    ]


def test_auc_is_null_for_single_class(scored):
    negatives = scored.filter("true_return = 0")
    counts = evaluation.threshold_counts(negatives)
    assert collect_sorted(evaluation.roc_auc(counts)) == [(0, 4, None)]
    assert collect_sorted(evaluation.curve_area(evaluation.roc_curve(counts))) == [
        (3, None)
    ]
    assert evaluation.best_f1_threshold(counts).isEmpty()
    assert collect_sorted(binned_evaluation.approx_roc_auc(negatives)) == [(0, 4, None)]
    assert binned_evaluation.approx_roc_curve(negatives).isEmpty()


def test_auc_does_not_overflow_when_pair_count_exceeds_long_range(spark):
    n = 10**12
    counts = make_df(
        spark,
        [(0.1, n, 3 * n), (0.9, 3 * n, n)],
        "threshold double, pos long, neg long",
    )
    assert collect_sorted(
        evaluation.roc_auc(evaluation.with_cumulative_counts(counts))
    ) == [(4 * n, 4 * n, 0.75)]


def test_leakage_screen_detects_signed_feature(spark):
    orders = spark.range(100).select(
        (col("id") < 20).alias("is_return"),
        (col("id") - 20).alias("signed"),
        lit(1).alias("constant"),
        lit(None).cast("double").alias("unknown"),
    )
    report = evaluation.screen_for_leakage(orders, ["signed", "constant", "unknown"])
    assert collect_sorted(report) == [
        ("constant", 100, 0.5, 0.5),
        ("signed", 100, 0, 1),
        ("unknown", 0, None, None),
    ]


def make_edge_case_scores(shape):
    rng = np.random.default_rng(3)
    size = 150 if shape == "few rows" else 60_000
    labels = (rng.random(size) < (0.001 if shape == "rare returns" else 0.2)).astype(
        int
    )
    scores = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    if shape == "narrow":
        scores = 0.5 + scores * 1e-9
    if shape == "heavy ties":
        scores = np.where(
            rng.random(size) < 0.6,
            rng.choice([-0.0, 0.0, 0.5, 1, -math.inf, math.inf], size),
            scores,
        )
    return labels, scores


@pytest.mark.parametrize("shape", ["narrow", "heavy ties", "rare returns", "few rows"])
def test_approx_roc_stays_within_error_bounds_across_score_distributions(spark, shape):
    labels, scores = make_edge_case_scores(shape)
    scored = make_df(
        spark, zip(labels, scores, strict=True), SCORED_SCHEMA
    ).repartition(6)

    positives, negatives, auc = binned_evaluation.approx_roc_auc(scored).first()
    assert (positives, negatives) == (labels.sum(), (1 - labels).sum())
    assert auc == pytest.approx(pairwise_auc(labels, scores), abs=0.001)

    def compute_exact_roc_points(thresholds):
        scores_by_class = [np.sort(scores[labels == label]) for label in (0, 1)]
        return np.column_stack(
            [
                1 - np.searchsorted(values, thresholds) / len(values)
                for values in scores_by_class
            ]
        )

    *points, origin = (
        binned_evaluation.approx_roc_curve(scored)
        .orderBy(asc_nulls_last("threshold"))
        .collect()
    )
    rates = [point[1:] for point in [*points, origin]]
    assert origin == (None, 0, 0)
    assert rates[0] == (1, 1)
    assert len(set(rates)) == len(rates) <= 1000
    assert np.allclose(
        rates[:-1], compute_exact_roc_points([point[0] for point in points])
    )
    exact_points = compute_exact_roc_points(np.unique(scores))
    min_distances = np.full(len(exact_points), np.inf)
    for rate in rates:
        min_distances = np.minimum(min_distances, abs(exact_points - rate).max(axis=1))
    assert min_distances.max() <= 0.005


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_queries_match_exact_queries(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = tuple(queries.roc_auc(spark, data_dir).first())
    assert tuple(queries.approx_roc_auc(spark, data_dir).first()) == pytest.approx(
        exact, abs=0.001
    )
    curve_summary = evaluation.curve_area(
        queries.approx_roc_curve(spark, data_dir)
    ).first()
    assert curve_summary.curve_area == pytest.approx(exact[2], abs=0.005)
