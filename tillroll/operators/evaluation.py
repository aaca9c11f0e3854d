"""Exact classification metrics for *scored* rows with ``true_return`` (1 is positive) and ``prob_return``.

Rows without a score are excluded. Scores are never binned: rows are counted per distinct score, and cumulative
counts are computed across tasks with ``sliced_window``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.numbers import ratio_or_zero, sum_or_zero
from tillroll.operators.frames import (
    unpivot_numeric,
    single_row_df,
    named_struct,
    union_all,
)
from tillroll.operators.windows import group_sum, last_before, sliced_window, sum_before

DECISION_THRESHOLD = 0.5

RETURN = "Return"
NO_RETURN = "No Return"


def has_score() -> Column:
    """Return whether a row's score is neither null nor NaN. Spark would sort NaN above every number."""
    return col("prob_return").isNotNull() & ~isnan("prob_return")


def is_positive() -> Column:
    """Return whether a row's true label is positive (a return)."""
    return col("true_return").eqNullSafe(1)


def predicts_return() -> Column:
    """Return whether a row's score is above the decision threshold."""
    return has_score() & (col("prob_return") > DECISION_THRESHOLD)


def with_predicted_class(scored: DataFrame) -> DataFrame:
    """Add the predicted class, 1 or 0, as ``predicted_return``."""
    return scored.withColumn("predicted_return", predicts_return().cast("int"))


def calibration(scored: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare predicted and observed return rates in right-closed score bands, numbered from 0.

    No rows are excluded here: missing or out-of-range scores go to band -1, whose mean score and Brier score are null.
    """
    score = col("prob_return")
    label = is_positive().cast("int")
    probability = when(score.between(0, 1), score)
    band = sum(
        (
            (probability > edge / num_bands).cast("int")
            for edge in range(1, num_bands + 1)
        ),
        lit(0),
    )
    return scored.groupBy(coalesce(band, lit(-1)).alias("band")).agg(
        count("*").alias("order_count"),
        F.sum(label).alias("positives"),
        avg(label).alias("observed_share"),
        avg(probability).alias("mean_score"),
        avg((probability - label) * (probability - label)).alias("brier_score"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return a single row with the ``tn``, ``fp``, ``fn`` and ``tp`` counts."""
    actual = is_positive()
    predicted = predicts_return()
    return scored.filter(has_score()).agg(
        count_if(~actual & ~predicted).alias("tn"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(actual & predicted).alias("tp"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix as one row per ``actual`` and ``predicted`` class, including zero counts."""
    cells = array(
        named_struct(actual=NO_RETURN, predicted=NO_RETURN, order_count=col("tn")),
        named_struct(actual=NO_RETURN, predicted=RETURN, order_count=col("fp")),
        named_struct(actual=RETURN, predicted=NO_RETURN, order_count=col("fn")),
        named_struct(actual=RETURN, predicted=RETURN, order_count=col("tp")),
    )
    return confusion_counts(scored).select(inline(cells))


def classification_report(scored: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    negative_metrics = _precision_recall_f1(tn, tn + fn, negatives)
    positive_metrics = _precision_recall_f1(tp, tp + fp, positives)
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    weighted_metrics = [
        ratio_or_zero(n * negatives + p * positives, total) for n, p in metric_pairs
    ]
    null_metric = lit(None).cast("double")

    def build_row(
        name: str, support: Column, precision: Column, recall: Column, f1: Column
    ) -> Column:
        return named_struct(
            row_name=name, precision=precision, recall=recall, f1=f1, support=support
        )

    rows = array(
        build_row("0", negatives, *negative_metrics),
        build_row("1", positives, *positive_metrics),
        build_row(
            "accuracy", total, null_metric, null_metric, ratio_or_zero(tn + tp, total)
        ),
        build_row("macro avg", total, *[(n + p) / 2 for n, p in metric_pairs]),
        build_row("weighted avg", total, *weighted_metrics),
    )
    return confusion_counts(scored).select(inline(rows))


def threshold_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count classes per group and distinct score, as input to all curves and AUCs. See ``with_cumulative_counts``."""
    counts = (
        scored.filter(has_score())
        .groupBy(*by, col("prob_return").alias("threshold"))
        .agg(*class_counts())
    )
    return with_cumulative_counts(counts, by)


def class_counts() -> list[Column]:
    """Return aggregate expressions that count positive rows as ``pos`` and all other rows as ``neg``."""
    return [count_if(is_positive()).alias("pos"), count_if(~is_positive()).alias("neg")]


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative counts to a table of ``pos`` and ``neg`` per ``threshold``.

    ``tp`` and ``fp`` count the rows at or above the threshold, ``positives`` and ``negatives`` are the group
    totals, and ``next_lower`` holds ``pos`` and ``neg`` of the next lower threshold.
    """
    pos, neg = col("pos"), col("neg")
    cumulative = sliced_window(
        counts,
        by,
        ["threshold"],
        positives=group_sum(pos),
        negatives=group_sum(neg),
        fn=sum_before(pos),
        tn=sum_before(neg),
        next_lower=last_before(struct(pos, neg)),
    )
    return cumulative.withColumns(
        {"tp": col("positives") - col("fn"), "fp": col("negatives") - col("tn")}
    )


def roc_auc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and ROC AUC from ``threshold_counts``. The AUC is null if either class is empty."""
    return counts.groupBy(*by).agg(
        sum_or_zero("pos").alias("positives"),
        sum_or_zero("neg").alias("negatives"),
        _roc_auc().alias("roc_auc"),
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """Return a ROC point for each given ``threshold_counts`` row. The highest threshold also emits the origin."""
    point = struct("threshold", "tp", "fp")
    points = when(
        _is_highest_threshold(), array(point, struct(*_origin_point()))
    ).otherwise(array(point))
    return counts.select(inline(points), "positives", "negatives").select(
        "threshold",
        "tp",
        "fp",
        try_divide("fp", "negatives").alias("fpr"),
        try_divide("tp", "positives").alias("tpr"),
    )


def roc_curve(counts: DataFrame) -> DataFrame:
    """Build the ROC curve from ``threshold_counts``, including the origin and dropping points between equal steps."""
    step_changes = ~struct("pos", "neg").eqNullSafe(col("next_lower"))
    origin_if_empty = (
        counts.agg(count("*").alias("scores"))
        .filter(col("scores") == 0)
        .select(*_origin_point())
    )
    return union_all(
        [
            roc_points(counts.filter(_is_highest_threshold() | step_changes)),
            origin_if_empty,
        ]
    )


def precision_recall_curve(counts: DataFrame) -> DataFrame:
    """Return one point per ``threshold_counts`` row, plus the endpoint with precision 1 and recall 0."""
    endpoint = [*_origin_point(), lit(1.0).alias("precision"), lit(0.0).alias("recall")]
    return counts.select(*_precision_recall_point()).unionByName(
        single_row_df(counts.sparkSession, *endpoint)
    )


def best_f1_threshold(counts: DataFrame) -> DataFrame:
    """Return the point with the best F1 from ``threshold_counts``.

    Ties go to the highest threshold. The result is empty if there are no positives.
    """
    f1 = 2 * col("tp") / (col("tp") + col("fp") + col("positives"))
    candidates = counts.filter(col("positives") > 0).select(
        *_precision_recall_point(), f1.alias("f1")
    )
    return candidates.orderBy(desc("f1"), desc("threshold")).limit(1)


def curve_area(points: DataFrame, x: str = "fpr", y: str = "tpr") -> DataFrame:
    """Return one row with the number of ``points`` on a non-decreasing curve and its trapezoidal ``curve_area``."""
    segments = sliced_window(
        points.select(x, y), [], [x, y], before=last_before(struct(x, y))
    )
    previous_point = col("before")
    trapezoid_area = (col(x) - previous_point[x]) * (col(y) + previous_point[y]) / 2
    return segments.agg(
        count("*").alias("points"), F.sum(trapezoid_area).alias("curve_area")
    )


def evaluate_groups(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, positive count, ROC AUC, precision, recall and F1 of each group."""
    above_threshold = col("threshold") > DECISION_THRESHOLD
    total = col("pos") + col("neg")
    precision, recall, f1 = _precision_recall_f1(
        sum_or_zero(when(above_threshold, col("pos"))),
        sum_or_zero(when(above_threshold, total)),
        F.sum("pos"),
    )
    return (
        threshold_counts(scored, by)
        .groupBy(*by)
        .agg(
            F.sum(total).alias("order_count"),
            F.sum("pos").alias("positives"),
            _roc_auc().alias("roc_auc"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
        )
    )


def screen_for_leakage(orders: DataFrame, features: Sequence[str]) -> DataFrame:
    """Screen for target leakage using the univariate ROC AUC of each numeric feature.

    ``separation`` ranges from 0.5 (no signal) to 1, which means that the feature leaks the label.
    """
    labelled = orders.withColumn("true_return", col("is_return").cast("int"))
    feature_values = unpivot_numeric(
        labelled, features, "feature", keep=["true_return"]
    )
    has_value = col("value").isNotNull()
    counts = feature_values.groupBy("feature", col("value").alias("threshold")).agg(
        count_if(has_value & is_positive()).alias("pos"),
        count_if(has_value & ~is_positive()).alias("neg"),
    )
    auc = col("roc_auc")
    return roc_auc(with_cumulative_counts(counts, ["feature"]), ["feature"]).select(
        "feature",
        (col("positives") + col("negatives")).alias("baskets"),
        auc,
        greatest(auc, 1 - auc).alias("separation"),
    )


def _roc_auc() -> Column:
    """Return the ROC AUC aggregate: the fraction of positive-negative pairs ranked correctly, ties counting half."""
    # Use decimals because the number of pairs overflows a long at a few billion rows.
    concordant_pairs_x2 = F.sum(
        col("pos").cast("decimal(18,0)") * (2 * col("tn") + col("neg"))
    )
    total_pairs_x2 = F.sum("pos").cast("decimal(18,0)") * (2 * F.sum("neg"))
    return try_divide(concordant_pairs_x2.cast("double"), total_pairs_x2.cast("double"))


def _precision_recall_f1(tp: Column, predicted: Column, actual: Column) -> list[Column]:
    return [
        ratio_or_zero(tp, predicted),
        ratio_or_zero(tp, actual),
        ratio_or_zero(2 * tp, predicted + actual),
    ]


def _is_highest_threshold() -> Column:
    return (col("tp") == col("pos")) & (col("fp") == col("neg"))


def _origin_point() -> list[Column]:
    zero = lit(0).cast("long")
    return [
        lit(None).cast("double").alias("threshold"),
        zero.alias("tp"),
        zero.alias("fp"),
    ]


def _precision_recall_point() -> list[Column]:
    tp, fp = col("tp"), col("fp")
    precision = tp / (tp + fp)
    recall = try_divide(tp, "positives")
    return [
        col("threshold"),
        tp,
        fp,
        precision.alias("precision"),
        recall.alias("recall"),
    ]
