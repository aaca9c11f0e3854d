"""Model selection job: compare candidates on a validation period, then refit, test and save the best one."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, when

from tillroll.jobs.prediction import MODEL
from tillroll.ml.experiments import estimate_fit_cache_bytes, split_labelled_orders
from tillroll.ml.model import DEFAULT_SETTINGS, ReturnModel, TreeSettings, train_model
from tillroll.operators import evaluation
from tillroll.operators.baskets import CHEAP_BELOW
from tillroll.operators.features import (
    DEFAULT_CUTOFF,
    is_training,
    order_features,
    recency,
    split_by_time,
)
from tillroll.operators.frames import named_struct, union_all
from tillroll.operators.history import median_gap
from tillroll.runtime import files
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources import sinks

VALIDATION_START = date(2011, 9, 1)
COMPARISON = "candidates"


@dataclass(frozen=True)
class Candidate:
    """Hyperparameters to evaluate: tree settings and the price below which a line counts as cheap."""

    settings: TreeSettings = DEFAULT_SETTINGS
    cheap_below: float = CHEAP_BELOW


_SHALLOW_SETTINGS = TreeSettings(trees=50, depth=3, learning_rate=0.2)
CANDIDATES = (
    Candidate(),
    Candidate(_SHALLOW_SETTINGS),
    Candidate(_SHALLOW_SETTINGS, cheap_below=2.5),
)


def tune_model(
    lines: DataFrame,
    output: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    validation_start: date = VALIDATION_START,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Evaluate the ``candidates``, save the best ``model``, and write and return the comparison table.

    Each candidate is trained on baskets before ``validation_start``, whose median gap is also used to impute all
    missing recency values. Candidates are ranked by ROC AUC between that date and the cutoff; ties go to the earlier
    candidate. Only the best one is refitted on all baskets before the cutoff and evaluated on the test set. No model
    is saved if there are no baskets before the cutoff.
    """
    if not candidates or validation_start > cutoff:
        raise ValueError(
            "Tuning needs a candidate, and a validation period that ends at the cutoff"
        )
    spark = lines.sparkSession

    def build_features(cheap_below: float) -> tuple[DataFrame, float | None]:
        orders_df = order_features(lines, cheap_below)
        default_gap = median_gap(split_by_time(orders_df, validation_start)[0])
        return orders_df.withColumn("recency", recency(default_gap)), default_gap

    feature_sets = run_concurrently(
        spark, build_features, {candidate.cheap_below for candidate in candidates}
    )

    def evaluate_candidate(candidate: Candidate) -> float | None:
        train_df, _ = split_labelled_orders(
            feature_sets[candidate.cheap_below][0], cutoff
        )
        fit_df, val_df = split_by_time(train_df, validation_start)
        return (
            _compute_roc_auc(train_model(fit_df, candidate.settings), val_df)
            if _has_both_classes(fit_df)
            else None
        )

    fit_df, _ = split_by_time(
        feature_sets[candidates[0].cheap_below][0], validation_start
    )
    val_aucs = run_concurrently(
        spark, evaluate_candidate, set(candidates), estimate_fit_cache_bytes(fit_df)
    )
    best = max(
        candidates,
        key=lambda candidate: (
            -1 if val_aucs[candidate] is None else val_aucs[candidate]
        ),
    )
    orders_df, default_gap = feature_sets[best.cheap_below]
    (train_df, test_df), test_auc = split_labelled_orders(orders_df, cutoff), None
    if not train_df.isEmpty():
        model = replace(
            train_model(train_df, best.settings, usual_gap=default_gap),
            cheap_below=best.cheap_below,
        )
        model.save(spark, files.join(output, MODEL))
        test_auc = (
            _compute_roc_auc(model, test_df) if _has_both_classes(train_df) else None
        )

    def summarize_candidate(index: int, candidate: Candidate) -> DataFrame:
        is_fit = is_training(validation_start)
        is_best = index == candidates.index(best)
        row = named_struct(
            candidate=index + 1,
            trees=candidate.settings.trees,
            max_depth=candidate.settings.depth,
            learning_rate=float(candidate.settings.learning_rate),
            cheap_below=float(candidate.cheap_below),
            fit_baskets=count_if(is_fit),
            valid_baskets=count_if(~is_fit & is_training(cutoff)),
            test_baskets=count_if(~is_training(cutoff)),
            mean_cheap_share=avg(when(is_fit, col("cheap_item_share"))),
            valid_auc=lit(val_aucs[candidate]).cast("double"),
            chosen=is_best,
            test_auc=lit(test_auc if is_best else None).cast("double"),
        )
        return (
            feature_sets[candidate.cheap_below][0].agg(row.alias("row")).select("row.*")
        )

    comparison_df = union_all(
        summarize_candidate(index, candidate)
        for index, candidate in enumerate(candidates)
    )
    return sinks.write_table(comparison_df, files.join(output, COMPARISON))


def _has_both_classes(baskets_df: DataFrame) -> bool:
    return all(baskets_df.agg(*evaluation.class_counts()).first())


def _compute_roc_auc(model: ReturnModel, baskets_df: DataFrame) -> float | None:
    return (
        evaluation.roc_auc(evaluation.threshold_counts(model.score(baskets_df)))
        .first()
        .roc_auc
    )
