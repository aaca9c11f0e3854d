"""Fast approximate ROC metrics with bounded error, for monitoring scores at scale.

They take two scans and shuffle only sketches and a few thousand counts. Bin edges are approximate quantiles of each
class, so the error does not depend on the score distribution. A score that equals an edge gets its own bin, which
keeps heavily tied scores exact. Every other bin holds at most ``1 / steps`` of either class, plus the rank error
of the sketch. The bounds below allow for three times that rank error.
"""

import math
import sys
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.operators import evaluation
from tillroll.operators.sketches import estimate_quantiles

# Pairs within a bin count as ties (0.5), so the AUC error is at most half a bin.
_AREA_STEPS = 1000

# Yields at most 4 * 241 bins, with one ROC point per bin.
_CURVE_STEPS = 240


def approx_roc_auc(scored: DataFrame) -> DataFrame:
    """Return the exact class counts and the ROC AUC to within 0.001."""
    return evaluation.roc_auc(_binned_counts(scored, _AREA_STEPS))


def approx_roc_curve(scored: DataFrame) -> DataFrame:
    """Return up to 1000 exact ROC points, or no rows if a class is empty. Omitted points are within 0.005 of one."""
    counts = _binned_counts(scored, _CURVE_STEPS).filter(
        (col("positives") > 0) & (col("negatives") > 0)
    )
    return evaluation.roc_points(counts).select("threshold", "fpr", "tpr")


def _binned_counts(scored: DataFrame, steps: int) -> DataFrame:
    """Like ``evaluation.threshold_counts``, but with one row per bin, using its minimum score as the threshold."""
    # Adding zero normalises -0.0 to 0.0; otherwise the two would fall into different bins.
    scores = scored.filter(evaluation.has_score()).select(
        "true_return", (col("prob_return") + 0.0).alias("score")
    )
    binner = Bucketizer(
        splits=_bin_edges(scores, steps), inputCol="score", outputCol="bin"
    )
    counts = (
        binner.transform(scores)
        .groupBy("bin")
        .agg(F.min("score").alias("threshold"), *evaluation.class_counts())
    )
    return evaluation.with_cumulative_counts(counts.drop("bin"))


def _bin_edges(scores: DataFrame, steps: int) -> list[float]:
    score = col("score")
    positive = evaluation.is_positive()
    class_scores = scores.select(
        when(positive, score).alias("positive"),
        when(~positive, score).alias("negative"),
    )
    class_quantiles = estimate_quantiles(
        class_scores, [Fraction(step, steps) for step in range(steps + 1)]
    )
    edges = {edge for row in class_quantiles.collect() for edge in row.cuts or ()}
    upper_edges = {math.nextafter(edge, math.inf) for edge in edges}
    return sorted(edges | upper_edges | {-math.inf, sys.float_info.max, math.inf})
