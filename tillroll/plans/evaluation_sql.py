"""DuckDB SQL reference implementations of the exact queries in ``evaluation``."""

from tillroll.plans.inputs_sql import KEYS

# Compare as text: Parquet statistics never report NaN, so DuckDB optimizes isnan() away.
_IS_NUMBER = "prob_return::VARCHAR NOT LIKE '%nan'"

_SCORED = f"""
    scored AS (
        SELECT country, true_return = 1 AS actual, prob_return AS score, prob_return > 0.5 AS predicted
        FROM scored_orders WHERE {_IS_NUMBER})"""

_THRESHOLDS = f"""
    {_SCORED},
    thresholds AS (
        SELECT *, (sum(pos) OVER downwards)::BIGINT AS tp, (sum(neg) OVER downwards)::BIGINT AS fp,
               nullif(sum(pos) OVER (), 0)::BIGINT AS positives, nullif(sum(neg) OVER (), 0)::BIGINT AS negatives
        FROM (SELECT score AS threshold, count(*) FILTER (actual) AS pos, count(*) FILTER (NOT actual) AS neg
              FROM scored GROUP BY score)
        WINDOW downwards AS (ORDER BY threshold DESC))"""

# ROC AUC from the rank sum of the positive class (Mann-Whitney U statistic).
_AREA = """
    (sum(mid_rank) FILTER (actual) - positives * (positives + 1) / 2)
        / nullif(positives * (count(*) - positives), 0)"""


def _ranked_scores_sql(partition_by: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
        FROM scored)"""


ROC_AUC = f"""
    WITH {_SCORED}
    SELECT count(*) FILTER (actual) AS positives, count(*) FILTER (NOT actual) AS negatives, {_AREA} AS roc_auc
    FROM {_ranked_scores_sql("true")}"""

ROC_CURVE = f"""
    WITH {_THRESHOLDS}
    SELECT threshold, tp, fp, fp / negatives AS fpr, tp / positives AS tpr
    FROM thresholds
    WINDOW downwards AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1 OR lead([pos, neg]) OVER downwards IS DISTINCT FROM [pos, neg]
    UNION ALL SELECT NULL, 0, 0, 0 / max(negatives), 0 / max(positives) FROM thresholds"""

ROC_CURVE_AREA = f"SELECT (SELECT count(*) FROM ({ROC_CURVE})) AS points, roc_auc AS curve_area FROM ({ROC_AUC})"

PRECISION_RECALL_CURVE = f"""
    WITH {_THRESHOLDS}
    SELECT threshold, tp, fp, tp / (tp + fp) AS "precision", tp / positives AS recall FROM thresholds
    UNION ALL SELECT NULL, 0, 0, 1, 0"""

BEST_F1_THRESHOLD = f"""
    WITH {_THRESHOLDS}
    SELECT threshold, tp, fp, tp / (tp + fp) AS "precision", tp / positives AS recall,
           2 * tp / (tp + fp + positives) AS f1
    FROM thresholds WHERE positives > 0 ORDER BY f1 DESC, threshold DESC LIMIT 1"""

CLASSIFICATION_REPORT = f"""
    WITH {_SCORED},
    counted AS (
        SELECT row_name,
               (SELECT count(*) FROM scored WHERE actual = side AND predicted = side) AS hits,
               (SELECT count(*) FROM scored WHERE predicted = side) AS calls,
               (SELECT count(*) FROM scored WHERE actual = side) AS support
        FROM (VALUES ('0', false), ('1', true)) sides(row_name, side)),
    classes AS (
        SELECT *, coalesce(hits / nullif(calls, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
               coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
        FROM counted)
    SELECT row_name, p AS "precision", r AS recall, f1, support FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((actual = predicted)::INT), 0), count(*) FROM scored
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', sum(weight * p), sum(weight * r), sum(weight * f1), sum(support)::BIGINT
              FROM classes"""

CONFUSION_MATRIX = f"""
    WITH {_SCORED}
    SELECT CASE WHEN a THEN 'Return' ELSE 'No Return' END AS actual,
           CASE WHEN p THEN 'Return' ELSE 'No Return' END AS predicted,
           (SELECT count(*) FROM scored s WHERE s.actual = a AND s.predicted = p) AS order_count
    FROM (VALUES (false, false), (false, true), (true, false), (true, true)) cells(a, p)"""

EVALUATION_BY_COUNTRY = f"""
    WITH {_SCORED}
    SELECT country, count(*) AS order_count, count(*) FILTER (actual) AS positives, {_AREA} AS roc_auc,
           coalesce(avg(actual::INT) FILTER (predicted), 0) AS "precision",
           coalesce(avg(predicted::INT) FILTER (actual), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM {_ranked_scores_sql("country")} GROUP BY country"""

EXPORT_PREDICTIONS_CSV = f"""
    SELECT {KEYS}, true_return, (prob_return > 0.5 AND {_IS_NUMBER})::INT AS predicted_return, prob_return
    FROM scored_orders"""

SCORE_CALIBRATION = f"""
    SELECT if(score IS NULL, -1, len([edge FOR edge IN range(1, 10) IF score > edge / 10]))::INT AS band,
           count(*) AS order_count, sum(outcome)::BIGINT AS positives, avg(outcome) AS observed_share,
           avg(score) AS mean_score, avg((score - outcome) ** 2) AS brier_score
    FROM (SELECT if({_IS_NUMBER} AND prob_return BETWEEN 0 AND 1, prob_return, NULL) AS score,
                 (true_return = 1)::INT AS outcome
          FROM scored_orders)
    GROUP BY 1"""
