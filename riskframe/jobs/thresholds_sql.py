"""Reference SQL for the threshold jobs, using brute-force evaluation of every threshold against every row."""

from riskframe.jobs.inputs_sql import (
    SPLIT_SCORES,
    TEST_SCORES,
    VALID_SCORES,
    ranking_metrics_sql,
    cumulative_score_counts_sql,
)

_GRID = "(SELECT range::INT AS grid_no, (range + 10) / 100 AS threshold FROM range(90))"
_IS_REJECTED = "coalesce(score >= threshold, false)"
_CONFUSION_COUNTS = f"""
    count(*) FILTER (NOT {_IS_REJECTED} AND default_12m = 0) AS tn,
    count(*) FILTER ({_IS_REJECTED} AND default_12m = 0) AS fp,
    count(*) FILTER (NOT {_IS_REJECTED} AND default_12m = 1) AS fn,
    count(*) FILTER ({_IS_REJECTED} AND default_12m = 1) AS tp"""


def grid_outcomes(scores_sql: str, group_cols: str) -> str:
    """Build a query for the confusion counts, `total_cost` and `f1` per group and candidate threshold."""
    return f"""
        SELECT {group_cols}, grid_no, threshold, {_CONFUSION_COUNTS},
               fp + 5 * fn AS total_cost, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM {scores_sql}, {_GRID} GROUP BY {group_cols}, grid_no, threshold"""


THRESHOLD_GRID = grid_outcomes(SPLIT_SCORES, "model_name, split_name")

COST_THRESHOLD = f"""
SELECT model_name, split_name, threshold, fp, fn, total_cost FROM ({THRESHOLD_GRID})
QUALIFY row_number() OVER (PARTITION BY model_name, split_name ORDER BY total_cost, grid_no) = 1"""

F1_THRESHOLD = f"""
SELECT model_name, split_name, CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS threshold, f1 FROM ({THRESHOLD_GRID})
QUALIFY row_number() OVER (PARTITION BY model_name, split_name ORDER BY f1 DESC, grid_no) = 1"""

_ROC_POINTS = f"""(
    SELECT *, n_bad - bad_upto + bad AS tp, n_good - good_upto + good AS fp, tp * n_good - fp * n_bad AS advantage
    FROM {cumulative_score_counts_sql(SPLIT_SCORES, "model_name, split_name")})"""

YOUDEN_THRESHOLD = f"""
SELECT model_name, split_name, CASE WHEN advantage > 0 THEN score END AS threshold,
       CASE WHEN advantage > 0 THEN tp / n_bad ELSE 0 END AS tpr,
       CASE WHEN advantage > 0 THEN fp / n_good ELSE 0 END AS fpr
FROM {_ROC_POINTS} WHERE n_good > 0 AND n_bad > 0
QUALIFY row_number() OVER (PARTITION BY model_name, split_name ORDER BY advantage DESC, score DESC) = 1"""

HYBRID_THRESHOLD = f"""
SELECT model_name, split_name,
       c.threshold AS business_threshold, y.threshold AS roc_threshold, f.threshold AS f1_threshold,
       4e-1 * c.threshold + 3e-1 * y.threshold + 3e-1 * f.threshold AS threshold
FROM ({YOUDEN_THRESHOLD}) y
     JOIN ({COST_THRESHOLD}) c USING (model_name, split_name)
     JOIN ({F1_THRESHOLD}) f USING (model_name, split_name)"""

RECALL_TARGET_THRESHOLD = f"""
SELECT model_name, split_name, score AS threshold, tp / n_bad AS recall,
       1 - (tp + fp) / (n_good + n_bad) AS approval_rate
FROM {_ROC_POINTS} WHERE n_bad > 0 AND 5 * tp >= 4 * n_bad
QUALIFY row_number() OVER (PARTITION BY model_name, split_name ORDER BY score DESC) = 1"""

_OUTCOME_COLS = (
    "tn AS approved_good, fn AS approved_bad, fp AS rejected_good, tp AS rejected_bad"
)

APPROVAL_IMPACT = f"""
SELECT model_name, split_name, tn + fp + fn + tp AS n_rows, {_OUTCOME_COLS}, (tn + fn) / n_rows AS approval_rate,
       fn / nullif(tn + fn, 0) AS approved_bad_share, tp / nullif(tp + fp, 0) AS rejected_bad_share
FROM (SELECT model_name, split_name, {_CONFUSION_COUNTS} FROM {SPLIT_SCORES}, (SELECT 0.5 AS threshold) GROUP BY ALL)"""

THRESHOLD_METHOD_COMPARISON = f"""
WITH choices AS (
    SELECT model_name, unnest(['business', 'roc', 'f1', 'hybrid']) AS method_name,
           unnest([business_threshold, roc_threshold, f1_threshold, threshold]) AS threshold
    FROM ({HYBRID_THRESHOLD}) WHERE split_name = 'test')
SELECT model_name, method_name, threshold, (tn + fn) / (tn + fp + fn + tp) AS approval_rate,
       tp / (tp + fn) AS recall, fp + 5 * fn AS total_cost
FROM (SELECT model_name, method_name, threshold, {_CONFUSION_COUNTS}
      FROM {TEST_SCORES} JOIN choices USING (model_name) GROUP BY ALL)"""

PARTNER_COST_THRESHOLDS = f"""
WITH priced AS (
    SELECT model_name, partner_id, tn + fp + fn + tp AS n_rows,
           coalesce(p.cost_fp, 1) AS cost_fp, coalesce(p.cost_fn, 5) AS cost_fn, threshold,
           coalesce(p.cost_fp, 1) * fp + coalesce(p.cost_fn, 5) * fn AS total_cost
    FROM ({grid_outcomes(VALID_SCORES, "model_name, partner_id")}) LEFT JOIN partners p USING (partner_id))
SELECT * FROM priced
QUALIFY row_number() OVER (PARTITION BY model_name, partner_id ORDER BY total_cost, threshold) = 1"""

OPTIMIZED_THRESHOLDS = f"""
WITH chosen AS (SELECT model_name, threshold FROM ({HYBRID_THRESHOLD}) WHERE split_name = 'test'),
counts AS (SELECT model_name, threshold, {_CONFUSION_COUNTS} FROM {TEST_SCORES} JOIN chosen USING (model_name) GROUP BY ALL)
SELECT model_name, threshold, {_OUTCOME_COLS}, (tp / n_bad + tn / n_good) / 2 AS balanced_accuracy,
       (n_bad * 2 * tp / (2 * tp + fp + fn) + n_good * 2 * tn / (2 * tn + fp + fn)) / (n_good + n_bad) AS weighted_f1,
       ks, auc
FROM counts JOIN {ranking_metrics_sql(TEST_SCORES, "model_name")} USING (model_name)"""
