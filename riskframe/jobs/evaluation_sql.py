"""SQL equivalents of the evaluation jobs."""

from riskframe.jobs.inputs_sql import (
    SPLIT_SCORES,
    VALID_SCORES,
    ranking_metrics_sql,
    cumulative_score_counts_sql,
)
from riskframe.jobs.thresholds_sql import HYBRID_THRESHOLD

PD_LOG_ODDS = """
SELECT application_id, model_name,
       CASE WHEN score BETWEEN 0 AND 1 THEN least(greatest(score, 1e-15), 1 - 1e-15) END AS pd,
       ln(pd / (1 - pd)) AS log_odds
FROM model_scores"""

ROC_CURVES = f"""
SELECT model_name, split_name, score AS threshold,
       (n_bad - bad_upto + bad)::BIGINT AS tp, (n_good - good_upto + good)::BIGINT AS fp,
       tp / nullif(n_bad, 0) AS tpr, fp / nullif(n_good, 0) AS fpr
FROM {cumulative_score_counts_sql(SPLIT_SCORES, "model_name, split_name")}"""

_SCORES_WITH_ALL_SPLIT = f"(FROM {SPLIT_SCORES} UNION ALL SELECT * REPLACE ('all' AS split_name) FROM {SPLIT_SCORES})"

AUC_GINI = f"""
SELECT model_name, split_name, n_good, n_bad, auc, 2 * auc - 1 AS gini
FROM {ranking_metrics_sql(_SCORES_WITH_ALL_SPLIT, "model_name, split_name")}"""

KS_STATISTIC = f"""
SELECT model_name, split_name, ks, ks_score FROM {ranking_metrics_sql(SPLIT_SCORES, "model_name, split_name")}"""

SCORE_HISTOGRAM = f"""
WITH binned AS (
    SELECT *, min(score) OVER whole AS lo, max(score) OVER whole AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(((score - lo) * 50) / (hi - lo)), 49) END::INT AS bin_no
    FROM {SPLIT_SCORES} WINDOW whole AS (PARTITION BY model_name, split_name))
SELECT model_name, split_name, bin_no,
       lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
       count(*) FILTER (default_12m = 0) AS n_good, count(*) FILTER (default_12m = 1) AS n_bad
FROM binned GROUP BY ALL"""

QUALITY_METRICS = f"""
WITH counts AS (
    SELECT model_name, split_name,
           count(*) FILTER (score < 0.5 AND default_12m = 0) AS tn,
           count(*) FILTER (score >= 0.5 AND default_12m = 0) AS fp,
           count(*) FILTER (score < 0.5 AND default_12m = 1) AS fn,
           count(*) FILTER (score >= 0.5 AND default_12m = 1) AS tp
    FROM {SPLIT_SCORES} GROUP BY ALL)
SELECT model_name, split_name, tn, fp, fn, tp,
       (tp / nullif(n_bad, 0) + tn / nullif(n_good, 0)) / 2 AS balanced_accuracy,
       (n_bad * 2 * tp / greatest(2 * tp + fp + fn, 1) + n_good * 2 * tn / greatest(2 * tn + fp + fn, 1))
           / (n_good + n_bad) AS weighted_f1,
       ks, auc, (tp + tn) / (n_good + n_bad) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(n_bad, 0) AS recall, tn / nullif(n_good, 0) AS specificity,
       fp / nullif(n_good, 0) AS fpr, fn / nullif(n_bad, 0) AS fnr
FROM counts JOIN {ranking_metrics_sql(SPLIT_SCORES, "model_name, split_name")} USING (model_name, split_name)"""

GINI_BY_PARTNER = f"""
SELECT model_name, partner_id, partner_name, n_good, n_bad, 2 * auc - 1 AS gini, ks
FROM {ranking_metrics_sql(VALID_SCORES, "model_name, partner_id")} LEFT JOIN partners USING (partner_id)"""

MONTHLY_BACKTEST = f"""
WITH dated AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS score_month FROM {VALID_SCORES} WHERE scored_at IS NOT NULL),
chosen AS (SELECT model_name, threshold FROM ({HYBRID_THRESHOLD}) WHERE split_name = 'test')
SELECT model_name, score_month, count(*) AS n_rows, avg(default_12m) AS bad_rate, avg(score) AS mean_score,
       auc, threshold, avg(coalesce(score < threshold, true)::INT) AS approval_rate,
       avg(default_12m) FILTER (coalesce(score < threshold, true)) AS approved_bad_share
FROM dated LEFT JOIN chosen USING (model_name)
     JOIN {ranking_metrics_sql("dated", "model_name, score_month")} USING (model_name, score_month)
GROUP BY ALL"""

DECISION_SWAP_SETS = f"""
WITH latest AS (
    SELECT * FROM {VALID_SCORES}
    QUALIFY row_number() OVER (
        PARTITION BY application_id, model_name ORDER BY scored_at DESC NULLS LAST, score DESC, default_12m DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, a.score >= 0.5 AS a_rejects, b.score >= 0.5 AS b_rejects,
       count(*) FILTER (a.default_12m = 0) AS n_good, count(*) FILTER (a.default_12m = 1) AS n_bad
FROM latest a JOIN latest b ON a.application_id = b.application_id AND a.model_name < b.model_name
GROUP BY ALL"""
