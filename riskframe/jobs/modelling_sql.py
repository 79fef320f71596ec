"""SQL equivalents of the jobs that apply saved models."""

from riskframe.jobs.inputs_sql import (
    DEDUPLICATED_MESSAGES,
    ranking_metrics_sql,
    saved_model_scores_sql,
)
from riskframe.sources.tables import NUMERIC_FEATURES

CHAMPION_SCORES = saved_model_scores_sql(
    DEDUPLICATED_MESSAGES, "message_id", NUMERIC_FEATURES, "model_name = 'champion'"
)

NEW_APPLICATION_SCORES = f"""
SELECT message_id, application_id, pd, ln(pd / (1 - pd)) AS log_odds, pd >= threshold AS rejected
FROM (SELECT * REPLACE (least(greatest(pd, 1e-15), 1 - 1e-15) AS pd) FROM {CHAMPION_SCORES})
     JOIN {DEDUPLICATED_MESSAGES} USING (message_id)"""

SAVED_MODEL_COMPARISON = f"""
WITH scored AS (
    SELECT model_name, threshold, pd AS score, default_12m
    FROM {saved_model_scores_sql("applications", "application_id", NUMERIC_FEATURES)}
         JOIN applications USING (application_id)),
totals AS (
    SELECT model_name, avg(score) AS mean_pd, count(*) FILTER (score >= threshold) AS n_rejected
    FROM scored GROUP BY ALL)
SELECT model_name, mean_pd, auc, 2 * auc - 1 AS gini, n_rejected,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM totals JOIN {ranking_metrics_sql("scored", "model_name")} USING (model_name)"""
