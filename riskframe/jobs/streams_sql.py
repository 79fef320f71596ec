"""Reference SQL for the result of each streaming job after all input is processed, computed over the full tables."""

from riskframe.jobs.deliveries_sql import CSV_FILE_VALIDATION, CSV_RECORDS
from riskframe.jobs.inputs_sql import DEDUPLICATED_MESSAGES, VALID_SCORES, numbers
from riskframe.jobs.modelling_sql import CHAMPION_SCORES
from riskframe.jobs.preparation_sql import CLEAN_FEATURES
from riskframe.jobs.thresholds_sql import grid_outcomes
from riskframe.sources.tables import NUMERIC_FEATURES

CSV_INTAKE = f"""
SELECT file_id, status, count(record_no) AS n_loaded, count(*) FILTER (default_12m = 1) AS n_bad
FROM ({CSV_FILE_VALIDATION}) LEFT JOIN ({CSV_RECORDS}) USING (file_id) GROUP BY ALL"""

LATEST_DECISIONS = f"""
SELECT application_id, message_id, partner_id, pd, pd >= threshold AS rejected
FROM {DEDUPLICATED_MESSAGES} JOIN {CHAMPION_SCORES} USING (message_id)
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1"""

DUPLICATE_GROUPS = f"""
SELECT min(application_id) AS first_id, count(*) - 1 AS n_duplicates, count(*) FILTER (default_12m = 1) AS n_bad
FROM applications GROUP BY {CLEAN_FEATURES} HAVING count(*) > 1"""

FEATURE_RANGES = f"""
SELECT feature, count(*) AS n_rows, count(*) - count(value) AS n_missing, min(value) AS min_value,
       max(value) AS max_value, 10 * n_missing <= 9 * n_rows AS kept
FROM (FROM {numbers("applications", "application_id", NUMERIC_FEATURES)}
      UNION ALL FROM {numbers(DEDUPLICATED_MESSAGES, "message_id", NUMERIC_FEATURES)})
GROUP BY feature"""

DAILY_APPROVAL_IMPACT = """
SELECT model_name, scored_at::DATE AS score_day,
       count(*) FILTER (score < 0.5) AS n_approved, count(*) FILTER (score >= 0.5) AS n_rejected,
       count(*) FILTER (score < 0.5 AND default_12m = 0) AS approved_good,
       count(*) FILTER (score < 0.5 AND default_12m = 1) AS approved_bad,
       count(*) FILTER (score >= 0.5 AND default_12m = 0) AS rejected_good,
       count(*) FILTER (score >= 0.5 AND default_12m = 1) AS rejected_bad
FROM model_scores WHERE scored_at IS NOT NULL AND score BETWEEN 0 AND 1 GROUP BY ALL"""

CURRENT_THRESHOLDS = f"""
SELECT model_name, max(tn + fp + fn + tp) AS n_rows,
       first(threshold ORDER BY g.total_cost, grid_no) AS business_threshold, min(g.total_cost) AS total_cost,
       CASE WHEN max(g.f1) > 0 THEN first(threshold ORDER BY g.f1 DESC, grid_no) ELSE 0.5 END AS f1_threshold,
       max(g.f1) AS f1
FROM ({grid_outcomes(VALID_SCORES, "model_name")}) g GROUP BY model_name"""
