"""SQL equivalents of the feature selection jobs that do not train a model."""

from riskframe.jobs.inputs_sql import numbers
from riskframe.sources.tables import BUREAU_FEATURES

_TRAIN_VALUES = numbers(
    "(FROM bureau_matrix WHERE split_name = 'train')", "loan_id", BUREAU_FEATURES
)

CORRELATION_MATRIX = f"""
WITH cells AS (SELECT feature, loan_id, value - min(value) OVER (PARTITION BY feature) AS value FROM {_TRAIN_VALUES})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_pairs,
       CASE WHEN regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.loan_id = b.loan_id AND a.feature < b.feature
GROUP BY a.feature, b.feature"""

CORRELATED_FEATURES = f"""
WITH twins AS (
    SELECT feature_b AS feature, min(feature_a) AS first_twin FROM ({CORRELATION_MATRIX})
    WHERE abs(correlation) >= 0.995 GROUP BY feature_b)
SELECT feature, first_twin IS NULL AS kept, first_twin
FROM (SELECT unnest({list(BUREAU_FEATURES)}) AS feature) LEFT JOIN twins USING (feature)"""

SPLIT_COUNT_IMPORTANCE = """
WITH counted AS (
    SELECT *, (SELECT count(*) FROM tree_nodes n
               WHERE n.model_name = m.model_name AND n.feature = m.feature AND NOT is_leaf) AS split_count
    FROM (SELECT model_name, unnest(features) AS feature, generate_subscripts(features, 1) AS listed
          FROM saved_models) m)
SELECT model_name, feature, split_count,
       row_number() OVER (PARTITION BY model_name ORDER BY split_count DESC, listed)::INT AS place
FROM counted"""

SHARP_DROP_POINT = """
WITH points AS (
    SELECT *, row_number() OVER in_order AS step, lag(test_gini) OVER in_order AS previous
    FROM (SELECT DISTINCT run_id, n_features, test_gini FROM elimination_logs WHERE isfinite(test_gini))
    WINDOW in_order AS (PARTITION BY run_id ORDER BY n_features DESC)),
turns AS (
    SELECT run_id, first(step ORDER BY test_gini - previous DESC, step) AS gain,
           first(step ORDER BY test_gini - previous, step) AS loss,
           min(step) FILTER (
               CASE WHEN previous = 0 THEN test_gini > 0 ELSE test_gini / previous - 1 > 5e-2 END) AS rise,
           CASE WHEN rise > gain THEN rise ELSE gain END AS candidate
    FROM points WHERE step > 1 GROUP BY run_id)
SELECT run_id, n_features, test_gini,
       step = coalesce(CASE WHEN candidate > loss THEN candidate ELSE loss - 1 END, 1) AS is_chosen
FROM points LEFT JOIN turns USING (run_id)"""
