"""Reference SQL queries for the attribution jobs."""

from riskframe.jobs.inputs_sql import finite_or_null_sql, numbers
from riskframe.sources.tables import NUMERIC_FEATURES

_VALID_ATTRIBUTIONS = f"(SELECT * REPLACE ({finite_or_null_sql('feature_value')} AS feature_value) FROM attributions WHERE isfinite(shap))"


def _importance_sql(relation: str) -> str:
    return f"""
        SELECT model_name, feature, count(*) AS n_rows, avg(abs(shap)) AS mean_abs, max(abs(shap)) AS max_abs,
               stddev_pop(shap) AS std_shap,
               row_number() OVER (PARTITION BY model_name ORDER BY mean_abs DESC, feature)::INT AS place
        FROM {relation} GROUP BY model_name, feature"""


def _pearson_sql(x: str, y: str) -> str:
    return f"CASE WHEN regr_sxx({x}, {y}) > 0 AND regr_syy({x}, {y}) > 0 THEN corr({x}, {y}) END"


SHAP_GLOBAL_IMPORTANCE = _importance_sql(_VALID_ATTRIBUTIONS)

SHAP_IMPORTANCE_BY_CLASS = f"""
WITH latest AS (
    SELECT * FROM model_scores WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY application_id, model_name ORDER BY scored_at DESC NULLS LAST, score DESC) = 1)
SELECT model_name, (score >= 0.5)::INT AS predicted_class, feature, count(*) AS n_rows, avg(abs(shap)) AS mean_abs
FROM {_VALID_ATTRIBUTIONS} JOIN latest USING (application_id, model_name) GROUP BY ALL"""

SHAP_SUMMARY = f"""
SELECT model_name, feature, count(*) AS n_rows, min(shap) AS shap_min, quantile_cont(shap, 0.25) AS shap_p25,
       quantile_cont(shap, 0.5) AS shap_p50, quantile_cont(shap, 0.75) AS shap_p75, max(shap) AS shap_max,
       {_pearson_sql("feature_value", "shap")} AS value_correlation
FROM {_VALID_ATTRIBUTIONS} GROUP BY model_name, feature"""

SHAP_DEPENDENCE = f"""
SELECT model_name, feature, CASE WHEN feature_value = 0 THEN 0 ELSE feature_value END AS feature_value,
       count(*) AS n_rows, avg(shap) AS mean_shap, min(shap) AS min_shap, max(shap) AS max_shap
FROM {_VALID_ATTRIBUTIONS} GROUP BY ALL"""

_PAIR_CORRELATIONS = f"""(
    SELECT model_name, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
           {_pearson_sql("a.shap", "b.shap")} AS correlation
    FROM {_VALID_ATTRIBUTIONS} a JOIN {_VALID_ATTRIBUTIONS} b USING (application_id, model_name)
    WHERE a.feature <> b.feature GROUP BY model_name, a.feature, b.feature)"""

SHAP_INTERACTION_PAIRS = (
    f"SELECT * FROM {_PAIR_CORRELATIONS} WHERE abs(correlation) > 0.3"
)

SHAP_INTERACTION_MATRIX = f"""
WITH top AS (SELECT model_name, feature, place FROM ({SHAP_GLOBAL_IMPORTANCE}) WHERE place <= 10),
cells AS (
    SELECT model_name, a.feature AS feature_a, b.feature AS feature_b, a.place AS place_a, b.place AS place_b
    FROM top a JOIN top b USING (model_name))
SELECT cells.*, CASE WHEN place_a = place_b THEN 0 ELSE correlation END AS correlation
FROM cells LEFT JOIN {_PAIR_CORRELATIONS} USING (model_name, feature_a, feature_b)"""

TOP_FEATURE_STATISTICS = f"""
SELECT model_name, feature, place, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({_importance_sql(f"(FROM {_VALID_ATTRIBUTIONS} WHERE feature IN {NUMERIC_FEATURES})")})
     JOIN {numbers("applications", "application_id", NUMERIC_FEATURES)} USING (feature)
WHERE place <= 10 GROUP BY model_name, feature, place"""
