"""SQL equivalents of the jobs that compute background data for local explanations."""

from riskframe.jobs.inputs_sql import numbers
from riskframe.sources.tables import NUMERIC_FEATURES

_IMPUTED_VALUES = f"""(
    SELECT application_id, feature, coalesce(value, min(value) OVER (PARTITION BY feature)) AS value
    FROM {numbers("applications", "application_id", NUMERIC_FEATURES)})"""

STANDARDIZED_FEATURES = f"""
WITH scores AS (
    SELECT *, stddev_pop(value) OVER own AS deviation,
           coalesce((value - avg(value) OVER own) / CASE WHEN deviation < 1e-10 THEN 1 ELSE deviation END, 0) AS z
    FROM {_IMPUTED_VALUES} WINDOW own AS (PARTITION BY feature))
SELECT application_id, {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}_z" for name in NUMERIC_FEATURES)}
FROM scores GROUP BY application_id"""

QUARTILE_BINS = f"""
WITH edges AS (
    SELECT feature, list_distinct(quantile_cont(value, [0.25, 0.5, 0.75])) AS edges FROM {_IMPUTED_VALUES} GROUP BY feature)
SELECT feature, len(list_filter(edges, lambda edge: edge < value))::INT AS bin_no, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM applications) AS share, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM {_IMPUTED_VALUES} JOIN edges USING (feature) WHERE value IS NOT NULL GROUP BY feature, bin_no"""
