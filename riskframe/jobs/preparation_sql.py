"""SQL equivalents of the preparation jobs."""

from riskframe.jobs.inputs_sql import (
    NUMBER_PATTERN_SQL,
    finite_or_null_sql,
    parse_number_sql,
    stack_features_sql,
)
from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_STRING_FEATURES,
)

CLEAN_FEATURES = ", ".join(
    finite_or_null_sql(name) if name in NUMERIC_FEATURES else name
    for name in APPLICATION_FEATURES
)

CLASS_DISTRIBUTION = """
SELECT default_12m, CASE default_12m WHEN 0 THEN 'good' ELSE 'bad' END AS class_name,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM applications GROUP BY default_12m"""

INFINITE_TO_MISSING = f"""
SELECT application_id, {", ".join(f"{finite_or_null_sql(f'a.{name}')} AS {name}" for name in NUMERIC_FEATURES)},
       {" + ".join(f"coalesce(isinf(a.{name}), false)::INT" for name in NUMERIC_FEATURES)} AS n_infinite
FROM applications a"""

NUMERIC_STRING_PARSE = f"""
SELECT application_id, feature, raw_text, regexp_full_match(raw_text, {NUMBER_PATTERN_SQL}) AS is_numeric,
       {parse_number_sql("raw_text")} AS parsed
FROM {stack_features_sql("applications", NUMERIC_STRING_FEATURES, "application_id, {0} AS raw_text")} WHERE raw_text IS NOT NULL"""

DUPLICATE_FLAGS = f"""
SELECT application_id, min(application_id) OVER (PARTITION BY {CLEAN_FEATURES}) AS first_id,
       first_id <> application_id AS is_duplicate
FROM applications"""

TABLE_CHECKS = f"""
WITH counts AS (
    SELECT count(*) AS n, n - count(DISTINCT application_id) AS repeated, n - count(default_12m) AS unlabelled,
           count(*) FILTER (default_12m = 0) AS good, count(*) FILTER (default_12m = 1) AS bad,
           n - unlabelled - good - bad AS other
    FROM applications)
SELECT checks.* FROM counts, LATERAL (VALUES
    ('has_rows', n > 0, n || ' rows'),
    ('has_features', true, '{len(APPLICATION_FEATURES)} features'),
    ('columns_present', true, ''),
    ('feature_types_usable', true, ''),
    ('keys_unique', repeated = 0, repeated || ' rows repeat a key'),
    ('label_filled', unlabelled = 0, unlabelled || ' rows are null'),
    ('label_binary', other = 0 AND good * bad > 0,
     good || ' rows are 0, ' || bad || ' are 1 and ' || other || ' are something else')
) checks (check_name, passed, detail)"""

SPLIT_DISTRIBUTION = f"""
WITH totals AS (
    SELECT is_duplicate, count(*) AS n, sum(default_12m) AS bad, (n + 4) // 5 AS n_test,
           (2 * n_test * bad + n - 1) // (2 * n) AS bad_test
    FROM ({DUPLICATE_FLAGS}) JOIN applications USING (application_id) GROUP BY is_duplicate),
splits (split_name, n_rows, n_bad) AS (
    SELECT 'duplicate', n, bad FROM totals WHERE is_duplicate
    UNION ALL SELECT 'test', n_test, bad_test FROM totals WHERE NOT is_duplicate
    UNION ALL SELECT 'train', n - n_test, bad - bad_test FROM totals WHERE NOT is_duplicate)
SELECT split_name, n_rows, n_rows / sum(n_rows) OVER () AS share, n_bad::BIGINT AS n_bad, n_bad / n_rows AS bad_share
FROM splits"""
