"""SQL equivalents of the encoding jobs."""

from collections.abc import Sequence

from riskframe.jobs.inputs_sql import (
    DEDUPLICATED_MESSAGES,
    NUMBER_PATTERN_SQL,
    finite_or_null_sql,
    numbers,
    parse_number_sql,
    stack_features_sql,
)
from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    CATEGORY_FEATURES,
    NUMERIC_FEATURES,
    STRING_FEATURES,
    TEXT_FEATURES,
)

_BOOLEAN_FEATURES = [
    name
    for name in APPLICATION_FEATURES
    if name not in (*NUMERIC_FEATURES, *STRING_FEATURES)
]


def _unpivot_sql(table: str, key_col: str) -> str:
    """Build SQL that unpivots features into one row per cell, with row_id, column type, and text and numeric values."""
    double_exprs = f"'double' AS stored_as, {finite_or_null_sql('{0}')}::VARCHAR AS text, {finite_or_null_sql('{0}')} AS value"
    boolean_exprs = "'boolean', CASE WHEN {0} THEN 'True' WHEN NOT {0} THEN 'False' END, {0}::DOUBLE"
    return f"""(
        FROM {stack_features_sql(table, NUMERIC_FEATURES, f"{key_col} AS row_id, {double_exprs}")}
        UNION ALL FROM {stack_features_sql(table, STRING_FEATURES, f"{key_col}, 'string', {{0}}, {parse_number_sql('{0}')}")}
        UNION ALL FROM {stack_features_sql(table, _BOOLEAN_FEATURES, f"{key_col}, {boolean_exprs}")})"""


_HISTORICAL_CELLS = _unpivot_sql("applications", "application_id")
_INCOMING_CELLS = _unpivot_sql(DEDUPLICATED_MESSAGES, "message_id")


def _term_counts_sql(cells: str, features: str | Sequence[str]) -> str:
    """Build SQL that counts term occurrences per row and feature.

    DuckDB lowercases one character at a time, so two Unicode special casing rules
    (dotted capital I and final sigma) are applied explicitly.
    """
    normalized_text = r"regexp_replace(replace(coalesce(text, 'nan'), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"""(
        SELECT row_id, feature, term, count(*) AS occurrences
        FROM (SELECT *, unnest(regexp_extract_all(lower({normalized_text}), '[\\pL\\pN_]{{2,}}')) AS term
              FROM {cells} WHERE feature IN {features})
        GROUP BY ALL)"""


def _vocabulary_sql(features: str | Sequence[str]) -> str:
    return f"""
        SELECT feature, term, (row_number() OVER (PARTITION BY feature ORDER BY term) - 1)::INT AS slot, term_count,
               doc_count, ln((1 + (SELECT count(*) FROM applications)) / (1 + doc_count)) + 1 AS idf
        FROM (SELECT feature, term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_count
              FROM {_term_counts_sql(_HISTORICAL_CELLS, features)} GROUP BY feature, term
              QUALIFY row_number() OVER (PARTITION BY feature ORDER BY term_count DESC, term) <= 100)"""


def _weights(cells: str, features: str | Sequence[str]) -> str:
    return f"""
        SELECT row_id, feature, term,
               occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY row_id, feature)) AS weight
        FROM {_term_counts_sql(cells, features)} JOIN ({_vocabulary_sql(features)}) USING (feature, term)"""


def _category_index_sql(features: str | Sequence[str]) -> str:
    return f"""
        SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS slot, n_rows
        FROM (SELECT feature, coalesce(text, 'nan') AS category, count(*) AS n_rows
              FROM {_HISTORICAL_CELLS} WHERE feature IN {features} GROUP BY ALL)"""


def _minmax_ranges_sql(cells: str) -> str:
    return f"""
        SELECT feature, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
               CASE WHEN max_value = min_value THEN 1 ELSE max_value - min_value END AS divisor
        FROM {cells} GROUP BY feature"""


def _minmax_scale_sql(name: str) -> str:
    range_lookup = f"FROM ranges WHERE feature = '{name}'"
    return (
        finite_or_null_sql(
            f"({name} - (SELECT min_value {range_lookup})) / (SELECT divisor {range_lookup})"
        )
        + f" AS {name}_num_scaled"
    )


MISSING_RATIO_FILTER = f"""
SELECT feature, count(*) - count(text) AS n_missing, n_missing / count(*) AS missing_share,
       10 * n_missing <= 9 * count(*) AS kept
FROM {_HISTORICAL_CELLS} GROUP BY feature"""

FEATURE_TYPE_INFERENCE = f"""
SELECT feature,
       CASE WHEN count(text) = 0 THEN 'categorical'
            WHEN stored_as = 'double' THEN 'numerical'
            WHEN stored_as = 'boolean' THEN CASE WHEN count(text) = count(*) THEN 'numerical' ELSE 'categorical' END
            WHEN bool_and(regexp_full_match(text, {NUMBER_PATTERN_SQL})) THEN 'numerical'
            WHEN avg(length(text)) > 5 AND count(DISTINCT text) > 20 THEN 'text'
            ELSE 'categorical' END AS kind,
       count(text) AS n_values, CASE WHEN stored_as = 'string' THEN avg(length(text)) END AS mean_length
FROM {_HISTORICAL_CELLS} GROUP BY feature, stored_as"""

MINMAX_FIT = _minmax_ranges_sql(
    numbers("applications", "application_id", NUMERIC_FEATURES)
)

MINMAX_APPLY = f"""
WITH ranges AS ({MINMAX_FIT}) SELECT message_id, {", ".join(map(_minmax_scale_sql, NUMERIC_FEATURES))} FROM {DEDUPLICATED_MESSAGES}"""

ONEHOT_FIT = _category_index_sql(CATEGORY_FEATURES)

ONEHOT_APPLY = f"""
WITH known AS (SELECT feature, list(category ORDER BY slot) AS categories FROM ({ONEHOT_FIT}) GROUP BY feature),
given AS (SELECT row_id AS message_id, feature, coalesce(text, 'nan') AS category FROM {_INCOMING_CELLS})
SELECT message_id, feature, category, list_position(categories, category) - 1 AS slot,
       list_transform(categories, lambda known_category: (known_category = category)::INT) AS indicators
FROM given JOIN known USING (feature)"""

TFIDF_FIT = _vocabulary_sql(TEXT_FEATURES)

TFIDF_APPLY = f"SELECT row_id AS message_id, feature, term, weight FROM ({_weights(_INCOMING_CELLS, TEXT_FEATURES)})"


def encoded_values_sql(cells: str) -> str:
    """Build SQL that encodes `cells` as sparse (row_id, slot, encoded_value) rows, omitting zeros."""
    categorical_features, text_features = (
        f"(SELECT feature FROM kinds WHERE kind = '{kind}')"
        for kind in ("categorical", "text")
    )
    return f"""
        WITH kinds AS (
            SELECT feature, kind
            FROM ({FEATURE_TYPE_INFERENCE}) JOIN ({MISSING_RATIO_FILTER}) USING (feature) WHERE kept),
        slots AS (
            SELECT *, (row_number() OVER (ORDER BY feature[9:]::INT, source_text) - 1)::INT AS slot
            FROM (SELECT feature, '' AS source_text FROM kinds WHERE kind = 'numerical'
                  UNION ALL SELECT feature, category FROM ({_category_index_sql(categorical_features)})
                  UNION ALL SELECT feature, term FROM ({_vocabulary_sql(text_features)}))),
        entries AS (
            SELECT row_id, feature, '' AS source_text, {finite_or_null_sql("(value - min_value) / divisor")} AS encoded_value
            FROM {cells} JOIN kinds USING (feature) JOIN ({_minmax_ranges_sql(_HISTORICAL_CELLS)}) USING (feature) WHERE kind = 'numerical'
            UNION ALL SELECT row_id, feature, coalesce(text, 'nan'), 1 FROM {cells} WHERE feature IN {categorical_features}
            UNION ALL FROM ({_weights(cells, text_features)}))
        SELECT row_id, slot, encoded_value FROM entries JOIN slots USING (feature, source_text)
        WHERE encoded_value IS DISTINCT FROM 0"""


ENCODED_MESSAGES = f"SELECT row_id AS message_id, slot, encoded_value FROM ({encoded_values_sql(_INCOMING_CELLS)})"
