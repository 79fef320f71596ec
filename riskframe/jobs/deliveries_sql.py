"""Reference SQL queries for the CSV ingestion jobs."""

from riskframe.jobs.inputs_sql import NUMBER_PATTERN_SQL, parse_number_sql
from riskframe.sources.tables import DELIVERED_FEATURES, NUMERIC_FEATURES

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_LINES_CTE = f"""
lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
           list_transform(
               regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM csv_lines WHERE line_text <> ''),
parsed AS (
    SELECT file_id, record_no, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header,
           NOT well_quoted OR len(fields) > len(header) AS malformed,
           list_transform(fields, lambda f:
               CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN f END) AS texts
    FROM lines)"""


def _field_text_sql(name: str) -> str:
    return f"texts[list_position(header, '{name}')]"


def _numeric_field_sql(name: str) -> str:
    if name not in NUMERIC_FEATURES:
        return name
    return f"CASE WHEN {name} IN ('inf', '-inf') THEN {name}::DOUBLE ELSE {parse_number_sql(name)} END AS {name}"


CSV_FILE_VALIDATION = f"""
WITH {_LINES_CTE},
files AS (
    SELECT file_id, header, max(record_no) AS n_records, bool_or(malformed) AS malformed,
           list({_field_text_sql("default_12m")}) FILTER (record_no > 0) AS labels
    FROM parsed GROUP BY file_id, header),
judged AS (
    SELECT *, list_filter({list(DELIVERED_FEATURES)}, lambda name: NOT list_contains(header, name)) AS absent
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN files USING (file_id))
SELECT file_id,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN malformed THEN 'malformed'
            WHEN NOT list_contains(header, 'default_12m') THEN 'no_target'
            WHEN len(absent) > 0 THEN 'missing_features'
            WHEN list_count(labels) < n_records THEN 'null_target'
            WHEN list_sort(list_distinct(labels)) = ['0', '1'] THEN 'ok'
            ELSE 'not_binary' END AS status,
       coalesce(n_records, 0) AS n_records,
       CASE WHEN status = 'missing_features' THEN absent ELSE [] END AS missing_features
FROM judged"""

CSV_RECORDS = f"""
WITH {_LINES_CTE},
named AS (
    SELECT file_id, record_no, {", ".join(f"{_field_text_sql(name)} AS {name}" for name in (*DELIVERED_FEATURES, "default_12m"))}
    FROM parsed WHERE record_no > 0)
SELECT file_id, record_no, {", ".join(map(_numeric_field_sql, DELIVERED_FEATURES))}, try_cast(default_12m AS INT) AS default_12m
FROM named WHERE file_id IN (SELECT file_id FROM ({CSV_FILE_VALIDATION}) WHERE status = 'ok')"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_LINES_CTE},
cells AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name,
           unnest(texts) AS cell
    FROM parsed WHERE record_no > 0 AND file_id NOT IN (SELECT file_id FROM parsed WHERE malformed))
SELECT file_id, column_no, column_name,
       CASE count(*)
            WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN count(*) FILTER (cell IS NULL OR cell IN ('inf', '-inf') OR regexp_full_match(cell, {NUMBER_PATTERN_SQL}))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) - count(cell) AS n_missing
FROM cells GROUP BY file_id, column_no, column_name"""
