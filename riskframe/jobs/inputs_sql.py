"""SQL fragments shared by multiple job queries."""

from collections.abc import Sequence

NUMBER_PATTERN_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM incoming_applications)"
VALID_SCORES = (
    "(SELECT * FROM model_scores WHERE score BETWEEN 0 AND 1 AND default_12m IN (0, 1))"
)
SPLIT_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE split_name IN ('train', 'test'))"
TEST_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE split_name = 'test')"


def finite_or_null_sql(expr: str) -> str:
    """Build a SQL expression that returns `expr` if it is finite and null otherwise."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a string as a finite number, returning null on failure."""
    return finite_or_null_sql(
        f"(CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN_SQL}) THEN try_cast(trim({expr}) AS DOUBLE) END)"
    )


def stack_features_sql(
    table: str, features: Sequence[str], select_template: str
) -> str:
    """Build a UNION ALL of one SELECT per feature, replacing `{0}` in `select_template` with the column name."""
    selects = (
        f"SELECT '{name}' AS feature, {select_template.replace('{0}', name)} FROM {table}"
        for name in features
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def numbers(table: str, key_col: str, features: Sequence[str]) -> str:
    """Build SQL that unpivots numeric features into (feature, key, value) rows; non-finite values become null."""
    return stack_features_sql(
        table, features, f"{key_col}, {finite_or_null_sql('{0}')} AS value"
    )


def cumulative_score_counts_sql(scores_table: str, group_cols: str) -> str:
    """Build SQL for good and bad counts per group and distinct score, with inclusive running sums and group totals."""
    return f"""(
        SELECT *, sum(good) OVER upto AS good_upto, sum(bad) OVER upto AS bad_upto,
               sum(good) OVER whole AS n_good, sum(bad) OVER whole AS n_bad
        FROM (SELECT {group_cols}, score, sum(1 - default_12m) AS good, sum(default_12m) AS bad FROM {scores_table} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {group_cols}), upto AS (PARTITION BY {group_cols} ORDER BY score))"""


def ranking_metrics_sql(scores_table: str, group_cols: str) -> str:
    """Build SQL that computes n_good, n_bad, auc, ks and ks_score per group."""
    return f"""(
        SELECT {group_cols}, n_good::BIGINT AS n_good, n_bad::BIGINT AS n_bad,
               sum(bad * (good_upto - good / 2)) / nullif(n_good * n_bad, 0) AS auc,
               max(abs(bad_upto * n_good - good_upto * n_bad)) / nullif(n_good * n_bad, 0) AS ks,
               first(score ORDER BY abs(bad_upto * n_good - good_upto * n_bad) DESC, score)
                   FILTER (n_good * n_bad > 0) AS ks_score
        FROM {cumulative_score_counts_sql(scores_table, group_cols)} GROUP BY {group_cols}, n_good, n_bad)"""


def saved_model_scores_sql(
    table: str, key_col: str, features: Sequence[str], model_filter: str = "true"
) -> str:
    """Build SQL that traverses every tree to return threshold and pd per key and saved model matching `model_filter`."""
    feature_value = (
        "CASE n.feature "
        + " ".join(f"WHEN '{name}' THEN r.{name}" for name in features)
        + " END"
    )
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {key_col}, model_name, tree_no, node_no FROM {table}, tree_nodes WHERE node_no = 0 AND {model_filter}
            UNION ALL
            SELECT {key_col}, model_name, tree_no,
                   CASE WHEN coalesce({finite_or_null_sql(feature_value)} <= n.cut, n.missing_left) THEN n.left_no ELSE n.right_no END
            FROM walk JOIN tree_nodes n USING (model_name, tree_no, node_no) JOIN {table} r USING ({key_col})
            WHERE NOT n.is_leaf)
        SELECT {key_col}, model_name, threshold, 1 / (1 + exp(-(base_margin + sum(leaf_value)))) AS pd
        FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN saved_models USING (model_name)
        WHERE is_leaf GROUP BY {key_col}, model_name, threshold, base_margin)"""
