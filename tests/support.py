"""Unoptimized reference implementations of the library's metrics, and helpers to compare tables."""

import math
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.operators.matrix import FeatureMatrix
from riskframe.session import local_table


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_messages(data_dir: str) -> pd.DataFrame:
    return (
        load(data_dir, "incoming_applications")
        .drop_duplicates("message_id")
        .set_index("message_id")
        .sort_index()
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def replace_inf_with_nan(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(float).replace([np.inf, -np.inf], np.nan)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.columns == expected.column_names

    def sort_rows(table: pa.Table) -> list[tuple]:
        sort_columns = sorted(
            table.column_names,
            key=lambda name: pa.types.is_floating(expected[name].type),
        )
        rows = [tuple(row.values()) for row in table.select(sort_columns).to_pylist()]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    actual_rows = sort_rows(actual.toArrow())
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_row, expected_row):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_close = both_floats and math.isclose(
                actual_value, expected_value, rel_tol=1e-11, abs_tol=1e-12
            )
            assert is_close or actual_value == expected_value, (
                actual_row,
                expected_row,
            )


def make_matrix(spark, values: np.ndarray, labels, splits=None) -> FeatureMatrix:
    """Build a labelled matrix with key `id` and features f00, f01, ...; by default every fifth row is a test row."""
    splits = (
        splits
        if splits is not None
        else ["test" if index % 5 == 0 else "train" for index in range(len(labels))]
    )
    rows = [
        (
            index,
            split,
            int(label),
            [None if np.isnan(value) else float(value) for value in row],
        )
        for index, (row, label, split) in enumerate(zip(values, labels, splits))
    ]
    df = local_table(
        spark, rows, "id bigint, split_name string, label int, values array<double>"
    )
    return FeatureMatrix(
        df, tuple(f"f{index:02d}" for index in range(values.shape[1])), ("id",)
    )


def count_spark_jobs(spark) -> int:
    """Return the number of Spark jobs the session has started."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def pairwise_auc(labels, scores) -> float | None:
    """Compute AUC as the fraction of all bad-good pairs in which the bad row scores higher; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def hybrid_threshold(labels, scores) -> float | None:
    labels, scores = np.asarray(labels), np.asarray(scores)
    bad = scores[labels == 1]
    good = scores[labels == 0]
    grid = [percent / 100 for percent in range(10, 100)]

    def f1(threshold):
        return Fraction(
            2 * int((bad >= threshold).sum()),
            int((scores >= threshold).sum()) + len(bad),
        )

    def youden(threshold):
        return Fraction(int((bad >= threshold).sum()), len(bad)) - Fraction(
            int((good >= threshold).sum()), len(good)
        )

    cost_cutoff = min(
        grid,
        key=lambda threshold: (good >= threshold).sum() + 5 * (bad < threshold).sum(),
    )
    f1_cutoff = max(grid, key=f1)
    roc_cutoff = max(sorted(set(scores), reverse=True), key=youden)
    return (
        0.4 * cost_cutoff
        + 0.3 * roc_cutoff
        + 0.3 * (f1_cutoff if f1(f1_cutoff) else 0.5)
        if youden(roc_cutoff) > 0
        else None
    )


def sharp_drop_index(ginis: list[float]) -> int:
    changes = np.diff(ginis)
    max_gain_index = changes.argmax() + 1
    max_loss_index = changes.argmin() + 1
    pairs = enumerate(zip(ginis, ginis[1:]), 1)
    gain_indices = [
        index
        for index, (before, after) in pairs
        if (after / before - 1 > 0.05 if before else after > 0)
    ]
    candidate = max([max_gain_index, *gain_indices[:1]])
    return int(candidate if candidate > max_loss_index else max_loss_index - 1)


def assert_auc_matches_logistic_baseline(
    auc: float, features: pd.DataFrame, labels, splits
) -> None:
    """Assert that the test AUC is no worse, up to sampling noise, than logistic regression on mean-imputed features."""
    labels = np.asarray(labels)
    train = np.asarray(splits) == "train"
    test = np.asarray(splits) == "test"
    cleaned = replace_inf_with_nan(features)
    scaled = (
        (cleaned - cleaned[train].mean()) / cleaned[train].std().clip(lower=1e-9)
    ).fillna(0.0)
    design = np.column_stack([np.ones(len(scaled)), scaled])
    weights = np.zeros(design.shape[1])
    ridge = np.eye(design.shape[1])
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-design[train] @ weights))
        hessian = design[train].T * (fitted * (1 - fitted)) @ design[train] + ridge
        weights += np.linalg.solve(
            hessian, design[train].T @ (labels[train] - fitted) - weights
        )
    assert auc >= pairwise_auc(
        labels[test], design[test] @ weights
    ) - 0.02 - 1.5 / math.sqrt(test.sum())


class SavedTrees:
    """Reference implementation that evaluates a saved tree model directly from its node table."""

    def __init__(self, data_dir: str, name: str = "champion"):
        metadata = load(data_dir, "saved_models").set_index("model_name").loc[name]
        self.features = list(metadata.features)
        self.base_margin = metadata.base_margin
        self.threshold = metadata.threshold
        nodes = load(data_dir, "tree_nodes")
        trees = nodes[nodes.model_name == name].groupby("tree_no")
        self.trees = [
            {node.node_no: node for node in tree.itertuples()} for _, tree in trees
        ]

    def margins(self, values, feature_mask=None):
        """Return the expected margin conditioned on the features enabled in `feature_mask` (all by default)."""

        def expected_margin(tree, node):
            if node.is_leaf:
                return node.leaf_value
            value = np.asarray(values[node.feature], float)
            left_weight = np.where(
                np.isfinite(value), value <= node.cut, node.missing_left
            )
            if feature_mask is not None:
                left_weight = np.where(
                    feature_mask[node.feature],
                    left_weight,
                    tree[node.left_no].cover / node.cover,
                )
            left = expected_margin(tree, tree[node.left_no])
            right = expected_margin(tree, tree[node.right_no])
            return left_weight * left + (1 - left_weight) * right

        return self.base_margin + sum(
            expected_margin(tree, tree[0]) for tree in self.trees
        )

    def pd(self, values):
        return 1 / (1 + np.exp(-self.margins(values)))

    def shapley_values(self, row) -> tuple[dict[str, float], float]:
        """Return a row's exact Shapley values and the base value by enumerating all feature subsets."""
        n = len(self.features)
        subsets = np.arange(2**n)
        margins = self.margins(
            row, {name: subsets >> bit & 1 for bit, name in enumerate(self.features)}
        )
        weights = np.array([1 / (n * math.comb(n - 1, size)) for size in range(n)])
        values = {}
        for bit, name in enumerate(self.features):
            without = subsets[subsets >> bit & 1 == 0]
            values[name] = float(
                weights[np.bitwise_count(without)]
                @ (margins[without | 1 << bit] - margins[without])
            )
        return values, float(margins[0])
