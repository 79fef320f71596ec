"""Measure multicollinearity with variance inflation factors (VIF).

Each task reduces its partition to the R factor of a QR decomposition, and the factors are merged in the same
way (tall-skinny QR). Any least-squares fit among the features then needs only that small triangular matrix.
Unlike a Gram matrix, it does not square the condition number, so nearly collinear features retain precision.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.matrix import FeatureMatrix, from_columns, to_columns
from riskframe.operators.statistics import cells_with_pivots
from riskframe.session import local_table

# Above this R-squared a feature is treated as perfectly collinear, and its VIF is null.
MAX_R_SQUARED = 0.999999
# Singular values of the standardised features below this tolerance are treated as rounding error.
NOISE_TOLERANCE = 1e-11
NUM_MERGE_TASKS = 8


def variance_inflation(matrix: FeatureMatrix) -> DataFrame:
    """Return each feature's n_values, r_squared from regressing it on all others, and vif = 1 / (1 - r_squared).

    Missing values are mean-imputed. Both metrics are null for features with fewer than two distinct values.
    """
    value = F.col("value")
    offset = F.col("value") - F.col("pivot")
    stats_df = (
        cells_with_pivots(matrix)
        .groupBy("slot", "pivot")
        .agg(
            F.count(value).alias("n_values"),
            F.avg(offset).alias("offset"),
            (F.max(value) - F.min(value)).alias("span"),
        )
    )
    feature_stats = {matrix.features[row.slot]: row for row in stats_df.collect()}
    non_constant = [
        name
        for name in matrix.features
        if name in feature_stats and feature_stats[name].span
    ]
    r_squared_by_feature = {}
    if non_constant:
        stats_rows = [feature_stats[name] for name in non_constant]
        pivots, offsets, spans = np.array(
            [(row.pivot, row.offset, row.span) for row in stats_rows]
        ).T[..., None]
        partial_factors = _reduce_partitions(
            matrix.select(non_constant),
            lambda columns: np.nan_to_num((columns - pivots - offsets) / spans),
        )
        merged_factors = _reduce_partitions(
            partial_factors.with_rows(
                partial_factors.rows.repartition(NUM_MERGE_TASKS)
            ),
            lambda columns: columns,
        )
        r_factor = np.linalg.qr(
            to_columns(merged_factors.rows.toArrow()["values"], len(non_constant)).T,
            mode="r",
        )
        r_squared_by_feature = dict(
            zip(
                non_constant,
                _r_squared_per_column(r_factor / np.linalg.norm(r_factor, axis=0)),
                strict=True,
            )
        )

    def build_row(name: str) -> tuple:
        r_squared = r_squared_by_feature.get(name)
        vif = (
            None
            if r_squared is None or r_squared > MAX_R_SQUARED
            else 1 / (1 - r_squared)
        )
        return (
            name,
            feature_stats[name].n_values if feature_stats else 0,
            r_squared,
            vif,
        )

    schema = "feature string, n_values bigint, r_squared double, vif double"
    return local_table(
        matrix.rows.sparkSession, map(build_row, matrix.features), schema
    )


def _reduce_partitions(
    matrix: FeatureMatrix, preprocess: Callable[[np.ndarray], np.ndarray]
) -> FeatureMatrix:
    """Reduce each preprocessed partition to its R factor: at most one row per feature, with the same Gram matrix."""
    n_features = len(matrix.features)

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, n_features))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack(
                    [r_factor, preprocess(to_columns(batch["values"], n_features)).T]
                ),
                mode="r",
            )
        yield pa.record_batch({"values": from_columns(r_factor.T)})

    return matrix.with_rows(
        matrix.rows.select("values").mapInArrow(
            compute_r_factor, "values array<double>"
        )
    )


def _r_squared_per_column(r_factor: np.ndarray) -> Iterator[float]:
    """Yield the R-squared of each column regressed on the others. Columns must have unit norm."""
    for index, column in enumerate(r_factor.T):
        basis, singular_values, _ = np.linalg.svd(
            np.delete(r_factor, index, axis=1), full_matrices=False
        )
        yield min(
            1.0,
            float(np.sum((column @ basis[:, singular_values > NOISE_TOLERANCE]) ** 2)),
        )
