"""Score batch and streaming DataFrames, and evaluate multiple models in a single query plan.

Models are evaluated on Arrow batches. In SQL, a hundred trees would expand to thousands of CASE branches,
too many for Spark's generated code to compile efficiently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scores import clip_probability, log_odds, is_rejected
from riskframe.models.fitted import FlatTrees, Model, TreeModel
from riskframe.operators.matrix import FeatureMatrix, from_columns, to_columns
from riskframe.operators.ranking import Ranking
from riskframe.sources.storage import temporary_tables


def default_probabilities(matrix: FeatureMatrix, models: Sequence[Model]) -> Column:
    """Return an array column of each model's probability of default, serializing the features to Python only once."""
    features = list(dict.fromkeys(name for model in models for name in model.features))
    feature_indices = [
        [features.index(name) for name in model.features] for model in models
    ]
    scorers = [
        FlatTrees(model) if isinstance(model, TreeModel) else model for model in models
    ]

    @F.arrow_udf("array<double>")
    def predict_probabilities(values: pa.Array) -> pa.Array:
        columns = to_columns(values, len(features))
        pairs = zip(scorers, feature_indices, strict=True)
        return from_columns(
            np.stack(
                [
                    model.probability(model.margin(columns[indices]))
                    for model, indices in pairs
                ]
            )
        )

    return predict_probabilities(matrix.values_of(features))


def with_pd(matrix: FeatureMatrix, model: Model) -> DataFrame:
    """Return the matrix rows with a probability of default column, `pd`."""
    # Explode the single-element array instead of indexing it, so a downstream filter on pd does not rerun the UDF.
    return matrix.rows.withColumn(
        "pd", F.explode(default_probabilities(matrix, [model]))
    )


def score_and_decide(
    matrix: FeatureMatrix, model: Model, threshold: float | None
) -> DataFrame:
    """Score the rows, replacing `values` with `pd` (clipped to exclude 0 and 1), `log_odds` and a `rejected` flag."""
    pd_col = F.col("pd")
    return (
        with_pd(matrix, model)
        .withColumn("pd", clip_probability(pd_col))
        .withColumns(
            {"log_odds": log_odds(pd_col), "rejected": is_rejected(pd_col, threshold)}
        )
        .drop("values")
    )


def scores_by_model(
    matrix: FeatureMatrix, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with `keep_cols`, a zero-based `model_no` and `score`."""
    return matrix.rows.select(
        *keep_cols,
        F.posexplode(default_probabilities(matrix, models)).alias("model_no", "score")
    )


def auc_by_split(
    matrix: FeatureMatrix, models: Sequence[Model]
) -> list[dict[str, float | None]]:
    """Compute each model's exact AUC on every split of the matrix."""
    unique_models = list(dict.fromkeys(models))
    aucs: dict[Model, dict] = {model: {} for model in unique_models}
    scores = scores_by_model(matrix, unique_models, ["split_name", "label"])
    group_cols = ["model_no", "split_name"]
    with temporary_tables():
        for row in (
            Ranking.of(scores, group_cols)
            .quality()
            .select(*group_cols, "auc")
            .collect()
        ):
            aucs[unique_models[row.model_no]][row.split_name] = row.auc
    return [aucs[model] for model in models]


def gini(auc: float | None) -> float | None:
    """Convert AUC to the Gini coefficient, 2*AUC - 1."""
    return None if auc is None else 2 * auc - 1
