"""Feature selection jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_null
from riskframe.jobs.inputs import (
    load_application_matrix,
    bureau_matrix,
    load_champion_model,
)
from riskframe.models import importance
from riskframe.models.elimination import Eliminator
from riskframe.operators import collinearity, correlation
from riskframe.operators.curves import mark_sharp_drop
from riskframe.operators.statistics import describe_approximately
from riskframe.plans import select
from riskframe.sources.storage import new_unique_path, write_tables
from riskframe.sources.tables import read_table


def feature_statistics_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles for each bureau feature; only sketches are shuffled."""
    return describe_approximately(bureau_matrix(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of bureau features over train rows where both are present."""
    return correlation.correlation_matrix(bureau_matrix(spark, data_dir).split("train"))


def drop_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bureau features that are almost perfectly correlated with an earlier feature, and identify that feature."""
    return correlation.correlated_features(
        bureau_matrix(spark, data_dir).split("train")
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau feature's VIF, to detect multicollinearity that pairwise correlations can miss."""
    return collinearity.variance_inflation(
        bureau_matrix(spark, data_dir).split("train")
    )


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by how often its trees split on them."""
    return importance.split_count_importance(
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "tree_nodes"),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the champion model's drop in accuracy on historical applications when each feature is permuted."""
    model = load_champion_model(spark, data_dir).model
    blocks = importance.random_blocks(
        load_application_matrix(spark, data_dir, model.features)
    )
    return importance.permutation_importance(blocks, model)


def sharp_drop_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the feature count at the turning point of test Gini on each logged elimination curve."""
    valid_df = read_table(spark, data_dir, "elimination_logs").filter(
        finite_or_null(F.col("test_gini")).isNotNull()
    )
    return mark_sharp_drop(
        valid_df.select("run_id", "n_features", "test_gini").distinct(), ["run_id"]
    )


def importance_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eliminate bureau features by split count until 25 remain, and return Gini by feature count."""
    matrix = bureau_matrix(spark, data_dir)
    return (
        Eliminator(matrix)
        .by_split_count(matrix.features)
        .curve.drop("stage_name", "removed_importance")
    )


def permutation_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eliminate bureau features one at a time by permutation importance until 20 remain, and return Gini by feature count."""
    matrix = bureau_matrix(spark, data_dir)
    curve_df = Eliminator(matrix).by_permutation(matrix.features).curve
    removed_feature = F.col("removed")[0].alias("removed_feature")
    return curve_df.select(
        "round_no",
        "n_features",
        removed_feature,
        "removed_importance",
        "train_gini",
        "test_gini",
        "is_chosen",
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return whether each bureau feature was selected or which step dropped it, with baseline and final test Gini.

    The elimination curves, the correlation matrix and the summary are written to `output_dir`.
    """
    selection = select.select_features(bureau_matrix(spark, data_dir))
    write_tables(
        selection.tables(), output_dir or new_unique_path(spark, "feature-selection")
    )
    gini_cols = {
        name: F.lit(selection.summary[name]).cast("double")
        for name in ("base_test_gini", "final_test_gini")
    }
    return selection.verdicts.withColumns(gini_cols)
