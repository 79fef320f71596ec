"""Jobs that summarise the feature attributions (SHAP values) supplied by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.explain import attributions
from riskframe.functions.scores import is_probability, is_rejected
from riskframe.jobs.inputs import SCORE_LOG_THRESHOLD, load_application_matrix
from riskframe.operators.relational import latest_per_key
from riskframe.operators.statistics import SUMMARY_STATISTICS, describe
from riskframe.sources.tables import NUMERIC_FEATURES, read_table

_KEY_COLS = ["application_id"]


def shap_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value."""
    return attributions.global_importance(_read_attributions(spark, data_dir))


def shap_importance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's feature importance for approvals and rejections, using the latest valid score."""
    key_cols = [*_KEY_COLS, "model_name"]
    order_cols = ["scored_at", "score"]
    valid_scores = (
        read_table(spark, data_dir, "model_scores")
        .filter(is_probability(F.col("score")))
        .select(*key_cols, *order_cols)
    )
    predicted_class = (
        is_rejected(F.col("score"), SCORE_LOG_THRESHOLD)
        .cast("int")
        .alias("predicted_class")
    )
    predictions = latest_per_key(valid_scores, key_cols, order_cols).select(
        *key_cols, predicted_class
    )
    return attributions.importance_by_class(
        _read_attributions(spark, data_dir).join(predictions, key_cols)
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of each feature's SHAP values and their correlation with the feature value."""
    return attributions.contribution_summary(_read_attributions(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feature's SHAP values by feature value."""
    return attributions.dependence(_read_attributions(spark, data_dir))


def shap_interaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature pairs whose SHAP values have an absolute correlation above 0.3."""
    return attributions.interaction_pairs(
        _read_attributions(spark, data_dir), _KEY_COLS
    )


def shap_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHAP value correlation matrix for each model's top 10 features."""
    return attributions.interaction_matrix(
        _read_attributions(spark, data_dir), _KEY_COLS
    )


def top_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over all applications for each model's top 10 numeric features."""
    top_features = attributions.top_features(
        _read_attributions(spark, data_dir).filter(
            F.col("feature").isin(*NUMERIC_FEATURES)
        ),
        top=10,
    )
    feature_stats = describe(load_application_matrix(spark, data_dir, NUMERIC_FEATURES))
    return top_features.join(feature_stats, "feature").select(
        "model_name", "feature", "place", *SUMMARY_STATISTICS
    )


def _read_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributions.usable_attributions(read_table(spark, data_dir, "attributions"))
