"""Input loaders shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.ranking import Ranking, select_valid_scores
from riskframe.sources.model_store import SavedModel, read_saved_model
from riskframe.sources.tables import BUREAU_FEATURES, LABEL, read_messages, read_table

CHAMPION_MODEL_NAME = "champion"
# Scores logged by external models have no threshold, so they are evaluated at this default.
SCORE_LOG_THRESHOLD = 0.5
MODEL_KEY_COLS = ["model_name"]
MODEL_SPLIT_KEY_COLS = ["model_name", "split_name"]


def load_champion_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """Load the saved model currently used for production decisions."""
    return read_saved_model(spark, data_dir, CHAMPION_MODEL_NAME)


def bureau_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    """Load the bureau loans as a feature matrix, keeping the supplied labels and train/test split."""
    loans_df = read_table(spark, data_dir, "bureau_matrix")
    return FeatureMatrix.from_columns(
        loans_df, ["loan_id"], BUREAU_FEATURES, LABEL, keep=["split_name"]
    )


def load_application_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str], spread: bool = False
) -> FeatureMatrix:
    """Load the raw numeric features and labels of historical applications."""
    applications_df = read_table(spark, data_dir, "applications", spread)
    return FeatureMatrix.from_columns(
        applications_df, ["application_id"], features, LABEL
    )


def load_message_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> FeatureMatrix:
    """Load the raw numeric features of incoming applications, one row per message."""
    return FeatureMatrix.from_columns(
        read_messages(spark, data_dir),
        ["message_id"],
        features,
        keep=["application_id"],
    )


def union_with_incoming(historical_df: DataFrame, data_dir: str) -> DataFrame:
    """Union historical applications with incoming messages, keyed by is_incoming and row_id."""
    incoming_df = read_messages(historical_df.sparkSession, data_dir)
    historical_df = historical_df.withColumns(
        {"is_incoming": F.lit(False), "row_id": F.col("application_id")}
    )
    incoming_df = incoming_df.withColumns(
        {"is_incoming": F.lit(True), "row_id": F.col("message_id")}
    )
    return historical_df.unionByName(incoming_df, allowMissingColumns=True)


def read_score_log(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read valid, labelled scores from the score log, filtered to `splits` if any are given."""
    scores_df = select_valid_scores(
        read_table(spark, data_dir, "model_scores"), "score", LABEL
    )
    return scores_df.filter(F.col("split_name").isin(*splits)) if splits else scores_df


def rank_scores_by_split(spark: SparkSession, data_dir: str) -> Ranking:
    """Rank each model's logged scores separately for the train and test splits."""
    return Ranking.of(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )
