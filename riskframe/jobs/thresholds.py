"""Jobs that select decision thresholds for the models in the score log.

Unless a partner defines its own costs, a false positive (rejecting a good borrower) costs 1 and a false
negative (approving a bad borrower) costs 5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import ThresholdSettings
from riskframe.jobs.inputs import (
    SCORE_LOG_THRESHOLD,
    MODEL_KEY_COLS,
    MODEL_SPLIT_KEY_COLS,
    rank_scores_by_split,
    read_score_log,
)
from riskframe.operators import decisions, thresholds
from riskframe.plans import decide
from riskframe.sources.storage import new_unique_path, write_tables
from riskframe.sources.tables import read_table


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, cost and F1 per model and split for each threshold from 0.10 to 0.99."""
    histogram = thresholds.grid_histogram(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )
    return thresholds.grid_outcomes(histogram, MODEL_SPLIT_KEY_COLS)


def cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that minimizes misclassification cost per model and split."""
    best_df = thresholds.grid_thresholds(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )
    return best_df.select(
        *MODEL_SPLIT_KEY_COLS,
        F.col("business_threshold").alias("threshold"),
        "fp",
        "fn",
        "total_cost"
    )


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1, with bad borrowers as the positive class."""
    best_df = thresholds.grid_thresholds(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )
    return best_df.select(
        *MODEL_SPLIT_KEY_COLS, F.col("f1_threshold").alias("threshold"), "f1"
    )


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes Youden's J statistic (TPR - FPR) on the ROC curve."""
    return rank_scores_by_split(spark, data_dir).youden_points()


def hybrid_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost, ROC and F1 thresholds, plus their weighted average, which is used for decisions."""
    thresholds_df = thresholds.thresholds_by_method(
        rank_scores_by_split(spark, data_dir)
    )
    return thresholds_df.withColumnRenamed("hybrid_threshold", "threshold")


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest threshold that achieves at least 80% recall on bad borrowers."""
    return rank_scores_by_split(spark, data_dir).recall_points()


def approval_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved and rejected borrowers at threshold 0.5, broken down by default outcome."""
    return decisions.approval_impact(
        read_score_log(spark, data_dir, "train", "test"),
        MODEL_SPLIT_KEY_COLS,
        SCORE_LOG_THRESHOLD,
    )


def threshold_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four threshold methods by approval rate, recall and cost on the test split."""
    return decisions.compare_methods(
        read_score_log(spark, data_dir, "test"), MODEL_KEY_COLS
    )


def partner_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost threshold per model and sales partner, using partner-specific costs."""
    group_cols = [*MODEL_KEY_COLS, "partner_id"]
    partners_df = read_table(spark, data_dir, "partners")
    best_df = thresholds.thresholds_at_own_costs(
        read_score_log(spark, data_dir), group_cols, partners_df, on="partner_id"
    )
    threshold = F.col("business_threshold").alias("threshold")
    return best_df.select(
        *group_cols, "n_rows", "cost_fp", "cost_fn", threshold, "total_cost"
    )


def optimize_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "hybrid",
) -> DataFrame:
    """Select each model's threshold on the test split and return it with quality metrics and approval counts.

    ROC points, score histograms and approval rates are written to `output_dir`.
    """
    analysis = decide.optimize_thresholds(
        read_score_log(spark, data_dir, "test"),
        MODEL_KEY_COLS,
        ThresholdSettings(method),
    )
    write_tables(analysis.tables(), output_dir or new_unique_path(spark, "thresholds"))
    outcome_names = decisions.OUTCOME_NAMES
    return (
        analysis.quality()
        .withColumnsRenamed(outcome_names)
        .select(
            *MODEL_KEY_COLS,
            "threshold",
            *outcome_names.values(),
            "balanced_accuracy",
            "weighted_f1",
            "ks",
            "auc"
        )
    )
