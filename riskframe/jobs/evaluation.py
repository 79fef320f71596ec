"""Jobs that evaluate the models in the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scores import clip_probability, log_odds
from riskframe.jobs.inputs import (
    SCORE_LOG_THRESHOLD,
    MODEL_KEY_COLS,
    MODEL_SPLIT_KEY_COLS,
    rank_scores_by_split,
    read_score_log,
)
from riskframe.operators import decisions, ranking, ranking_sketch
from riskframe.operators.ranking import Ranking
from riskframe.operators.relational import latest_per_key
from riskframe.operators.thresholds import choose_thresholds
from riskframe.sources.tables import read_table


def pd_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged probabilities to finite log-odds; error codes and missing values become null."""
    clipped_df = read_table(spark, data_dir, "model_scores").withColumn(
        "pd", clip_probability(F.col("score"))
    )
    return clipped_df.select(
        "application_id", "model_name", "pd", log_odds(F.col("pd")).alias("log_odds")
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve on the train and test splits."""
    return rank_scores_by_split(spark, data_dir).roc_points()


def roc_curves_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ROC curve to 101 false-positive rates for plotting."""
    return ranking_sketch.downsampled_roc(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and Gini per model on train, test and both combined; a train/test gap indicates overfitting."""
    split_names = F.explode(F.array("split_name", F.lit("all")))
    scores_df = read_score_log(spark, data_dir, "train", "test").withColumn(
        "split_name", split_names
    )
    return Ranking.of(scores_df, MODEL_SPLIT_KEY_COLS).quality().drop("ks", "ks_score")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between good and bad borrowers, and the score at which it occurs."""
    return (
        rank_scores_by_split(spark, data_dir)
        .quality()
        .select(*MODEL_SPLIT_KEY_COLS, "ks", "ks_score")
    )


def auc_ks_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC and KS to within 0.001 in a single scan, for logs too large to sort."""
    return ranking_sketch.approximate_ranking_metrics(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad borrowers in 50 score bins per model and split."""
    return ranking.score_histogram(
        read_score_log(spark, data_dir, "train", "test"), MODEL_SPLIT_KEY_COLS
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and ten classification metrics per model and split, at threshold 0.5."""
    return decisions.quality_metrics(
        rank_scores_by_split(spark, data_dir), SCORE_LOG_THRESHOLD
    )


def gini_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini and KS per model and sales partner, to find channels where a model underperforms."""
    group_cols = [*MODEL_KEY_COLS, "partner_id"]
    metrics_df = Ranking.of(read_score_log(spark, data_dir), group_cols).quality()
    enriched_df = metrics_df.join(
        read_table(spark, data_dir, "partners"), "partner_id", "left"
    )
    return enriched_df.select(
        *group_cols, "partner_name", "n_good", "n_bad", "gini", "ks"
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly AUC and approval metrics at the threshold chosen on its test split."""
    thresholds_df = choose_thresholds(
        Ranking.of(read_score_log(spark, data_dir, "test"), MODEL_KEY_COLS)
    )
    month = F.trunc(F.col("scored_at").cast("date"), "month")
    scores_df = (
        read_score_log(spark, data_dir)
        .filter(F.col("scored_at").isNotNull())
        .withColumn("score_month", month)
    )
    return decisions.backtest(scores_df, MODEL_KEY_COLS, "score_month", thresholds_df)


def decision_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute swap sets for each pair of models, using the latest score per application and model."""
    key_cols = ["application_id", "model_name"]
    order_cols = ["scored_at", "score", "label"]
    latest_df = latest_per_key(
        read_score_log(spark, data_dir).select(*key_cols, *order_cols),
        key_cols,
        order_cols,
    )
    return decisions.swap_sets(
        latest_df, "application_id", "model_name", SCORE_LOG_THRESHOLD
    )
