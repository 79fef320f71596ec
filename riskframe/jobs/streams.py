"""Streaming jobs. Each processes all available input, stops, and returns its stored result.

Rerunning a job with the same `output_dir` processes only the data that has arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.encoding.encoder import FeatureEncoder
from riskframe.jobs.inputs import SCORE_LOG_THRESHOLD, load_champion_model
from riskframe.sources.storage import exists, new_unique_path
from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    DELIVERED_TYPES,
    LABEL,
    NUMERIC_FEATURES,
    read_table,
    stream_table,
)
from riskframe.streaming.applications import (
    CurrentDecisions,
    DecisionLog,
    DuplicateGroups,
    EncodedLog,
    FeatureRanges,
)
from riskframe.streaming.intake import CsvIntake
from riskframe.streaming.scores import CurrentThresholds, DailyImpact

_SOURCE_TABLE = "incoming_applications"


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land CSV deliveries that have not been validated yet, validate them and append the valid ones for training."""
    intake = CsvIntake(
        output_dir or new_unique_path(spark, "csv-intake"),
        LABEL,
        DELIVERED_TYPES,
        id_type="bigint",
    )
    intake.land(read_table(spark, data_dir, "csv_lines"))
    intake.follow(spark).awaitTermination()
    return intake.read(spark)


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming messages with the champion model and append one decision per message to a log."""
    decision_log = DecisionLog(output_dir or new_unique_path(spark, "decision-log"))
    decision_log.follow(
        stream_table(spark, data_dir, _SOURCE_TABLE),
        load_champion_model(spark, data_dir),
    ).awaitTermination()
    return decision_log.read(spark)


def stream_latest_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest decision per application, handling corrections and late-arriving messages."""
    current_decisions = CurrentDecisions(
        output_dir or new_unique_path(spark, "current-decisions")
    )
    current_decisions.follow(
        stream_table(spark, data_dir, _SOURCE_TABLE),
        load_champion_model(spark, data_dir),
    ).awaitTermination()
    return current_decisions.read(spark)


def stream_encode_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each message once, using an encoder that is fitted and saved before the stream first starts."""
    encoded_log = EncodedLog(output_dir or new_unique_path(spark, "encoded-log"))
    if not exists(spark, FeatureEncoder.file_in(encoded_log.folder)):
        applications_df = read_table(spark, data_dir, "applications", spread=True)
        FeatureEncoder().fit(applications_df, APPLICATION_FEATURES).save(
            spark, encoded_log.folder
        )
    encoded_log.follow(
        stream_table(spark, data_dir, _SOURCE_TABLE),
        FeatureEncoder.load(spark, encoded_log.folder),
    ).awaitTermination()
    return encoded_log.read(spark)


def stream_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track groups of duplicate applications and the number of defaults in each."""
    duplicate_groups = DuplicateGroups(
        output_dir or new_unique_path(spark, "duplicate-groups")
    )
    duplicate_groups.follow(
        stream_table(spark, data_dir, "applications"), APPLICATION_FEATURES, LABEL
    ).awaitTermination()
    return duplicate_groups.read(spark)


def stream_feature_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the scaler's ranges and missing ratios without rescanning historical applications."""
    feature_ranges = FeatureRanges(
        output_dir or new_unique_path(spark, "feature-ranges")
    )
    historical_df = read_table(spark, data_dir, "applications")
    feature_ranges.follow(
        stream_table(spark, data_dir, _SOURCE_TABLE), historical_df, NUMERIC_FEATURES
    ).awaitTermination()
    return feature_ranges.read(spark)


def stream_daily_approval_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of good and bad borrowers approved and rejected by each model."""
    daily_impact = DailyImpact(output_dir or new_unique_path(spark, "daily-impact"))
    daily_impact.follow(
        stream_table(spark, data_dir, "model_scores"), LABEL, SCORE_LOG_THRESHOLD
    ).awaitTermination()
    return daily_impact.read(spark)


def stream_threshold_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's minimum-cost and maximum-F1 thresholds as labelled scores arrive."""
    current_thresholds = CurrentThresholds(
        output_dir or new_unique_path(spark, "current-thresholds")
    )
    current_thresholds.follow(
        stream_table(spark, data_dir, "model_scores"), LABEL
    ).awaitTermination()
    return current_thresholds.read(spark).withColumn(
        "total_cost", F.col("total_cost").cast("bigint")
    )
