"""Jobs that validate, clean, deduplicate and split historical applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import EncoderSettings
from riskframe.operators import cleaning, splitting, validation
from riskframe.operators.duplicates import flag_duplicates
from riskframe.operators.statistics import string_profile
from riskframe.plans.prepare import prepare
from riskframe.sources.storage import new_unique_path, write_tables
from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    STRING_FEATURES,
    NUMERIC_STRING_FEATURES,
    read_table,
)

_KEY_COLS = ["application_id"]


def table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-training data quality checks on historical applications and return each check's result."""
    return validation.run_table_checks(
        read_table(spark, data_dir, "applications"),
        _KEY_COLS,
        APPLICATION_FEATURES,
        LABEL,
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the label and features, then count good and bad borrowers."""
    applications_df = read_table(spark, data_dir, "applications")
    validation.require_features(applications_df, APPLICATION_FEATURES)
    return validation.class_distribution(applications_df, LABEL)


def infinite_to_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in numeric features with null so that aggregations skip them."""
    numeric_df = read_table(spark, data_dir, "applications").select(
        *_KEY_COLS, *NUMERIC_FEATURES
    )
    cleaning.report_infinities(numeric_df, NUMERIC_FEATURES)
    return cleaning.infinite_to_missing(numeric_df, NUMERIC_FEATURES)


def numeric_string_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which manually entered strings are numeric and parse their values."""
    return cleaning.parse_numeric_strings(
        read_table(spark, data_dir, "applications"), _KEY_COLS, NUMERIC_STRING_FEATURES
    )


def distinct_counts_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string feature's cardinality, to anticipate its inferred type and encoded width."""
    threshold = EncoderSettings().text_min_distinct
    profile_df = string_profile(
        read_table(spark, data_dir, "applications"), STRING_FEATURES, threshold
    )
    return profile_df.select(
        "feature",
        "n_values",
        "n_distinct",
        (F.col("n_distinct") > threshold).alias(f"over_{threshold}"),
    )


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's duplicate flag and the ID of the first application with identical features."""
    flagged_df = flag_duplicates(
        read_table(spark, data_dir, "applications"), _KEY_COLS, APPLICATION_FEATURES
    )
    return flagged_df.select(
        *_KEY_COLS, F.col("first.application_id").alias("first_id"), "is_duplicate"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, stratified 80/20 train/test split, excluding duplicates from both sets."""
    applications_df = read_table(spark, data_dir, "applications")
    return splitting.stratified_split(
        applications_df, _KEY_COLS, APPLICATION_FEATURES, LABEL
    ).assignments


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and bad rate of train, test and duplicate rows, to verify the stratification."""
    applications_df = read_table(spark, data_dir, "applications")
    return splitting.stratified_split(
        applications_df, _KEY_COLS, APPLICATION_FEATURES, LABEL
    ).distribution()


def prepare_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split and encode all applications, fitting the encoder on the train split only.

    The feature vector's slot names are written to the `layout` table in `output_dir`.
    """
    prepared = prepare(
        read_table(spark, data_dir, "applications", spread=True),
        _KEY_COLS,
        APPLICATION_FEATURES,
        LABEL,
    )
    write_tables(
        {"layout": prepared.matrix.features.layout},
        output_dir or new_unique_path(spark, "training-table"),
    )
    encoded_df = prepared.encoder.encode(prepared.split.rows, "encoded")
    return encoded_df.select(*_KEY_COLS, LABEL, "is_duplicate", "split_name", "encoded")
