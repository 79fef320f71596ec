"""Jobs that fit encoders on historical applications and apply them to new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.encoding import kinds, onehot, scaling, tfidf
from riskframe.encoding.encoder import FeatureEncoder
from riskframe.encoding.redundancy import find_redundant_slots
from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    CATEGORY_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    read_messages,
    read_table,
)

_MESSAGE_KEY_COLS = ["message_id"]


def missing_ratio_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing-value ratio; features over 90% missing are unsuitable for training."""
    return kinds.missing_shares(
        read_table(spark, data_dir, "applications"), APPLICATION_FEATURES
    )


def feature_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each feature is numerical, categorical or free text, which determines its encoding."""
    profile = kinds.feature_kinds(
        read_table(spark, data_dir, "applications"), APPLICATION_FEATURES
    )
    return profile.select("feature", "kind", "n_values", "mean_length")


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each numeric feature's finite values."""
    return scaling.fit_ranges(
        read_table(spark, data_dir, "applications"), NUMERIC_FEATURES
    )


def minmax_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale new applications using the ranges fitted on historical applications."""
    return scaling.apply_ranges(
        read_messages(spark, data_dir), _MESSAGE_KEY_COLS, minmax_fit(spark, data_dir)
    )


def onehot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories of each categorical feature with their slots and frequencies."""
    return onehot.fit_dictionary(
        read_table(spark, data_dir, "applications"), CATEGORY_FEATURES
    ).drop("width")


def onehot_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new applications using the categories seen in historical applications."""
    dictionary = onehot.fit_dictionary(
        read_table(spark, data_dir, "applications"), CATEGORY_FEATURES
    )
    return onehot.apply_dictionary(
        read_messages(spark, data_dir), _MESSAGE_KEY_COLS, dictionary
    )


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms of each free-text feature with their inverse document frequencies."""
    return tfidf.fit_terms(
        read_table(spark, data_dir, "applications", spread=True), TEXT_FEATURES
    )


def tfidf_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the free text of new applications as L2-normalized TF-IDF weights over the historical vocabulary."""
    vocabularies = tfidf.fit_vocabularies(
        read_table(spark, data_dir, "applications", spread=True), TEXT_FEATURES
    )
    return tfidf.apply_vocabularies(
        read_messages(spark, data_dir), _MESSAGE_KEY_COLS, vocabularies
    )


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encoded columns in slot order, each with its source and a sanitized, unique name."""
    return _fit_encoder(spark, data_dir).layout(spark)


def encode_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new applications with the encoder fitted on historical ones, returning only non-zero slots."""
    encoder = _fit_encoder(spark, data_dir)
    return (
        encoder.encode_sparse(read_messages(spark, data_dir), _MESSAGE_KEY_COLS)
        .join(encoder.layout(spark), "slot")
        .select(
            *_MESSAGE_KEY_COLS,
            "slot",
            "encoded_name",
            "encoded_value",
            F.lit(encoder.width).alias("width")
        )
    )


def redundant_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encoded columns that are highly correlated with an earlier column and can be dropped from a model."""
    applications = read_table(spark, data_dir, "applications", spread=True)
    redundancy = find_redundant_slots(_fit_encoder(spark, data_dir), applications)
    return redundancy.select("slot", "encoded_name", "max_abs_correlation", "kept")


def _fit_encoder(spark: SparkSession, data_dir: str) -> FeatureEncoder:
    return FeatureEncoder().fit(
        read_table(spark, data_dir, "applications", spread=True), APPLICATION_FEATURES
    )
