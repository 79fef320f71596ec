"""Jobs that produce local and global explanations of model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.explain import background, shap
from riskframe.explain.surrogate import local_explanations
from riskframe.jobs.inputs import (
    load_application_matrix,
    bureau_matrix,
    load_champion_model,
    load_message_matrix,
    union_with_incoming,
)
from riskframe.models.training import fit_boosted_trees, training_set
from riskframe.operators.splitting import uniform_sample
from riskframe.plans.prepare import prepare
from riskframe.plans.report import analyze_model
from riskframe.plans.score import field_contributions
from riskframe.sources.model_store import ModelBundle
from riskframe.sources.storage import new_unique_path
from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    read_table,
)

SAMPLE_SIZE = 1000
_KEY_COLS = ["application_id"]
_ATTRIBUTION_COLS = ["feature", "feature_value", "shap"]


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion model's exact TreeSHAP values, in log-odds, for each incoming message."""
    model = load_champion_model(spark, data_dir).model
    contributions = shap.with_contributions(
        load_message_matrix(spark, data_dir, model.features).spread(), model
    )
    base_value = F.lit(shap.base_value(model)).alias("base_value")
    return shap.attribution_rows(contributions).select(
        "message_id", *_ATTRIBUTION_COLS, base_value
    )


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the bureau train split and compute SHAP values, in log-odds, for each test loan."""
    matrix = bureau_matrix(spark, data_dir)
    model = shap.with_covers(
        fit_boosted_trees(training_set(matrix)), matrix.split("train")
    )
    contributions = shap.with_contributions(matrix.split("test"), model)
    base_value = F.lit(shap.base_value(model)).alias("base_value")
    log_odds = F.col("margin").alias("log_odds")
    return shap.attribution_rows(contributions).select(
        "loan_id", *_ATTRIBUTION_COLS, base_value, log_odds
    )


def raw_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on encoded applications and attribute log-odds to the raw features.

    The result covers both historical and incoming applications.
    """
    prepared = prepare(
        read_table(spark, data_dir, "applications", spread=True),
        _KEY_COLS,
        APPLICATION_FEATURES,
        LABEL,
    )
    train_set = training_set(prepared.matrix)
    model = shap.with_covers(
        fit_boosted_trees(train_set).without_unused_features(), train_set.matrix
    )
    bundle = ModelBundle("boosted_trees", model, encoder=prepared.encoder)
    contributions_df = field_contributions(
        union_with_incoming(prepared.split.rows, data_dir), bundle, APPLICATION_FEATURES
    )
    return contributions_df.select(
        "is_incoming",
        "row_id",
        LABEL,
        "split_name",
        "pd",
        "log_odds",
        "base_value",
        "contributions",
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten features that increased risk the most for each message the champion model rejects."""
    champion = load_champion_model(spark, data_dir)
    return shap.rejection_reasons(
        load_message_matrix(spark, data_dir, champion.model.features),
        champion.model,
        champion.threshold,
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of 1,000 applications, for explanations too expensive to run on all rows."""
    applications_df = read_table(spark, data_dir, "applications").select(
        *_KEY_COLS, "partner_id", LABEL
    )
    return uniform_sample(applications_df, _KEY_COLS, SAMPLE_SIZE)


def sampled_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champion model's features by mean absolute SHAP value over a sample of 1,000 applications."""
    model = load_champion_model(spark, data_dir).model
    matrix = load_application_matrix(spark, data_dir, model.features)
    sample = matrix.with_rows(uniform_sample(matrix.rows, matrix.keys, SAMPLE_SIZE))
    return shap.mean_contributions(shap.with_contributions(sample, model))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert numeric features to z-scores, imputing missing values with the feature's minimum."""
    return background.standardize(
        read_table(spark, data_dir, "applications"), _KEY_COLS, NUMERIC_FEATURES
    )


def quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's quartile bins, used to sample neighbours for local explanations."""
    return background.quartile_bins(
        load_application_matrix(spark, data_dir, NUMERIC_FEATURES)
    ).drop("edges")


def local_surrogate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten weights of a local linear surrogate for each message the champion model rejects."""
    champion = load_champion_model(spark, data_dir)
    features = champion.model.features
    bins_df = background.quartile_bins(
        load_application_matrix(spark, data_dir, features)
    )
    rejected = shap.rejected_rows(
        load_message_matrix(spark, data_dir, features),
        champion.model,
        champion.threshold,
    )
    explanations_df = local_explanations(rejected, champion.model, bins_df)
    return explanations_df.select(
        "message_id", "place", "feature", "bin_no", "weight", "pd"
    )


def model_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the champion model's eight-table report on all historical applications and return its numeric values."""
    champion = load_champion_model(spark, data_dir)
    matrix = load_application_matrix(
        spark, data_dir, champion.model.features, spread=True
    )
    reports_dir = output_dir or new_unique_path(spark, "reports")
    return analyze_model(
        matrix, champion.name, champion.model, champion.threshold, reports_dir
    ).cells()
