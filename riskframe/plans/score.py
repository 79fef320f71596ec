"""Score delivered CSV files with a saved model and attribute scores to the raw input fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.explain.shap import base_value, with_contributions
from riskframe.functions.scores import clip_probability, log_odds
from riskframe.operators.validation import reject_reserved_columns, require_columns
from riskframe.sources.csv_records import Deliveries, LoadedDeliveries, log_refusals
from riskframe.sources.model_store import ModelBundle
from riskframe.sources.storage import write_table


def score_deliveries(
    spark: SparkSession,
    path: str,
    bundle: ModelBundle,
    output_dir: str,
    keep_cols: Sequence[str] = (),
    id_type: str = "string",
    multiline: bool = False,
) -> DataFrame:
    """Score a CSV file or a directory of CSV files. No label column is required.

    Writes and returns `<output_dir>/scores` with file_id, record_no, `keep_cols` as strings, pd, log_odds and
    rejected. Each file's validation status is written to `<output_dir>/verdicts`. A file that is empty, malformed
    or missing a model input column is rejected in full.
    """
    column_types = dict.fromkeys(keep_cols, "string") | bundle.input_types
    reject_reserved_columns(list(column_types), LoadedDeliveries.keys)
    deliveries = Deliveries.from_files(spark, path, id_type, multiline)
    validation_df = write_table(
        deliveries.validate(None, list(bundle.input_types)), f"{output_dir}/verdicts"
    )
    log_refusals(validation_df)
    scored_df = bundle.score(
        deliveries.accepted(validation_df).records(None, column_types)
    )
    return write_table(
        scored_df.drop(*(name for name in column_types if name not in keep_cols)),
        f"{output_dir}/scores",
    )


def field_contributions(
    df: DataFrame, bundle: ModelBundle, fields: Sequence[str]
) -> DataFrame:
    """Add pd, log_odds, base_value and `contributions`, the SHAP values summed over each raw field's slots.

    Fields the model does not use contribute 0. Tree models must include node cover statistics.
    """
    matrix = bundle.matrix(df)
    model_features = bundle.model.features
    feature_to_field = dict(zip(model_features, model_features, strict=True))
    if bundle.encoder is not None:
        model_slots = matrix.features.layout.filter(
            F.col("encoded_name").isin(list(model_features))
        )
        feature_to_field = dict(model_slots.select("encoded_name", "feature").collect())
    require_columns(fields, sorted(set(feature_to_field.values())))
    shap_by_field = {field: F.lit(0.0) for field in fields}
    for index, name in enumerate(model_features):
        shap_by_field[feature_to_field[name]] += F.col("contributions")[index]
    clipped_pd = clip_probability(F.col("pd"))
    return (
        with_contributions(matrix, bundle.model)
        .rows.drop("values", "margin")
        .withColumns(
            {
                "pd": clipped_pd,
                "log_odds": log_odds(clipped_pd),
                "base_value": F.lit(base_value(bundle.model)),
                "contributions": F.array(*shap_by_field.values()),
            }
        )
    )
