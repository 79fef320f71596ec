"""Schemas and batch and streaming readers for the lender's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.storage import escape_glob, read_parquet

LABEL = "default_12m"
# By default, the file stream source skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def _feature_names(*numbers: int) -> tuple[str, ...]:
    return tuple(f"feature_{number}" for number in numbers)


APPLICATION_FEATURES = _feature_names(*range(1, 27))
NUMERIC_FEATURES = _feature_names(*range(4, 21))
STRING_FEATURES = _feature_names(1, 2, 3, 21, 22, 23, 24)
CATEGORY_FEATURES = _feature_names(1, 2, 3, 24, 26)
TEXT_FEATURES = _feature_names(21, 22)
NUMERIC_STRING_FEATURES = _feature_names(23, 24)
DELIVERED_FEATURES = _feature_names(*range(1, 22))
DELIVERED_TYPES = {
    name: "double" if name in NUMERIC_FEATURES else "string"
    for name in DELIVERED_FEATURES
}
BUREAU_FEATURES = tuple(f"x_{number:02d}" for number in range(1, 65))

_APPLICATION_FEATURES_DDL = ", ".join(
    f"{name} {'double' if name in NUMERIC_FEATURES else 'string' if name in STRING_FEATURES else 'boolean'}"
    for name in APPLICATION_FEATURES
)
STREAM_SCHEMAS = {
    "applications": (
        f"application_id bigint, borrower_id bigint, partner_id bigint, applied_at timestamp_ntz, {_APPLICATION_FEATURES_DDL}, {LABEL} int"
    ),
    "incoming_applications": (
        f"message_id bigint, application_id bigint, partner_id bigint, sent_at timestamp_ntz, {_APPLICATION_FEATURES_DDL}"
    ),
    "model_scores": (
        "application_id bigint, model_name string, split_name string, partner_id bigint, "
        f"scored_at timestamp_ntz, score double, {LABEL} int"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory.

    Set `spread` before expensive per-row work: a table with fewer partitions than cores is then
    repartitioned across all cores. Larger tables are not shuffled.
    """
    df = read_parquet(spark, f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if spread and df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming applications feed, deduplicated by `message_id`."""
    return read_table(spark, data_dir, "incoming_applications").dropDuplicates(
        ["message_id"]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with an explicit schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # Use a glob pattern: it is the only way a streaming source path can match a single file as well as a directory.
    return reader.schema(STREAM_SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    )
