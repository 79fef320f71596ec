"""Input validation that fails a run before it trains on invalid data."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskframe.errors import InputError
from riskframe.functions.columns import named, quote_identifier
from riskframe.session import local_table

log = logging.getLogger(__name__)

CLASS_NAMES = {0: "good", 1: "bad"}
FEATURE_TYPES = NumericType | BooleanType | StringType


def require_columns(
    available: Sequence[str], required: Sequence[str], role: str = "features"
) -> None:
    """Raise `InputError` listing any required columns that are missing."""
    available_cols = set(available)
    missing_cols = [name for name in required if name not in available_cols]
    if missing_cols:
        raise InputError(f"the input lacks the {role} {', '.join(missing_cols)}")


def reject_reserved_columns(columns: Sequence[str], reserved: Sequence[str]) -> None:
    """Raise `InputError` listing any columns that collide with names reserved for the next step's output."""
    if conflicts := [name for name in columns if name.lower() in reserved]:
        raise InputError(
            f"rename or leave out the columns {', '.join(conflicts)}, whose names are needed for results"
        )


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Validate that `features` is non-empty and that each one is a numeric, boolean or string column."""
    if not features:
        raise InputError("the feature list is empty")
    require_columns(df.columns, features)
    for name in features:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, FEATURE_TYPES):
            raise InputError(
                f"feature {name} is of type {data_type.simpleString()}; cast it to a number or string"
            )


def resolve_features(
    columns: Sequence[str],
    label: str,
    features: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return `features` if given, otherwise all columns not in `exclude`. The label is always dropped."""
    if features is not None:
        candidates = features
        if label in features:
            log.warning("the label %s cannot be a feature and is left out", label)
    else:
        candidates = [name for name in columns if name not in exclude]
        if unknown_cols := [name for name in exclude if name not in columns]:
            log.warning("cannot exclude unknown columns: %s", ", ".join(unknown_cols))
    resolved = [name for name in dict.fromkeys(candidates) if name != label]
    if not resolved:
        raise InputError("the feature list is empty")
    return resolved


def with_binary_label(df: DataFrame, label: str, label_values: Sequence) -> DataFrame:
    """Encode the two `label_values` as 0 (good) and 1 (bad), raising `InputError` on any other non-null label."""
    require_columns(df.columns, [label], "label column")
    good, bad = (
        F.lit(value).try_cast(df.schema[label].dataType) for value in label_values
    )
    binary_label = F.when(named(label) == good, 0).when(named(label) == bad, 1)
    if (
        invalid_row := df.filter(named(label).isNotNull() & binary_label.isNull())
        .select(named(label))
        .first()
    ):
        raise InputError(
            f"the label {label} holds {invalid_row[0]!r} besides {label_values[0]!r} and {label_values[1]!r}"
        )
    return df.withColumn(label, binary_label)


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the row count and share per class, after validating that the label is non-null and has exactly 0 and 1."""
    require_columns(df.columns, [label], "label column")
    counts = df.agg(*_label_counts(named(label))).first()
    if counts.n_null:
        raise InputError(f"the label {label} is null in {counts.n_null} rows")
    if counts.n_other or not (counts.good and counts.bad):
        raise InputError(
            f"the label {label} must have exactly the two values 0 and 1, but {_label_summary(counts)}"
        )
    shares = {name: counts[name] / counts.n_rows for name in CLASS_NAMES.values()}
    log.info(
        "%d rows: %s",
        counts.n_rows,
        ", ".join(f"{share:.2%} {name}" for name, share in shares.items()),
    )
    class_rows = [
        (class_id, name, counts[name], shares[name])
        for class_id, name in CLASS_NAMES.items()
    ]
    schema = (
        f"{quote_identifier(label)} int, class_name string, n_rows bigint, share double"
    )
    return local_table(df.sparkSession, class_rows, schema)


def run_table_checks(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Run all data quality checks required for a model build, returning rows of check_name, passed and detail.

    Pipeline stages fail on the first error; this reports every failure in one scan without raising.
    """
    types = {field.name: field.dataType for field in df.schema}
    missing_cols = [
        name for name in dict.fromkeys([*keys, *features, label]) if name not in types
    ]
    unsupported_cols = [
        name
        for name in features
        if name in types and not isinstance(types[name], FEATURE_TYPES)
    ]
    *key_exprs, label_expr = (
        named(name) if name in types else F.lit(None) for name in [*keys, label]
    )
    counts = df.agg(
        *_label_counts(label_expr),
        F.count_distinct(F.struct(*key_exprs)).alias("n_keys"),
    ).first()
    checks = [
        ("has_rows", counts.n_rows > 0, f"{counts.n_rows} rows"),
        ("has_features", len(features) > 0, f"{len(features)} features"),
        ("columns_present", not missing_cols, ", ".join(missing_cols)),
        ("feature_types_usable", not unsupported_cols, ", ".join(unsupported_cols)),
        (
            "keys_unique",
            counts.n_keys == counts.n_rows,
            f"{counts.n_rows - counts.n_keys} rows repeat a key",
        ),
        ("label_filled", counts.n_null == 0, f"{counts.n_null} rows are null"),
        (
            "label_binary",
            counts.n_other == 0 and min(counts.good, counts.bad) > 0,
            _label_summary(counts),
        ),
    ]
    return local_table(
        df.sparkSession, checks, "check_name string, passed boolean, detail string"
    )


def _label_counts(label: Column) -> list[Column]:
    class_counts = {
        name: F.count_if(label.try_cast("double") == class_id)
        for class_id, name in CLASS_NAMES.items()
    }
    counts = {
        "n_rows": F.count("*"),
        "n_null": F.count_if(label.isNull()),
        "n_other": F.count(label) - sum(class_counts.values()),
        **class_counts,
    }
    return [count.alias(name) for name, count in counts.items()]


def _label_summary(counts: Row) -> str:
    return f"{counts.good} rows are 0, {counts.bad} are 1 and {counts.n_other} are something else"
