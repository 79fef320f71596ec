"""Read and write a table as a set of CSV files, with support for multiline quoted fields."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions import csv
from riskframe.functions.columns import named
from riskframe.operators.validation import reject_reserved_columns
from riskframe.sources.csv_records import LABEL_VALUES, Deliveries, LoadedDeliveries

_ERROR_MESSAGES = {
    "malformed": "has a stray quote, a quote that is never closed, or a record with too many fields",
    "no_target": "lacks the label column",
    "missing_features": "lacks the columns",
    "null_target": "has a record without a label",
    "not_binary": "has a third label",
}


def write_export(df: DataFrame, output_dir: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Strings are preserved exactly; nulls are empty fields."""
    header = ",".join(csv.quoted_name(name) for name in df.columns)
    line = F.concat_ws(
        ",", *(csv.as_field(named(field.name), field.dataType) for field in df.schema)
    )

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(batches):
            if index == 0:
                yield pa.record_batch([[header]], batch.schema)
            yield batch

    df.select(line.alias("line")).mapInArrow(prepend_header, "line string").write.text(
        output_dir, lineSep="\n"
    )


def load_export(
    spark: SparkSession,
    path: str,
    label: str,
    types: Mapping[str, str],
    label_values: Sequence[str] = LABEL_VALUES,
) -> DataFrame:
    """Load the columns in `types` from all files, with the label encoded as 0 (the first of `label_values`) or 1.

    Unlike a delivery, an export file may contain a single class or no records. An invalid file fails the load,
    because skipping it would leave the table incomplete.
    """
    reject_reserved_columns([*types, label], LoadedDeliveries.keys)
    part_files = Deliveries.from_files(spark, path, multiline=True)
    validation_df = part_files.validate(
        label, list(types), label_values, both_classes=False
    )
    if (
        failure := validation_df.filter(F.col("status").isin(*_ERROR_MESSAGES))
        .orderBy("file_id")
        .first()
    ):
        raise InputError(
            f"{failure.file_id} {_ERROR_MESSAGES[failure.status]} {', '.join(failure.missing_features)}".rstrip()
        )
    return part_files.records(label, types, label_values).drop(*LoadedDeliveries.keys)
