"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import iter_chunk_slices

# Replaces a null `doc_id` so that nulls sort last.
NULL_ID_SENTINEL = (1 << 63) - 1
NARROW_ROWS_PER_TASK = 1 << 20


def document_key() -> Column:
    """Return a non-null key that sorts by `doc_id` and distinguishes different texts with the same id."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest"))


def text_bytes() -> Column:
    """Return the length of `text` in UTF-8 bytes, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def resize_partitions(
    df: DataFrame, n_rows: int, rows_per_task: int = NARROW_ROWS_PER_TASK
) -> DataFrame:
    """Coalesce about `n_rows` narrow rows to `rows_per_task` per partition, but not below one partition per core.

    The shuffle partition count is tuned for full texts and would create many tiny tasks and files for hashes.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, n_rows // rows_per_task)
    )


def chunked_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to bounded chunks of a text column and any additional columns.

    The UDF is marked non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[chunk] for column in columns))
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    return apply_in_chunks.asNondeterministic()
