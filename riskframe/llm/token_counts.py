"""Count the tokens of every document in flat token files that have no index.

The files, sorted by path, form one stream of token ids in which a separator terminates each document. The
stream is split into blocks that are scanned in parallel, once each. A prefix scan over the blocks then gives
each block the number of preceding documents and the start offset of the document in progress, so a document
may span any number of blocks and files.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.llm.arrays import to_list_array
from riskframe.llm.files import open_random_access, read_numeric_array
from riskframe.operators.ordering import prefix_scan
from riskframe.session import parallelism
from riskframe.sources.storage import materialize, naming_missing_paths

IDS_PER_BLOCK = 1 << 22


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `length` in bytes of a folder's matching files, without opening them."""
    with naming_missing_paths():
        return spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select(
            "path", "length"
        )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_ids: int = IDS_PER_BLOCK
) -> DataFrame:
    """Return `position`, `start`, `n_tokens` and `closed` for each document in `files` (`path`, `length`).

    `position` is the document's zero-based index and `start` is its token offset. `n_tokens` excludes the
    separator, so consecutive separators produce a document of 0 tokens. Ids after the last separator form a final
    document with `closed` set to false. Empty files and rows with nulls are skipped, duplicate file entries count
    once, and other columns are ignored. Raises `InputError` if a file's length is not a multiple of the id width.
    """
    width = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise InputError(
            f"the separator {separator} cannot occur among ids of type {dtype}"
        )
    length = F.col("length")
    files = materialize(
        files.select("path", "length").dropna().filter(length > 0).distinct(),
        "token-files",
    )
    path_if_truncated = F.when(length % width != 0, F.col("path"))
    n_bytes, truncated_path = files.select(
        F.zeroifnull(F.sum(length)), F.min(path_if_truncated)
    ).first()
    if truncated_path:
        raise InputError(
            f"{truncated_path} does not hold a whole number of {width}-byte ids"
        )
    n_ids = n_bytes // width

    file_sizes_df = files.select("path", F.expr(f"length div {width}").alias("n_ids"))
    blocks = prefix_scan(
        file_sizes_df, [], ["path"], {"file_start": F.col("n_ids")}
    ).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_ids)))
    )

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = block["file_start"] + block["offset"]
            with open_random_access(block["path"]) as file:
                ids = read_numeric_array(
                    file,
                    dtype,
                    block["offset"],
                    min(block_ids, block["n_ids"] - block["offset"]),
                )
                ends = start + np.flatnonzero(ids == separator)
                if start + len(ids) == n_ids and ids[-1] != separator:
                    ends = np.append(ends, n_ids)
            yield pa.record_batch(
                [[start], to_list_array(np.array([0, len(ends)]), ends)],
                ["block_start", "ends"],
            )

    repartitioned_df = blocks.repartition(parallelism(files.sparkSession))
    document_ends_df = repartitioned_df.mapInArrow(
        find_document_ends, "block_start bigint, ends array<bigint>"
    )
    return _merge_block_boundaries(materialize(document_ends_df, "separators"), n_ids)


def _merge_block_boundaries(blocks: DataFrame, n_ids: int) -> DataFrame:
    """Convert per-block document end offsets into one row per document."""
    ends = F.col("ends")
    index_in_block = F.col("number")
    scanned_df = prefix_scan(
        blocks,
        [],
        ["block_start"],
        {"n_before": F.size(ends)},
        {"last_end": F.array_max(ends)},
    )
    previous_ends = F.slice(
        F.array_prepend(ends, F.coalesce("last_end", F.lit(-1))), 1, F.size(ends)
    )
    bounds = F.arrays_zip(previous_ends.alias("previous"), ends.alias("end"))
    documents = scanned_df.select(
        "n_before", F.posexplode(bounds).alias("number", "bounds")
    )
    start = F.col("bounds.previous") + 1
    end = F.col("bounds.end")
    return documents.select(
        (F.col("n_before") + index_in_block).alias("position"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < n_ids).alias("closed"),
    )
