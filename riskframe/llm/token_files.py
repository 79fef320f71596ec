"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Each partition of the documents becomes one shard of three files:

    <name>.bin    the concatenated token ids, little-endian, 16 bits if the vocabulary allows, else 32
    <name>.idx    unsigned 64-bit offsets into those ids: the start of each document, then the end of the last
    <name>.keys   the documents' `doc_id`s, as an Arrow IPC file

The Parquet table `_manifest` lists the shards in order. Its `base` and `first_document` are prefix sums over the
preceding shards that convert local offsets to global ones, so tasks can write independently. Each task attempt
writes under a unique name, and only the attempt that Spark commits is added to the manifest. The manifest is
written last, and only the files it lists belong to the corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.arrays import CHUNK_BYTES, chunk_batches, to_list_array
from riskframe.llm.files import creating, open_random_access, read_numeric_array
from riskframe.llm.tokenization import TextEncoder
from riskframe.operators.ordering import prefix_scan
from riskframe.session import parallelism
from riskframe.sources.storage import (
    get_qualified_uri,
    create_dir,
    materialize,
    read_parquet,
    write_table,
)

MANIFEST_NAME = "_manifest"
OFFSET_DTYPE = "<u8"
TOKEN_BATCH_SIZE = 1 << 21
_KEY_SCHEMA = pa.schema([("doc_id", pa.int64())])
_SHARD_SCHEMA = (
    "shard bigint, name string, dtype string, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_INDEX_SCHEMA = "doc_id bigint, position bigint, start bigint, n_tokens bigint"


@dataclass(frozen=True)
class TokenCorpus:
    """A folder of token files, read through its manifest.

    The document index has one row per document: `doc_id`, `position` (zero-based document index), `start`
    (global token offset) and `n_tokens` (including the EOS token).
    """

    folder: str
    manifest: DataFrame

    @classmethod
    def write(cls, docs: DataFrame, folder: str, encoder: TextEncoder) -> "TokenCorpus":
        """Tokenize the documents and write them to a new folder, preserving the DataFrame's row order.

        This does not shuffle; sort or randomize the documents first to control their order. Every row is written,
        including duplicates and rows with a null `doc_id`. Null or empty text produces only the EOS token.
        """
        folder = create_dir(docs.sparkSession, folder)
        input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
        shards = materialize(
            input_df.mapInArrow(
                lambda batches: _write_shard(batches, folder, encoder), _SHARD_SCHEMA
            ),
            "shards",
        )
        prefix_sums = {
            "first_document": F.col("n_documents"),
            "base": F.col("n_tokens"),
        }
        return cls(
            folder,
            write_table(
                prefix_scan(shards, [], ["shard"], prefix_sums),
                f"{folder}/{MANIFEST_NAME}/shards",
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenCorpus":
        """Open an existing corpus, even if it has been moved since it was written."""
        return cls(
            get_qualified_uri(spark, folder),
            read_parquet(spark, f"{folder}/{MANIFEST_NAME}/shards"),
        )

    def documents(self) -> DataFrame:
        """Return the document index with each document's token `ids`."""
        return self._read(
            "ids array<bigint>",
            lambda ids, bounds: to_list_array(bounds, ids.astype(np.int64)),
        )

    def checksums(self) -> DataFrame:
        """Return the document index with `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers."""
        return self._read("ids_crc32 bigint", _compute_checksums)

    def index(self) -> DataFrame:
        """Return the document index without reading the token ids."""
        return self._read()

    def id_files(self) -> DataFrame:
        """Return the `path` and `length` in bytes of each `.bin` file. Sorting by path gives corpus order."""
        width = F.when(F.col("dtype") == "<u2", 2).otherwise(4)
        path = F.concat(F.lit(f"{self.folder}/"), "name", F.lit(".bin"))
        return self.manifest.select(
            path.alias("path"), (F.col("n_tokens") * width).alias("length")
        )

    def _read(self, column_ddl: str | None = None, transform_ids=None) -> DataFrame:
        folder = self.folder
        schema = (
            f"{_DOCUMENT_INDEX_SCHEMA}, {column_ddl}"
            if column_ddl
            else _DOCUMENT_INDEX_SCHEMA
        )
        column_names = [field.split()[0] for field in schema.split(", ")]

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from (
                    pa.record_batch(columns, column_names)
                    for columns in _read_shard(folder, shard, transform_ids)
                )

        n_tasks = max(
            1, min(self.manifest.count(), parallelism(self.manifest.sparkSession))
        )
        return self.manifest.repartition(n_tasks).mapInArrow(read_partition, schema)


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    non_empty_batches = (
        batch for batch in chunk_batches(batches, 2 * CHUNK_BYTES) if batch.num_rows
    )
    if (first_batch := next(non_empty_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"part-{shard:08d}-{uuid.uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    with (
        creating(f"{folder}/{name}.bin") as id_file,
        creating(f"{folder}/{name}.idx") as offset_file,
        creating(f"{folder}/{name}.keys") as key_file,
        pa.ipc.new_file(key_file, _KEY_SCHEMA) as key_writer,
    ):
        offset_file.write(np.zeros(1, OFFSET_DTYPE))
        for batch in chain([first_batch], non_empty_batches):
            ids, lengths = encoder.encode(batch["text"])
            id_file.write(ids)
            offset_file.write((n_tokens + np.cumsum(lengths)).astype(OFFSET_DTYPE))
            key_writer.write(pa.record_batch([batch["doc_id"]], _KEY_SCHEMA))
            n_documents, n_tokens = n_documents + len(lengths), n_tokens + len(ids)
    metadata = {
        "shard": shard,
        "name": name,
        "dtype": encoder.dtype,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([metadata])


def _read_shard(folder: str, shard: dict, transform_ids) -> Iterator[list]:
    """Yield the columns of a shard's documents in batches of roughly `TOKEN_BATCH_SIZE` tokens."""
    stem = f"{folder}/{shard['name']}"
    with (
        open_random_access(f"{stem}.bin") as id_file,
        open_random_access(f"{stem}.idx") as offset_file,
        open_random_access(f"{stem}.keys") as key_file,
    ):
        offsets = read_numeric_array(offset_file, OFFSET_DTYPE).astype(np.int64)
        doc_ids = pa.ipc.open_file(key_file).read_all()["doc_id"].combine_chunks()
        split_points = np.flatnonzero(np.diff(offsets[:-1] // TOKEN_BATCH_SIZE)) + 1
        for low, high in pairwise([0, *split_points.tolist(), len(doc_ids)]):
            bounds = offsets[low : high + 1]
            positions = shard["first_document"] + np.arange(low, high)
            columns = [
                doc_ids[low:high],
                positions,
                shard["base"] + bounds[:-1],
                np.diff(bounds),
            ]
            if transform_ids:
                ids = read_numeric_array(
                    id_file, shard["dtype"], bounds[0], bounds[-1] - bounds[0]
                )
                columns.append(transform_ids(ids, bounds - bounds[0]))
            yield columns


def _compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    ids_uint32 = ids.astype("<u4")
    return pa.array(
        [crc32(ids_uint32[low:high]) for low, high in pairwise(bounds.tolist())],
        pa.int64(),
    )
