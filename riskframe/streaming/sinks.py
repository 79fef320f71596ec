"""Streaming query startup, and Parquet sinks that are idempotent under micro-batch replay."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.operators.relational import latest_per_key
from riskframe.session import local_table
from riskframe.sources import storage

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCHES_PER_PAGE = 100


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    base_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under `base_dir`.

    With a `trigger_interval` such as '1 minute' it runs periodically; by default it processes all available
    data and stops. Late rows must never be dropped, so state has no watermark. Unless the session configures
    a state store provider, RocksDB is used to keep that state off the heap.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    configured_writer = triggered_writer.option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    if spark.conf.get(STATE_STORE_SETTING, None):
        return configured_writer.start()
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB)
    try:
        return configured_writer.start()
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


@dataclass(frozen=True)
class BatchTable:
    """A micro-batch sink that upserts on `keys`, or appends if there are none.

    Each batch attempt writes a new directory and then a commit marker. Readers use one committed directory
    per batch, so partial writes and replays are safe, and nothing is ever rewritten or deleted. An upsert
    writes only its own rows; a full snapshot every `snapshot_every` batches keeps reads cheap. Markers are
    grouped into numbered page directories, and pages older than the latest snapshot are never listed.
    """

    path: str
    schema: str
    keys: Sequence[str] = ()
    snapshot_every: int = 50

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and read back the written rows. Usable as a `foreachBatch` callback."""
        spark, batch_type = df.sparkSession, "changes"
        df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "_batch", F.lit(batch_id).cast("bigint")
        )
        if self.keys and (batch_id + 1) % self.snapshot_every == 0:
            df = latest_per_key(
                self._scan(spark, batch_id).union(df), self.keys, ["_batch"]
            )
            batch_type = "snapshot"
        batch_name = f"{batch_id:012d}-{batch_type}-{uuid.uuid4().hex}"
        written_df = storage.write_table(df, f"{self.path}/batches/{batch_name}")
        storage.write_text(
            spark,
            f"{self.path}/complete/{batch_id // BATCHES_PER_PAGE}/{batch_name}.done",
            "",
        )
        return written_df.drop("_batch")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the table's current rows, or its rows just before the batch with ID `before`."""
        df = self._scan(spark, before)
        current_df = latest_per_key(df, self.keys, ["_batch"]) if self.keys else df
        return current_df.select(*StructType.fromDDL(self.schema).names)

    def _scan(self, spark: SparkSession, before: int | None) -> DataFrame:
        batch_dirs: dict[int, str] = {}
        for marker in self._markers_newest_first(spark, before):
            batch_id, batch_type, _ = marker.split("-")
            if marker.endswith(".done") and (before is None or int(batch_id) < before):
                batch_dirs.setdefault(
                    int(batch_id), f"{self.path}/batches/{marker.removesuffix('.done')}"
                )
                if batch_type == "snapshot":
                    break
        schema = f"{self.schema}, _batch bigint"
        return (
            spark.read.schema(schema).parquet(*batch_dirs.values())
            if batch_dirs
            else local_table(spark, [], schema)
        )

    def _markers_newest_first(
        self, spark: SparkSession, before: int | None
    ) -> Iterator[str]:
        if before is None:
            last_page = max(
                map(int, storage.list_names(spark, f"{self.path}/complete")), default=-1
            )
        else:
            last_page = (before - 1) // BATCHES_PER_PAGE
        for page in range(last_page, -1, -1):
            yield from reversed(
                storage.list_names(spark, f"{self.path}/complete/{page}")
            )
