"""Streaming CSV ingestion: validate deliveries on arrival and append the accepted ones to the training table."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.columns import named, quote_identifier
from riskframe.sources.csv_records import Deliveries
from riskframe.sources.deliveries import (
    LINES_PER_BLOCK,
    deliveries_begun_by,
    delivery_ids,
    restore_files,
)
from riskframe.sources.storage import escape_glob, exists, move_into, temporary_tables
from riskframe.sources.tables import UNLIMITED_FILE_AGE
from riskframe.streaming.sinks import BatchTable, start

FILES_PER_BATCH = 1000
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class CsvIntake:
    """Maintains the training table and per-file validation results; `types` maps features to types in column order."""

    folder: str
    label: str
    types: Mapping[str, str]
    id_type: str = "string"

    @property
    def landing_dir(self) -> str:
        """The directory that deliveries are moved into once fully written."""
        return f"{self.folder}/landing"

    @property
    def verdicts(self) -> BatchTable:
        """Validation results, one row per file: file_id, status, n_records and missing_features."""
        schema = f"file_id {self.id_type}, status string, n_records bigint, missing_features array<string>"
        return BatchTable(f"{self.folder}/verdicts", schema)

    @property
    def records(self) -> BatchTable:
        """The typed records of the accepted files."""
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} {dtype}"
            for name, dtype in {**self.types, self.label: "int"}.items()
        )
        return BatchTable(
            f"{self.folder}/records",
            f"file_id {self.id_type}, record_no bigint, {columns_ddl}",
        )

    def land(self, archive: DataFrame, lines_per_file: int = LINES_PER_BLOCK) -> None:
        """Stage the archived deliveries missing from the landing directory, then move them in atomically."""
        spark = archive.sparkSession
        staging_dir = f"{self.folder}/staging/{uuid.uuid4().hex}"
        if exists(spark, self.landing_dir):
            landed_ids = delivery_ids(spark, self.landing_dir).toDF("landed_id")
            archive = archive.join(
                landed_ids,
                F.col("file_id").cast("string") == F.col("landed_id"),
                "left_anti",
            )
        with temporary_tables():
            restore_files(archive, staging_dir, lines_per_file)
        move_into(spark, staging_dir, self.landing_dir)

    def follow(
        self,
        spark: SparkSession,
        max_files_per_batch: int = FILES_PER_BATCH,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query on the landing directory.

        The stream only discovers the paths of new files. Each micro-batch reads them as splittable text,
        so a file of any size is distributed across the cluster and never loaded into memory whole.
        """
        new_files_df = (
            spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=max_files_per_batch,
                maxFileAge=UNLIMITED_FILE_AGE,
            )
            .load(self.landing_dir)
        )
        return start(
            spark,
            new_files_df.select("path").writeStream.foreachBatch(self._take_in),
            self.folder,
            trigger_interval,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per file: file_id, status, n_loaded (rows in the training table) and n_bad (those labelled bad)."""
        counts_df = (
            self.records.read(spark)
            .groupBy("file_id")
            .agg(
                F.count("*").alias("n_loaded"),
                F.count_if(named(self.label) == 1).alias("n_bad"),
            )
        )
        status_df = self.verdicts.read(spark).select("file_id", "status")
        return status_df.join(counts_df, "file_id", "left").fillna(
            {"n_loaded": 0, "n_bad": 0}
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        new_paths = (row.path for row in batch_df.collect())
        paths = [
            escape_glob(path)
            for path in deliveries_begun_by(batch_df.sparkSession, new_paths)
        ]
        if not paths:
            return
        with temporary_tables():
            deliveries = Deliveries.from_files(
                batch_df.sparkSession, paths, self.id_type
            )
            validation_df = self.verdicts.write(
                deliveries.validate(self.label, list(self.types)), batch_id
            )
            self.records.write(
                deliveries.accepted(validation_df).records(self.label, self.types),
                batch_id,
            )
