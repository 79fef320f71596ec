"""Streaming pipelines for incoming applications: decisions, encoding, duplicate detection and feature ranges.

Each pipeline stores its checkpoint and output under one directory. Messages may be redelivered or
arrive arbitrarily late, so they are deduplicated by `message_id` over the stream's entire history.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.encoding.encoder import FeatureEncoder
from riskframe.encoding.kinds import is_kept
from riskframe.functions.columns import named
from riskframe.functions.scores import is_rejected
from riskframe.models.scoring import score_and_decide, with_pd
from riskframe.operators.duplicates import fingerprint
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.relational import latest_per_key
from riskframe.operators.statistics import numeric_profile
from riskframe.sources.model_store import SavedModel
from riskframe.streaming.sinks import BatchTable, start

MESSAGE_KEY = ["message_id"]


@dataclass(frozen=True)
class DecisionLog:
    """An append-only log with exactly one decision per message."""

    folder: str

    def follow(
        self,
        messages: DataFrame,
        saved_model: SavedModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        matrix = FeatureMatrix.from_columns(
            messages, MESSAGE_KEY, saved_model.model.features, keep=["application_id"]
        )
        decisions = score_and_decide(
            matrix.with_rows(matrix.rows.dropDuplicates(MESSAGE_KEY)),
            saved_model.model,
            saved_model.threshold,
        )
        writer = decisions.writeStream.format("parquet").option(
            "path", f"{self.folder}/decisions"
        )
        return start(messages.sparkSession, writer, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return message_id, application_id, pd, log_odds and rejected."""
        schema = "message_id bigint, application_id bigint, pd double, log_odds double, rejected boolean"
        return spark.read.schema(schema).parquet(f"{self.folder}/decisions")


@dataclass(frozen=True)
class CurrentDecisions:
    """The decision for each application's latest message, ordered by sent_at and then message_id."""

    folder: str

    @property
    def _table(self) -> BatchTable:
        schema = "application_id bigint, message_id bigint, partner_id bigint, pd double, rejected boolean"
        return BatchTable(f"{self.folder}/decisions", schema, keys=["application_id"])

    def follow(
        self,
        messages: DataFrame,
        saved_model: SavedModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. Messages are scored first to keep features out of the state store."""
        passthrough_cols = ["application_id", "partner_id", "sent_at"]
        matrix = FeatureMatrix.from_columns(
            messages, MESSAGE_KEY, saved_model.model.features, keep=passthrough_cols
        )
        scored_df = with_pd(matrix, saved_model.model)
        latest_df = latest_per_key(
            scored_df.drop("values"), ["application_id"], ["sent_at", "message_id"]
        )
        updates_df = latest_df.withColumn(
            "rejected", is_rejected(F.col("pd"), saved_model.threshold)
        )
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            self._table.write
        )
        return start(messages.sparkSession, writer, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return application_id, message_id, partner_id, pd and rejected."""
        return self._table.read(spark)


@dataclass(frozen=True)
class EncodedLog:
    """An append-only log of each message's non-zero encoded values, written exactly once."""

    folder: str

    def follow(
        self,
        messages: DataFrame,
        encoder: FeatureEncoder,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        encoded_df = encoder.encode_sparse(
            messages.dropDuplicates(MESSAGE_KEY), MESSAGE_KEY
        )
        writer = encoded_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/encoded"
        )
        return start(messages.sparkSession, writer, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return message_id, slot and encoded_value."""
        return spark.read.schema(
            "message_id bigint, slot int, encoded_value double"
        ).parquet(f"{self.folder}/encoded")


@dataclass(frozen=True)
class DuplicateGroups:
    """Groups of two or more applications with identical feature values."""

    folder: str

    @property
    def _table(self) -> BatchTable:
        schema = (
            "fingerprint binary, first_id bigint, n_duplicates bigint, n_bad bigint"
        )
        return BatchTable(f"{self.folder}/groups", schema, keys=["fingerprint"])

    def follow(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. State is three aggregates per fingerprint, regardless of group size."""
        groups_df = df.groupBy(fingerprint(df, features).alias("fingerprint")).agg(
            F.min("application_id").alias("first_id"),
            (F.count("*") - 1).alias("n_duplicates"),
            F.count_if(named(label) == 1).alias("n_bad"),
        )
        duplicates_df = groups_df.filter(F.col("n_duplicates") > 0)
        writer = duplicates_df.writeStream.outputMode("update").foreachBatch(
            self._table.write
        )
        return start(df.sparkSession, writer, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return first_id, n_duplicates and n_bad."""
        return self._table.read(spark).drop("fingerprint")


@dataclass(frozen=True)
class FeatureRanges:
    """Running min, max and missing count per numeric feature, over historical applications and all messages."""

    folder: str

    @property
    def _table(self) -> BatchTable:
        schema = "feature string, n_rows bigint, n_values bigint, min_value double, max_value double"
        return BatchTable(f"{self.folder}/ranges", schema, keys=["feature"])

    def follow(
        self,
        messages: DataFrame,
        history: DataFrame,
        features: Sequence[str],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. `history` is scanned only on the first start.

        Version 0 of the statistics is computed from `history`. Batch n is merged with version n and
        written as version n + 1, so replaying a batch is idempotent.
        """
        spark = messages.sparkSession
        if self._table.read(spark, before=1).isEmpty():
            self._table.write(numeric_profile(history, features), 0)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            combined_df = self._table.read(
                batch_df.sparkSession, before=batch_id + 1
            ).union(numeric_profile(batch_df, features))
            merged_df = combined_df.groupBy("feature").agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_values").alias("n_values"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
            self._table.write(merged_df, batch_id + 1)

        deduplicated_df = messages.select(
            *MESSAGE_KEY, *map(named, features)
        ).dropDuplicates(MESSAGE_KEY)
        return start(
            spark,
            deduplicated_df.writeStream.foreachBatch(merge_batch),
            self.folder,
            trigger_interval,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return feature, n_rows, n_missing, min_value, max_value and kept."""
        return (
            self._table.read(spark)
            .withColumn("n_missing", F.col("n_rows") - F.col("n_values"))
            .select(
                "feature",
                "n_rows",
                "n_missing",
                "min_value",
                "max_value",
                is_kept().alias("kept"),
            )
        )
