"""Streaming aggregations over the score log. State holds counts per model and day or grid step, never raw rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.config import ThresholdSettings
from riskframe.functions.columns import named
from riskframe.functions.scores import is_probability, is_rejected
from riskframe.operators.decisions import OUTCOME_NAMES, confusion_counts
from riskframe.operators.ranking import counted, select_valid_scores
from riskframe.operators.thresholds import best_on_grid, grid_histogram, grid_outcomes
from riskframe.streaming.sinks import BatchTable, start


@dataclass(frozen=True)
class DailyImpact:
    """Approval and rejection counts per model and day. Late rows update the day they were scored on."""

    folder: str

    @property
    def _table(self) -> BatchTable:
        counts_ddl = ", ".join(
            f"{name} bigint"
            for name in ("n_approved", "n_rejected", *OUTCOME_NAMES.values())
        )
        schema = f"model_name string, score_day date, {counts_ddl}"
        return BatchTable(
            f"{self.folder}/days", schema, keys=["model_name", "score_day"]
        )

    def follow(
        self,
        scores_df: DataFrame,
        label: str,
        threshold: float,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. Unlabelled rows count as decisions, but as neither good nor bad."""
        rejected = is_rejected(F.col("score"), threshold)
        daily_counts_df = (
            scores_df.filter(
                F.col("scored_at").isNotNull() & is_probability(F.col("score"))
            )
            .withColumn("label", named(label))
            .transform(counted)
            .groupBy("model_name", F.col("scored_at").cast("date").alias("score_day"))
            .agg(
                F.count_if(~rejected).alias("n_approved"),
                F.count_if(rejected).alias("n_rejected"),
                *confusion_counts(threshold),
            )
            .withColumnsRenamed(OUTCOME_NAMES)
        )
        writer = daily_counts_df.writeStream.outputMode("update").foreachBatch(
            self._table.write
        )
        return start(scores_df.sparkSession, writer, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return model_name, score_day, n_approved, n_rejected and the four confusion matrix counts."""
        return self._table.read(spark)


@dataclass(frozen=True)
class CurrentThresholds:
    """Each model's minimum-cost and maximum-F1 thresholds over all labelled scores so far."""

    folder: str

    @property
    def _table(self) -> BatchTable:
        schema = (
            "model_name string, n_rows bigint, business_threshold double, total_cost double, "
            "f1_threshold double, f1 double"
        )
        return BatchTable(f"{self.folder}/thresholds", schema, keys=["model_name"])

    def follow(
        self,
        scores_df: DataFrame,
        label: str,
        settings: ThresholdSettings = ThresholdSettings(),
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. Each micro-batch recomputes the thresholds from the running histogram."""
        group_cols = ["model_name"]

        def update_thresholds(histogram_df: DataFrame, batch_id: int) -> None:
            outcomes_df = grid_outcomes(
                histogram_df, group_cols, settings.cost_fp, settings.cost_fn
            )
            self._table.write(best_on_grid(outcomes_df, group_cols), batch_id)

        histogram_stream = grid_histogram(
            select_valid_scores(scores_df, "score", label), group_cols
        )
        writer = histogram_stream.writeStream.outputMode("complete").foreachBatch(
            update_thresholds
        )
        return start(scores_df.sparkSession, writer, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return model_name, n_rows, business_threshold, total_cost, f1_threshold and f1."""
        return self._table.read(spark)
