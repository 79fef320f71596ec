"""Approximate ranking metrics from quantile sketches. The input is scanned once and only sketches are shuffled.

Each class in a group is summarized by `N_QUANTILES` equally weighted quantiles. The error in its cumulative
distribution is at most 1/(2*N_QUANTILES) + 1/SKETCH_ACCURACY = 0.00035 at any score, regardless of ties or
skew, so the error in AUC and KS is at most twice that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import Ranking
from riskframe.operators.relational import null_safe_join
from riskframe.sources.storage import materialize

N_QUANTILES = 2000
SKETCH_ACCURACY = 10_000


def approximate_ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact n_good and n_bad per group, with auc and ks within 0.001 of their true values."""
    sketches = materialize(_class_sketches(scores, by), "score-sketches")
    counts = sketches.groupBy(*by).agg(
        F.sum(F.col("n_rows") * (1 - F.col("label"))).alias("n_good"),
        F.sum(F.col("n_rows") * F.col("label")).alias("n_bad"),
    )
    return null_safe_join(
        counts,
        Ranking(_sketches_to_score_levels(sketches, by), by)
        .quality()
        .select(*by, "auc", "ks"),
        by,
    )


def downsampled_roc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the maximum tpr at an fpr of 0, 1, ..., 100 percent for each group with both classes."""
    levels = _sketches_to_score_levels(_class_sketches(scores, by), by).filter(
        (F.col("good_total") > 0) & (F.col("bad_total") > 0)
    )
    min_fpr_percent = F.ceil(
        100 * (N_QUANTILES - F.col("good_below")) / N_QUANTILES
    ).cast("int")
    return (
        levels.groupBy(*by, min_fpr_percent.alias("needed"))
        .agg(F.max((N_QUANTILES - F.col("bad_below")) / N_QUANTILES).alias("tpr"))
        .withColumn("fpr_percent", F.explode(F.sequence("needed", F.lit(100))))
        .groupBy(*by, "fpr_percent")
        .agg(F.max("tpr").alias("tpr"))
    )


def _class_sketches(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    midpoints = ", ".join(f"{(i + 0.5) / N_QUANTILES!r}D" for i in range(N_QUANTILES))
    quantiles = F.expr(
        f"percentile_approx(score, array({midpoints}), {SKETCH_ACCURACY})"
    )
    return scores.groupBy(*by, "label").agg(
        F.count("*").alias("n_rows"), quantiles.alias("quantiles")
    )


def _sketches_to_score_levels(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert the quantiles to the `Ranking.levels` schema, adding a zero-weight level that rejects no rows."""
    weight = F.col("score").isNotNull().cast("int")
    levels = (
        sketches.withColumn(
            "score", F.explode(F.array_append("quantiles", F.lit(None).cast("double")))
        )
        .repartition(*by)
        .groupBy(*by, "score")
        .agg(
            F.sum(weight * (1 - F.col("label"))).alias("good"),
            F.sum(weight * F.col("label")).alias("bad"),
        )
    )
    running_window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("score"))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return levels.withColumns(
        {
            f"{name}_below": F.sum(name).over(running_window) - F.col(name)
            for name in ("good", "bad")
        }
        | {f"{name}_total": F.sum(name).over(group_window) for name in ("good", "bad")}
    )
