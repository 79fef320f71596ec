"""Population stability index (PSI), which measures distribution drift between baseline and current data.

PSI is the sum over bins of (q - p) * ln(q / p), where p and q are a bin's shares of baseline and current rows.
Values under 0.1 are usually considered stable, and values over 0.25 a reason to retrain the model. Rows are
pre-aggregated to counts per bin before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.ordering import (
    SLICES_PER_TASK_FOR_RANKS,
    rows_at_ranks,
    add_quantile_slices,
)
from riskframe.operators.statistics import broadcast_feature_stats
from riskframe.sources.storage import materialize

N_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite.
MIN_BIN_SHARE = 0.0001


def numeric_stability(baseline: FeatureMatrix, current: FeatureMatrix) -> DataFrame:
    """Compute psi per feature over exact baseline deciles plus a null bin. n_outside counts out-of-range values."""

    def edge_ranks(size: Column) -> Column:
        deciles = (
            F.call_function("div", k * size + N_BINS - 1, F.lit(N_BINS)) - 1
            for k in range(1, N_BINS)
        )
        return F.array(*deciles, F.lit(0), size - 1)

    value = F.col("value")
    sliced_df = add_quantile_slices(
        baseline.cells().filter(value.isNotNull()), value, SLICES_PER_TASK_FOR_RANKS
    )
    quantiles_df = (
        rows_at_ranks(sliced_df, ["slot"], ["value"], edge_ranks)
        .groupBy("slot", "n_total")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", value))).alias(
                "at_rank"
            ),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    edges = F.transform(
        edge_ranks(F.col("n_total")), lambda rank: F.col("at_rank")[rank]
    ).alias("edges")
    bin_no = sum(
        (F.col("edges")[i] < value).eqNullSafe(True).cast("int")
        for i in range(N_BINS - 1)
    )
    is_out_of_range = value.isNotNull() & ~value.between(
        F.col("low"), F.col("high")
    ).eqNullSafe(True)
    cells = (
        baseline.cells()
        .withColumn("is_new", F.lit(False))
        .union(current.cells().withColumn("is_new", F.lit(True)))
    )
    bin_counts = (
        cells.join(
            broadcast_feature_stats(quantiles_df.select("slot", edges, "low", "high")),
            "slot",
            "left",
        )
        .groupBy("slot", F.when(value.isNotNull(), bin_no).alias("bin_no"))
        .agg(
            F.count_if(~F.col("is_new")).alias("n_past"),
            F.count_if("is_new").alias("n_new"),
            F.count_if(is_out_of_range).alias("n_outside"),
        )
    )
    return _compute_psi(baseline.by_name(bin_counts))


def categorical_stability(
    baseline_counts: DataFrame, current_counts: DataFrame
) -> DataFrame:
    """Compute psi from (feature, category, n_rows) counts. Unseen categories share one bin, counted in n_outside."""
    baseline = baseline_counts.withColumnRenamed("n_rows", "past")
    current = current_counts.withColumnRenamed("n_rows", "new")
    is_known = F.col("past").isNotNull()
    n_current = F.zeroifnull("new")
    bin_counts = (
        baseline.join(current, ["feature", "category"], "full")
        .groupBy("feature", F.when(is_known, F.col("category")).alias("known_category"))
        .agg(
            F.sum(F.zeroifnull("past")).alias("n_past"),
            F.sum(n_current).alias("n_new"),
            F.sum(F.when(is_known, 0).otherwise(n_current)).alias("n_outside"),
        )
    )
    return _compute_psi(bin_counts)


def _compute_psi(bin_counts: DataFrame) -> DataFrame:
    bin_counts = materialize(bin_counts, "stability-bins")
    totals = bin_counts.groupBy("feature").agg(
        *(F.sum(f"n_{side}").alias(f"all_{side}") for side in ("past", "new"))
    )
    p, q = (
        F.greatest(F.try_divide(f"n_{side}", f"all_{side}"), F.lit(MIN_BIN_SHARE))
        for side in ("past", "new")
    )
    metrics = F.sum((q - p) * F.ln(q / p)).alias("psi"), F.sum("n_outside").alias(
        "n_outside"
    )
    return (
        bin_counts.join(broadcast_feature_stats(totals), "feature")
        .groupBy("feature")
        .agg(*metrics)
    )
