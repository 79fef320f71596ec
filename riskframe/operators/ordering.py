"""Exact running totals and order statistics without sorting an entire group in one task.

A plain window function sends each group to a single task. Here the ordering column is first range-partitioned
into slices of roughly equal row count, using approximate quantiles across all groups. Windows run within one
slice of one group, and a small table of per-slice totals supplies the offset from the preceding slices. The
cut points only affect load balancing, never the result.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import SEED
from riskframe.functions.numeric import INFINITY
from riskframe.operators.relational import null_safe_join
from riskframe.session import parallelism
from riskframe.sources.storage import materialize

SLICE_COLUMN = "_slice"
SLICES_PER_TASK = 4
# A rank lookup shuffles only the slice containing that rank, so smaller slices reduce the shuffle size.
SLICES_PER_TASK_FOR_RANKS = 32
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 20


def add_quantile_slices(
    df: DataFrame, sort_key: Column, slices_per_task: int = SLICES_PER_TASK
) -> DataFrame:
    """Add a slice id by bucketing the finite numeric `sort_key` at its quantiles, to handle skewed values."""
    n_slices = min(slices_per_task * parallelism(df.sparkSession), MAX_SLICES)
    # Adding zero normalizes -0.0 to 0.0; otherwise the two could land in adjacent slices.
    keyed_df = df.withColumn("_position", sort_key.cast("double") + 0.0)
    cut_points = _estimate_cut_points(keyed_df, "_position", n_slices) or [0.0]
    bucketizer = Bucketizer(
        splits=[-INFINITY, *cut_points, INFINITY],
        inputCol="_position",
        outputCol=SLICE_COLUMN,
    )
    return (
        bucketizer.transform(keyed_df)
        .withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN).cast("int"))
        .drop("_position")
    )


def prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named sums and maxima over the preceding rows of each group (0 and null for the first row).

    `order_cols` may be of any sortable type; ties are ordered arbitrarily. Range partitioning scans `df` an
    extra time, so materialize it first if it is expensive to compute.
    """
    maxima = maxima or {}
    aggs = {name: F.sum(value) for name, value in sums.items()} | {
        n: F.max(value) for n, value in maxima.items()
    }
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(
            (F.sum if name in sums else F.max)(name).over(preceding_slices).alias(name)
            for name in aggs
        )
    )
    totals_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    offsets_df = materialize(
        totals_df.select(*group_cols, SLICE_COLUMN, offsets.alias("_carried")),
        "carries",
    )

    def apply_offset(name: str) -> Column:
        offset = F.col("_carried")[name]
        within_slice = aggs[name].over(preceding_rows)
        return (
            F.zeroifnull(offset) + F.zeroifnull(within_slice)
            if name in sums
            else F.greatest(offset, within_slice)
        )

    result_df = null_safe_join(
        sliced_df, offsets_df, [*group_cols, SLICE_COLUMN]
    ).withColumns({name: apply_offset(name) for name in aggs})
    return result_df.drop(SLICE_COLUMN, "_carried")


def running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and distinct non-null `order_col` value, with three sums of each weight.

    `<name>` sums the rows with that value, `<name>_below` those with a smaller value, and
    `<name>_total` the whole group. Ties are pre-aggregated before the first shuffle. Each slice's
    offset is unioned in as a sentinel row that sorts first, which avoids a join.
    """
    value_sums_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN, order_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets_df = _slice_offsets(
        value_sums_df, group_cols, {name: F.col(name) for name in weights}
    ).drop(*weights)
    running_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    below_cols = {
        f"{name}_below": F.sum(F.coalesce(name, f"{name}_below")).over(running_window)
        - F.col(name)
        for name in weights
    }
    total_cols = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in weights
    }
    return (
        value_sums_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(below_cols | total_cols)
        .filter(F.col(order_col).isNotNull())
        .drop(SLICE_COLUMN)
    )


def rows_at_ranks(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    ranks_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the `order_cols` values at selected ranks of each group, with `rank` and the group size `n_total`.

    `ranks_fn` maps a group's size to an array of zero-based ranks. Only rows in the few slices
    that contain a requested rank are shuffled.
    """
    rank, n_below = F.col("rank"), F.col("n_below")
    target_slices_df = (
        _slice_offsets(sliced_df, group_cols, {"n": F.lit(1)})
        .withColumn("rank", F.explode(F.array_distinct(ranks_fn(F.col("n_total")))))
        .filter((n_below <= rank) & (rank < n_below + F.col("n")))
        .drop("n")
    )
    candidates_df = (
        null_safe_join(
            sliced_df.select(*group_cols, SLICE_COLUMN, *order_cols),
            materialize(target_slices_df, "wanted-slices"),
            [*group_cols, SLICE_COLUMN],
        )
        .groupBy(*group_cols, "rank", "n_below", "n_total", *order_cols)
        .agg(F.count("*").alias("n"))
    )
    running_window = (
        Window.partitionBy(*group_cols, "rank")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates_df.withColumn(
            "n_below", n_below + F.sum("n").over(running_window) - F.col("n")
        )
        .filter((n_below <= rank) & (rank < n_below + F.col("n")))
        .select(*group_cols, "rank", "n_total", *order_cols)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Compute per-group quantiles of non-null values, one column per named level, interpolating at rank level*(n-1)."""

    def get_fractional_ranks(size: Column) -> list[Column]:
        return [(size - 1) * F.lit(float(level)) for level in levels.values()]

    def get_bounding_ranks(size: Column) -> Column:
        return F.array(
            *(
                round_fn(rank)
                for rank in get_fractional_ranks(size)
                for round_fn in (F.floor, F.ceil)
            )
        )

    values_by_rank = F.map_from_entries(
        F.collect_list(F.struct("rank", value_col))
    ).alias("found")
    sliced_df = add_quantile_slices(
        df.filter(F.col(value_col).isNotNull()),
        F.col(value_col),
        SLICES_PER_TASK_FOR_RANKS,
    )
    grouped_df = (
        rows_at_ranks(sliced_df, group_cols, [value_col], get_bounding_ranks)
        .groupBy(*group_cols, "n_total")
        .agg(values_by_rank)
    )

    def interpolate(rank: Column) -> Column:
        low = F.col("found")[F.floor(rank)]
        high = F.col("found")[F.ceil(rank)]
        fraction = rank - F.floor(rank)
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    quantile_cols = (
        interpolate(rank).alias(name)
        for name, rank in zip(levels, get_fractional_ranks(F.col("n_total")))
    )
    return grouped_df.select(*group_cols, *quantile_cols)


def _estimate_cut_points(df: DataFrame, column: str, n_slices: int) -> list[float]:
    """Estimate quantiles by assigning rows to random buckets and sampling one value from each bucket.

    On a large cluster, a quantile sketch at this resolution would be large and would be merged by a single task.
    """
    randomized_df = df.select(
        column, (F.rand(SEED) * (SAMPLES_PER_SLICE * n_slices)).alias("ticket")
    )
    sample_df = (
        randomized_df.groupBy(F.floor("ticket"))
        .agg(F.min_by(column, "ticket").alias(column))
        .select(column)
    )
    sorted_values = np.sort(sample_df.toArrow()[column].to_numpy())
    return np.unique(sorted_values[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]).tolist()


def _slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Sum each weight within each slice, over the preceding slices and over the whole group."""
    slice_sums_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    running_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_sums_df.withColumns(
        {
            f"{name}_below": F.sum(name).over(running_window) - F.col(name)
            for name in weights
        }
        | {f"{name}_total": F.sum(name).over(group_window) for name in weights}
    )
