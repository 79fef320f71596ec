"""Descriptive column statistics for tables of any width."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import named
from riskframe.functions.numeric import normalize_float, finite_or_null, is_number
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.ordering import exact_quantiles
from riskframe.session import collect_to_local_table, local_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_STATISTICS = (
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def describe(matrix: FeatureMatrix) -> DataFrame:
    """Compute exact `SUMMARY_STATISTICS` over each feature's finite values."""
    quartiles = exact_quantiles(matrix.cells(), ["slot"], "value", QUARTILES)
    stats_df = (
        cells_with_pivots(matrix)
        .groupBy("slot")
        .agg(*moments())
        .join(quartiles, "slot", "left")
    )
    return matrix.by_name(stats_df.select("slot", *SUMMARY_STATISTICS))


def describe_approximately(
    matrix: FeatureMatrix, rank_error: float = 0.0004
) -> DataFrame:
    """Approximate `describe` without shuffling values. Quartiles have a relative rank error of at most `rank_error`."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    return matrix.by_name(
        cells_with_pivots(matrix)
        .groupBy("slot")
        .agg(*moments(), approx_quartiles.alias("quartiles"))
        .withColumns(
            {name: F.col("quartiles")[index] for index, name in enumerate(QUARTILES)}
        )
        .select("slot", *SUMMARY_STATISTICS)
    )


def numeric_profile(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile numeric and boolean features per group: n_rows, plus n_values, min_value, max_value of finite values."""
    matrix = FeatureMatrix.from_columns(df, [], features, keep=by)
    return matrix.by_name(
        matrix.cells(*by)
        .groupBy(*by, "slot")
        .agg(*_count_aggregates(), *_min_max_aggregates(F.col("value")))
    )


def string_aggregates(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate string features per group: the `numeric_profile` columns, n_numbers, total_length and an HLL sketch."""
    text = F.col("value")
    parsed_number = F.when(is_number(text), text.try_cast("double"))
    return (
        _unpivot_strings(df, features, by)
        .withColumn("number", parsed_number)
        .groupBy(*by, "feature")
        .agg(
            *_count_aggregates(),
            *_min_max_aggregates(finite_or_null(F.col("number"))),
            F.count("number").alias("n_numbers"),
            F.sum(F.length(text)).alias("total_length"),
            F.hll_sketch_agg(
                F.when(text.isNotNull(), F.xxhash64(text)), SKETCH_BITS
            ).alias("sketch"),
        )
    )


def merge_profiles(group_profiles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge per-group `numeric_profile` rows into one row per feature, appending `extra_aggs`."""
    count_aggs = (F.sum(name).alias(name) for name in ("n_rows", "n_values"))
    min_max_aggs = F.min("min_value").alias("min_value"), F.max("max_value").alias(
        "max_value"
    )
    return group_profiles.groupBy("feature").agg(
        *count_aggs, *min_max_aggs, *extra_aggs
    )


def string_profile(
    df: DataFrame,
    features: Sequence[str],
    distinct_limit: int,
    aggregates_df: DataFrame | None = None,
) -> DataFrame:
    """Profile each string feature: the `numeric_profile` columns, all_numeric, mean_length and n_distinct.

    The min and max cover only numeric strings. n_distinct is estimated from a sketch to avoid shuffling free
    text. Features near `distinct_limit` are recounted exactly, so comparisons against the limit are exact.
    Pass `aggregates_df` to reuse precomputed `string_aggregates` of `df`, with any grouping.
    """
    n_values = F.sum("n_values")
    profile = merge_profiles(
        string_aggregates(df, features) if aggregates_df is None else aggregates_df,
        ((F.sum("n_numbers") == n_values) & (n_values > 0)).alias("all_numeric"),
        F.try_divide(F.sum("total_length"), n_values).alias("mean_length"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
    )
    estimates = profile.collect()
    near_limit = [
        row.feature
        for row in estimates
        if abs(row.n_distinct - distinct_limit) <= 2 + distinct_limit / 10
    ]
    exact_counts = _distinct_counts(df, near_limit) if near_limit else {}
    corrected_rows = [
        (*row[:-1], exact_counts.get(row.feature, row.n_distinct)) for row in estimates
    ]
    return local_table(df.sparkSession, corrected_rows, profile.schema.toDDL())


def cells_with_pivots(matrix: FeatureMatrix) -> DataFrame:
    """Return the matrix cells with each feature's approximate mean as the `pivot` column required by `moments`."""
    pivots = (
        matrix.cells().groupBy("slot").agg(bounded_mean(F.col("value")).alias("pivot"))
    )
    return matrix.cells().join(broadcast_feature_stats(pivots), "slot")


def moments(stddev_fn: Callable[[Column], Column] = F.stddev_samp) -> list[Column]:
    """Return the n_values, mean_value, std_value, min_value and max_value aggregate expressions for `value`.

    Values are centered on the group's `pivot` before summing, so a large common offset does not reduce precision.
    """
    centered = F.col("value") - F.col("pivot")
    mean = F.least(
        F.greatest(F.max("pivot") + F.avg(centered), F.min("value")), F.max("value")
    )
    return [
        F.count("value").alias("n_values"),
        mean.alias("mean_value"),
        stddev_fn(centered).alias("std_value"),
        *_min_max_aggregates(F.col("value")),
    ]


def broadcast_feature_stats(stats_df: DataFrame) -> DataFrame:
    """Compute a per-feature table once and broadcast it. This is safe because the schema width bounds its row count."""
    return F.broadcast(collect_to_local_table(stats_df))


def bounded_mean(column: Column) -> Column:
    """Return the mean clamped to [min, max], so that rounding error cannot shift the mean of a constant column."""
    return F.least(F.greatest(F.avg(column), F.min(column)), F.max(column))


def _distinct_counts(df: DataFrame, features: Sequence[str]) -> dict[str, int]:
    return dict(
        _unpivot_strings(df, features)
        .distinct()
        .groupBy("feature")
        .agg(F.count("value"))
        .collect()
    )


def _unpivot_strings(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(
        list(keep_cols), [named(name) for name in features], "feature", "value"
    )


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.count("value").alias("n_values")]


def _min_max_aggregates(column: Column) -> list[Column]:
    return [
        normalize_float(F.min(column)).alias("min_value"),
        normalize_float(F.max(column)).alias("max_value"),
    ]
