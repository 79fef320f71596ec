"""Join and reshaping helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.storage import materialize

# Maximum number of lookup table rows to broadcast.
MAX_BROADCAST_KEYS = 20_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching how `groupBy` treats null keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def skew_aware_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Left-join `rows` to a materialized lookup table with one row per key, avoiding skew from hot keys.

    Hot keys use a broadcast join, and only rows with rarer keys are shuffled. A small lookup table is broadcast
    in full. Key frequencies are counted in `rows`, so hot keys missing from the lookup table are handled too.
    Streaming input cannot be counted, so it relies on the lookup table's `frequency_col` instead.
    """
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        return null_safe_join(rows, F.broadcast(lookup_df), keys, "left")
    key_counts = (
        lookup_df
        if rows.isStreaming
        else rows.groupBy(*keys).agg(F.count("*").alias(frequency_col))
    )
    hot_keys = key_counts.orderBy(F.desc(frequency_col), *keys).limit(
        MAX_BROADCAST_KEYS
    )
    if not rows.isStreaming:
        hot_keys = materialize(
            null_safe_join(hot_keys.select(*keys), lookup_df, keys, "left"),
            "commonest-keys",
        )
    rare_df = null_safe_join(
        rows, F.broadcast(hot_keys.select(*keys)), keys, "left_anti"
    )
    return null_safe_join(rows, F.broadcast(hot_keys), keys).unionByName(
        null_safe_join(rare_df, lookup_df, keys, "left")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order` values. Nulls sort lowest.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    value_cols = [column for column in rows.columns if column not in (*keys, *order)]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def rank_within_group(by: Sequence[str], *order: Column | str) -> Column:
    """Return the 1-based row number within each group. Use only for small groups, such as a model's features."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))
