"""Detect encoded slots that are highly correlated with an earlier slot, at any category cardinality.

Numeric and TF-IDF slots, whose count is bounded by the settings, are correlated as a dense matrix. One-hot
indicators stay sparse: their correlations are derived from per-category aggregates, and among the categories
that never co-occur with a given one, the most frequent has the strongest correlation with it. The cost
therefore scales with the number of non-zero entries rather than the square of the vector width.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.encoding.encoder import FeatureEncoder
from riskframe.encoding.onehot import Categories
from riskframe.functions.columns import collection_literal
from riskframe.operators.correlation import blockwise_correlations, earlier_twins
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.ordering import prefix_scan
from riskframe.operators.statistics import cells_with_pivots, moments
from riskframe.session import run_actions_concurrently
from riskframe.sources.storage import materialize


def find_redundant_slots(
    encoder: FeatureEncoder, df: DataFrame, correlation_threshold: float = 0.995
) -> DataFrame:
    """Return the encoder's layout with each slot's `max_abs_correlation` with earlier slots and a `kept` flag."""
    encoded = encoder.matrix(df).materialized()
    layout = encoded.features.layout
    numeric_layout = sorted(
        layout.filter(F.col("kind") != Categories.kind)
        .select("slot", "encoded_name")
        .collect()
    )
    dense = encoded.select([name for _, name in numeric_layout])
    slots = [slot for slot, _ in numeric_layout]

    def get_group_id(slot: Column) -> Column:
        """Return the first slot of the categorical feature containing `slot`, or null if it is not categorical."""
        spans = (
            (start, part.width)
            for part, start in encoder.placed_parts()
            if isinstance(part, Categories)
        )
        groups = (
            F.when(slot.between(start, start + width - 1), start)
            for start, width in spans
        )
        return F.coalesce(*groups, F.lit(None).cast("int"))

    exploded = encoded.rows.select(
        F.explode(
            F.filter(F.col("values.slot"), lambda slot: get_group_id(slot).isNotNull())
        ).alias("category"),
        "values",
    )
    counts = (
        exploded.groupBy("category")
        .agg(F.count("*").alias("n"))
        .withColumn("group", get_group_id(F.col("category")))
    )
    counts = materialize(counts, "category-counts")
    cooccurrences = exploded.select("category", F.inline("values")).withColumn(
        "other_group", get_group_id(F.col("slot"))
    )

    original_slots = (
        collection_literal(slots, "array<int>")[F.col(f"slot_{side}")] for side in "ab"
    )
    numeric_corrs = blockwise_correlations(dense).select(*original_slots, "correlation")
    indicator_corrs = run_actions_concurrently(
        df.sparkSession,
        lambda: _indicator_numeric_correlations(
            counts, cooccurrences.filter(F.col("other_group").isNull()), dense, slots
        ),
        lambda: _indicator_pair_correlations(
            counts,
            cooccurrences.filter(F.col("other_group").isNotNull()),
            encoded.rows.count(),
        ),
    )
    self_pairs = layout.select("slot", "slot", F.lit(None).cast("double"))
    pairs = reduce(
        DataFrame.union,
        [self_pairs, *indicator_corrs, *([numeric_corrs] if slots else [])],
    )
    ordered_slots = F.least("a", "b").alias("slot_a"), F.greatest("a", "b").alias(
        "slot_b"
    )
    redundancy = earlier_twins(
        pairs.toDF("a", "b", "correlation").select(*ordered_slots, "correlation"),
        correlation_threshold,
    )
    return layout.join(redundancy.drop("twin_slot"), "slot")


def _indicator_numeric_correlations(
    counts: DataFrame, cooccurrences: DataFrame, dense: FeatureMatrix, slots: list[int]
) -> DataFrame:
    """Correlate each category with each non-constant numeric or TF-IDF slot, over rows where that slot is not null."""
    slot_stats = [
        {
            "slot": slots[row.slot],
            "n_values": row.n_values,
            "mean": row.mean_value,
            "deviation": row.std_value,
        }
        for row in cells_with_pivots(dense)
        .groupBy("slot")
        .agg(*moments(F.stddev_pop))
        .collect()
        if row.min_value != row.max_value
    ]
    stats_array = collection_literal(
        slot_stats,
        "array<struct<slot: int, n_values: bigint, mean: double, deviation: double>>",
    )
    sums = cooccurrences.groupBy("category", "slot").agg(
        F.sum("value").alias("sum"), F.count_if(F.isnull("value")).alias("gaps")
    )
    n_non_null = F.col("n") - F.zeroifnull("gaps")
    scaled_cov = F.zeroifnull("sum") - n_non_null * F.col("mean")
    correlation = _clipped_correlation(
        scaled_cov,
        F.col("deviation") * _scaled_indicator_stddev(n_non_null, F.col("n_values")),
    )
    pairs = counts.select("category", "n", F.inline(stats_array)).join(
        sums, ["category", "slot"], "left"
    )
    return pairs.select("category", "slot", correlation)


def _indicator_pair_correlations(
    counts: DataFrame, cooccurrences: DataFrame, n_rows: int
) -> DataFrame:
    """Correlate each category with earlier ones: all that co-occur, and per feature the most frequent that does not."""
    other = F.struct(F.col("n"), F.col("category").alias("slot"))
    same_feature_pairs = prefix_scan(
        counts, ["group"], ["category"], {}, {"other": other}
    ).filter(F.isnotnull("other"))

    with_sort_key = counts.withColumn("rarity", -F.col("n"))
    ranked = prefix_scan(
        with_sort_key, ["group"], ["rarity", "category"], {"rank": F.lit(1)}
    )
    ranked = materialize(
        ranked.select(
            F.col("group").alias("other_group"), "rank", other.alias("other")
        ),
        "ranks",
    )
    pair_counts = (
        cooccurrences.filter(F.col("slot") < F.col("category"))
        .groupBy("category", "slot")
        .agg(F.count("*").alias("both"))
    )
    pair_counts = materialize(
        pair_counts.join(ranked, F.col("slot") == F.col("other.slot")), "category-pairs"
    )
    groups = sorted(row.group for row in counts.select("group").distinct().collect())
    earlier_groups = F.filter(
        collection_literal(groups, "array<int>"), lambda group: group < F.col("group")
    )
    # The lowest rank that never co-occurs with a category is either 0 or directly follows a rank that does.
    disjoint_pairs = (
        counts.select(
            "category",
            F.explode(earlier_groups).alias("other_group"),
            F.lit(0).alias("rank"),
        )
        .union(pair_counts.select("category", "other_group", F.col("rank") + 1))
        .join(pair_counts, ["category", "other_group", "rank"], "left_anti")
        .groupBy("category", "other_group")
        .agg(F.min("rank").alias("rank"))
        .join(ranked, ["other_group", "rank"])
    )
    cross_feature_pairs = pair_counts.unionByName(
        disjoint_pairs, allowMissingColumns=True
    ).join(counts, "category")
    pairs = same_feature_pairs.unionByName(
        cross_feature_pairs, allowMissingColumns=True
    )
    n = F.col("n")
    n_other = F.col("other.n")
    total = F.lit(float(n_rows))
    scaled_cov = total * F.zeroifnull("both") - n.cast("double") * n_other
    return pairs.select(
        "category",
        "other.slot",
        _clipped_correlation(
            scaled_cov,
            _scaled_indicator_stddev(n, total)
            * _scaled_indicator_stddev(n_other, total),
        ),
    )


def _scaled_indicator_stddev(n_ones: Column, n_rows: Column) -> Column:
    """Return an indicator's population standard deviation multiplied by the row count."""
    return F.sqrt(n_ones.cast("double") * (n_rows - n_ones))


def _clipped_correlation(covariance: Column, stddev_product: Column) -> Column:
    return F.when(
        stddev_product > 0,
        F.greatest(F.least(covariance / stddev_product, F.lit(1.0)), F.lit(-1.0)),
    )
