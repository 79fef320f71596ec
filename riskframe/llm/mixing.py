"""Mix the sources of a corpus to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document is repeated a
Poisson-distributed number of times with that mean, so every source reaches its target size in expectation,
whether it is downsampled or upsampled. Sampling and output order are derived from hashes rather than a random
number generator, so task retries and different partitionings produce the same rows in the same order.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import SEED
from riskframe.errors import InputError
from riskframe.functions.columns import collection_literal
from riskframe.llm.documents import document_key, text_bytes, unique_column_name
from riskframe.operators.relational import skew_aware_lookup
from riskframe.session import parallelism
from riskframe.sources.storage import materialize

# Beyond this many standard deviations, the Poisson tail probability is below the resolution of a 53-bit uniform.
POISSON_TAIL_STDDEVS = 10
EXPLODE_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class MixtureSpec:
    """Target composition of the mixed corpus.

    `weights` maps sources to unnormalized weights; unlisted sources are excluded, and the key None matches a
    null source. Without `weights`, shares are proportional to size ** `exponent`: 1 preserves them and 0 makes
    them uniform. Shares are normalized over the sources present and measured in `unit`, either "bytes" (UTF-8
    bytes of text, plus one per document) or "documents". The expected output size is `epochs` times the input's.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    unit: str = "bytes"
    seed: int = SEED

    def __post_init__(self):
        if self.unit not in ("bytes", "documents"):
            raise InputError(f"unknown unit {self.unit!r}; choose bytes or documents")
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, self.exponent, *(self.weights or {}).values())
        ):
            raise InputError(
                "weights, exponent and epochs must be finite and not negative"
            )


def compute_repetition_rates(
    docs: DataFrame, mixture: MixtureSpec = MixtureSpec()
) -> DataFrame:
    """Return the `size`, `target_share` and repetition `rate` of each `source`, including the null source."""
    size = F.sum(text_bytes() + 1) if mixture.unit == "bytes" else F.count("*")
    sizes_df = materialize(
        docs.groupBy("source").agg(size.alias("size")), "source-sizes"
    )
    weight = (
        F.pow("size", mixture.exponent)
        if mixture.weights is None
        else _source_weight(mixture.weights)
    )
    total_size, total_weight = sizes_df.select(F.sum("size"), F.sum(weight)).first()
    share = F.zeroifnull(F.try_divide(weight, F.lit(total_weight or 0.0)))
    rate = share * (mixture.epochs * (total_size or 0)) / F.col("size")
    return sizes_df.withColumns({"target_share": share, "rate": rate})


def mix_sources(
    docs: DataFrame, mixture: MixtureSpec = MixtureSpec(), annotate: bool = False
) -> DataFrame:
    """Resample the documents to match `mixture` and shuffle them globally across partitions.

    With `annotate`, add the columns `target_share`, `rate`, `n_copies`, `copy` (zero-based) and `shuffle_key`,
    replacing any existing columns with those names. Rows are ordered by `shuffle_key`. Duplicate input rows get
    the same number of copies.
    """
    sample_col, size_col, copy_col, key_col = (
        unique_column_name(docs, name) for name in ("_draw", "_size", "_copy", "_key")
    )
    sampling_params = F.struct(
        "target_share", "rate", _poisson_cdf_column("rate").alias("law")
    )
    params_df = compute_repetition_rates(docs, mixture).select(
        "source", F.col("size").alias(size_col), sampling_params.alias(sample_col)
    )
    cdf = F.col(sample_col)["law"]
    n_copies = cdf["least"] + F.size(
        F.filter(cdf["cumulative"], lambda prob: prob <= F.col(key_col))
    )
    sampled_df = (
        skew_aware_lookup(
            docs, materialize(params_df, "poisson-laws"), ["source"], size_col
        )
        .withColumn(
            key_col,
            _hash_to_uniform(
                F.xxhash64(F.lit(f"copies:{mixture.seed}"), document_key())
            ),
        )
        .withColumn(
            sample_col,
            F.col(sample_col).withField("n_copies", n_copies).dropFields("law"),
        )
        .drop(size_col)
    )
    copies_df = _explode_copies(sampled_df, F.col(sample_col)["n_copies"], copy_col)
    copies_df = copies_df.withColumn(
        key_col,
        _hash_to_uniform(F.xxhash64(F.lit(f"order:{mixture.seed}"), key_col, copy_col)),
    )
    # The keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = parallelism(docs.sparkSession)
    partition_id = F.floor(F.col(key_col) * n_partitions).cast("int")
    shuffled_df = copies_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(key_col)
    if annotate:
        annotation_cols = {
            name: F.col(sample_col)[name]
            for name in ("target_share", "rate", "n_copies")
        }
        shuffled_df = shuffled_df.withColumns(
            annotation_cols | {"copy": F.col(copy_col), "shuffle_key": F.col(key_col)}
        )
    return shuffled_df.drop(sample_col, copy_col, key_col)


def poisson_cdf_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of the truncated Poisson distribution and its CDF from that count upward."""
    if rate == 0:
        return 0, np.ones(1)
    half_width = POISSON_TAIL_STDDEVS * (math.sqrt(rate) + 2)
    counts = np.arange(
        max(0, math.floor(rate - half_width)), math.ceil(rate + half_width)
    )
    log_probs = np.cumsum(np.append(0.0, np.log(rate / counts[1:])))
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return int(counts[0]), cumulative / cumulative[-1]


def _poisson_cdf_column(rate_col: str) -> Column:
    @F.arrow_udf("struct<least: bigint, cumulative: array<double>>")
    def build_cdf_tables(rates: pa.Array) -> pa.Array:
        cdf_type = pa.struct(
            [("least", pa.int64()), ("cumulative", pa.list_(pa.float64()))]
        )
        return pa.array(
            [poisson_cdf_table(rate) for rate in rates.to_pylist()], cdf_type
        )

    return build_cdf_tables(rate_col)


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    weights_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    configured_weight = F.try_element_at(
        collection_literal(weights_by_source, "map<string, double>"), F.col("source")
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(configured_weight, F.lit(0.0))
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the top 53 bits of a hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _explode_copies(df: DataFrame, n_copies: Column, copy_col: str) -> DataFrame:
    """Replicate each row `n_copies` times, exploding in two steps so a large count never creates a huge array."""
    chunk_starts = F.when(
        n_copies > 0, F.sequence(F.lit(0), n_copies - 1, F.lit(EXPLODE_CHUNK_SIZE))
    )
    copy_indices = F.sequence(
        F.col(copy_col), F.least(F.col(copy_col) + EXPLODE_CHUNK_SIZE, n_copies) - 1
    )
    return df.withColumn(copy_col, F.explode(chunk_starts)).withColumn(
        copy_col, F.explode(copy_indices)
    )
