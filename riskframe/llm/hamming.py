"""Exact Hamming-distance similarity join over 64-bit fingerprints, using tiled comparison.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The bound also
holds per bit field, and the per-field differences add up. Fingerprints with the same popcount in every field
form a cell, and cells are split into tiles of bounded size. A tile pair is pruned when its popcounts differ
by more than the radius; all other tile pairs are compared exhaustively with XOR and popcount.

The number of fields grows with the number of fingerprints. This keeps cell size roughly constant, so the work
per fingerprint is polylogarithmic rather than linear in n. The number of fields never affects the result.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import collection_literal
from riskframe.llm.components import EDGE_SCHEMA, contract_edge_stream
from riskframe.llm.documents import resize_partitions
from riskframe.sources.storage import materialize

FINGERPRINT_BITS = 64
TILE_SIZE = 16_384
# Add fields only while a typical cell stays at least this large; smaller tiles cost more to shuffle than to compare.
MIN_CELL_SIZE = 1024
MAX_NEIGHBOUR_CELLS = 20_000
PAIR_BATCH_SIZE = 1 << 16
# Each fingerprint is compared with thousands of others, so this many are enough work for one task.
FINGERPRINTS_PER_TASK = 8192


def build_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    n_fields: int | None = None,
) -> DataFrame:
    """Return edges (`node`, smaller `root`) with the same connected components as all pairs within `radius`.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Each task emits a spanning
    forest of its matches, so a dense cluster's edge count is linear in its size. `tile_size` and `n_fields`
    affect only performance.
    """
    n_fingerprints = fingerprints.count()
    n_fields = n_fields or _choose_field_count(n_fingerprints, radius)
    base = _digit_base(n_fields, radius)
    assigned_df = fingerprints.select(
        "fingerprint", _cell_id(F.col("fingerprint"), n_fields, base).alias("cell")
    )
    cells_df = assigned_df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tiles_df = (
        assigned_df.join(
            materialize(resize_partitions(cells_df, n_fingerprints), "cells"), "cell"
        )
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tiles_df = materialize(resize_partitions(tiles_df, n_fingerprints), "tiles")

    def prefix_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(f"other_{name}" for name in df.columns))

    tile_keys_df = cells_df.select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile")
    )
    offsets = collection_literal(
        [
            offset
            for offset in _neighbour_offsets(n_fields, radius, base)
            if offset >= 0
        ],
        "array<bigint>",
    )
    tile_pairs_df = (
        tile_keys_df.withColumn("step", F.explode(offsets))
        .join(
            prefix_columns(tile_keys_df),
            F.col("cell") + F.col("step") == F.col("other_cell"),
        )
        .filter((F.col("step") > 0) | (F.col("tile") <= F.col("other_tile")))
    )
    for side_df in (tiles_df, prefix_columns(tiles_df)):
        joined_df = tile_pairs_df.join(side_df.hint("merge"), side_df.columns[:2])
        tile_pairs_df = resize_partitions(
            joined_df, n_fingerprints, FINGERPRINTS_PER_TASK
        )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array_pairs = (
            [tile.values.to_numpy() for tile in pair]
            for batch in batches
            for pair in zip(*batch.columns)
        )
        return contract_edge_stream(
            edges
            for left, right in array_pairs
            for edges in _find_near_pairs(left, right, radius)
        )

    return tile_pairs_df.select("members", "other_members").mapInArrow(
        compare_tiles, EDGE_SCHEMA
    )


def _choose_field_count(n_fingerprints: int, radius: int) -> int:
    """Return the largest field count that keeps cells large enough and their number of neighbours bounded."""

    def is_feasible(n_fields: int) -> bool:
        same_cell_probability = (math.pi * FINGERPRINT_BITS / n_fields) ** (
            -n_fields / 2
        )
        n_neighbours = sum(
            2**k * math.comb(n_fields, k) * math.comb(radius, k)
            for k in range(n_fields + 1)
        )
        fits_in_bigint = _digit_base(n_fields, radius) ** n_fields < 1 << 62
        return (
            fits_in_bigint
            and n_neighbours <= MAX_NEIGHBOUR_CELLS
            and n_fingerprints * same_cell_probability >= MIN_CELL_SIZE
        )

    return max(filter(is_feasible, range(1, FINGERPRINT_BITS // 2)), default=1)


def _digit_base(n_fields: int, radius: int) -> int:
    """Return a base large enough that an offset beyond a field's popcount range never collides with another cell."""
    return math.ceil(FINGERPRINT_BITS / n_fields) + radius + 1


def _cell_id(fingerprint: Column, n_fields: int, base: int) -> Column:
    """Encode the per-field popcounts as the digits of a single integer in the given base."""
    cell = F.lit(0).cast("bigint")
    for low, high in pairwise(
        FINGERPRINT_BITS * i // n_fields for i in range(n_fields + 1)
    ):
        field_bits = F.shiftrightunsigned(
            F.shiftleft(fingerprint, FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        cell = cell * base + F.bit_count(field_bits)
    return cell


def _neighbour_offsets(n_fields: int, radius: int, base: int) -> list[int]:
    """Return the cell id offsets to all cells whose popcounts are within L1 distance `radius`."""
    if n_fields == 0:
        return [0]
    digits = range(-radius, radius + 1)
    return [
        prefix * base + digit
        for digit in digits
        for prefix in _neighbour_offsets(n_fields - 1, radius - abs(digit), base)
    ]


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within `radius` between two tiles, comparing in blocks that fit the CPU cache."""
    block_size = max(1, PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), block_size):
        block = left[start : start + block_size]
        within_radius = (
            np.bitwise_count((block[:, None] ^ right).view(np.uint64)) <= radius
        )
        if within_radius.any():
            left_indices, right_indices = np.divmod(
                np.flatnonzero(within_radius), len(right)
            )
            yield np.stack([block[left_indices], right[right_indices]])
