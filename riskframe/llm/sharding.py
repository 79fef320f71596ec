"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots independently of the number of shards. A small, versioned map assigns each slot
to a shard. Rebalancing, or changing the number of shards, updates that map, and only the records in the
affected slots move.

Records are hashed by text, so duplicates share a shard. If a single slot exceeds the mean shard size, as with
a very large group of duplicates, the map marks it as `scattered` and its records are salted with `doc_id`.
"""

import heapq
import re
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.columns import collection_literal
from riskframe.llm.documents import text_bytes
from riskframe.operators.ordering import prefix_scan
from riskframe.session import local_table
from riskframe.sources.storage import exists, list_names, materialize, read_parquet

N_SLOTS = 4096
# Slots are moved off a shard only while its load exceeds the mean by more than this fraction.
BALANCE_TOLERANCE = 0.005
UNASSIGNED = -1


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 text length (0 for null) plus a terminator."""
    return text_bytes() + 1


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping of virtual slots to shards, with each slot's size in bytes at planning time."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    loads: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    @classmethod
    def plan(cls, docs: DataFrame, n_shards: int, n_slots: int = N_SLOTS) -> "SlotMap":
        """Build version 1 of the map. `n_slots` cannot change later, so allow dozens per shard at the maximum shard count."""
        return cls(0, n_shards, (UNASSIGNED,) * n_slots, (0,) * n_slots).rebalanced(
            docs
        )

    def rebalanced(
        self,
        docs: DataFrame,
        n_shards: int | None = None,
        tolerance: float = BALANCE_TOLERANCE,
    ) -> "SlotMap":
        """Return the next version, rebalanced for the current documents. Only overloaded or removed shards lose slots."""
        n_shards = self.n_shards if n_shards is None else n_shards
        if not 1 <= n_shards <= len(self.shards):
            raise InputError(
                f"{len(self.shards)} slots make between 1 and {len(self.shards)} shards"
            )
        updated_map, loads = self, self._measure(docs)
        if (
            skewed_slots := set(np.flatnonzero(loads * n_shards > loads.sum()).tolist())
            - self.scattered
        ):
            updated_map = replace(self, scattered=self.scattered | skewed_slots)
            loads = updated_map._measure(docs)
        shards = _rebalance_slots(np.array(self.shards), loads, n_shards, tolerance)
        return SlotMap(
            self.version + 1,
            n_shards,
            tuple(shards.tolist()),
            tuple(loads.tolist()),
            updated_map.scattered,
        )

    def virtual_slot(self) -> Column:
        """Return the record's slot. Null text is treated as empty, and duplicate rows always share a slot."""
        digest = F.xxhash64(F.coalesce("text", F.lit("")))
        n_slots = len(self.shards)
        base_slot = F.pmod(digest, n_slots)
        salted_slot = F.pmod(F.xxhash64(digest, "doc_id"), n_slots)
        return (
            F.when(base_slot.isin(sorted(self.scattered)), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `virtual_slot` and `shard` columns, without a shuffle."""
        shard = collection_literal(self.shards, "array<int>")[F.col("virtual_slot")]
        return docs.withColumn("virtual_slot", self.virtual_slot()).withColumn(
            "shard", shard
        )

    def moves_since(self, previous: "SlotMap") -> list[tuple[int, int, int]]:
        """Return (slot, old shard, new shard) for each slot reassigned since `previous`."""
        return [
            (slot, old, new)
            for slot, (old, new) in enumerate(zip(previous.shards, self.shards))
            if old != new
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to `<folder>/version=<n>`. An existing version is never overwritten."""
        slots = enumerate(zip(self.shards, self.loads))
        rows = [
            (slot, shard, load, slot in self.scattered, self.n_shards)
            for slot, (shard, load) in slots
        ]
        table = local_table(
            spark,
            rows,
            "virtual_slot int, shard int, bytes bigint, scattered boolean, n_shards int",
        )
        table.coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest one with a `_SUCCESS` marker."""
        if version is None:
            names = (
                name
                for name in list_names(spark, folder)
                if exists(spark, f"{folder}/{name}/_SUCCESS")
            )
            matches = (re.fullmatch(r"version=(\d+)", name) for name in names)
            version = max((int(match[1]) for match in matches if match), default=1)
        rows = sorted(read_parquet(spark, f"{folder}/version={version}").collect())
        scattered = frozenset(row.virtual_slot for row in rows if row.scattered)
        shards, loads = zip(*((row.shard, row.bytes) for row in rows))
        return cls(version, rows[0].n_shards, shards, loads, scattered)

    def _measure(self, docs: DataFrame) -> np.ndarray:
        loads = np.zeros(len(self.shards), np.int64)
        for slot, size in (
            docs.groupBy(self.virtual_slot()).agg(F.sum(record_size())).collect()
        ):
            loads[slot] = size
        return loads


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write the documents to `<folder>/shard=<n>/`. The folder must not exist. Multiple tasks can write each shard."""
    sharded_df = (
        slot_map.assign(docs)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "virtual_slot")
    )
    sharded_df.write.partitionBy("shard").parquet(folder)


def build_shard_index(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard` and `position` for each row.

    `position` is a contiguous, zero-based index within the shard, ordered by slot and `doc_id` (nulls first).
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    entries = slot_map.assign(docs).select(
        "doc_id", record_size().alias("size"), checksum, "virtual_slot", "shard"
    )
    order_cols = ["virtual_slot", "doc_id", "text_crc32"]
    return prefix_scan(
        materialize(entries, "shard-index"),
        ["shard"],
        order_cols,
        {"position": F.lit(1)},
    )


def _rebalance_slots(
    shards: np.ndarray, loads: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Greedily rebalance slots across shards.

    Overloaded shards release slots no larger than their excess load. Unassigned slots then go to the
    least-loaded shard, largest first.
    """
    shards = np.where(shards < n_shards, shards, UNASSIGNED)
    is_assigned = shards != UNASSIGNED
    largest_first = np.argsort(-loads, kind="stable")
    mean_load = loads.sum() / n_shards
    shard_loads = np.bincount(shards[is_assigned], loads[is_assigned], n_shards).astype(
        np.int64
    )
    for slot in largest_first[is_assigned[largest_first]]:
        excess = shard_loads[shards[slot]] - mean_load
        if excess > tolerance * mean_load and 0 < loads[slot] <= excess:
            shard_loads[shards[slot]] -= loads[slot]
            shards[slot] = UNASSIGNED
    # Assign empty slots round-robin so that future records are also evenly distributed.
    empty_slots = np.flatnonzero((shards == UNASSIGNED) & (loads == 0))
    shards[empty_slots] = np.arange(len(empty_slots)) % n_shards
    load_heap = sorted(zip(shard_loads.tolist(), range(n_shards)))
    for slot in largest_first[shards[largest_first] == UNASSIGNED]:
        shard_load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (shard_load + loads[slot], shards[slot]))
    return shards
