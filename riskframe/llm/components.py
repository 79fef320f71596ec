"""Compute the connected components of a graph stored as an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import resize_partitions
from riskframe.sources.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 1 << 19


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract in-memory edges, shape (2, n), to one edge from each non-root node to its component's minimum node."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def contract_edge_stream(
    edge_chunks: Iterable[np.ndarray], links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edge stream to stars in bounded batches. A node's consecutive edges are always merged."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in edge_chunks:
        buffer.append(edges)
        if (n_buffered := n_buffered + edges.shape[1]) > links_in_memory:
            stars = contract_to_stars(np.hstack(buffer))
            carry_over_mask = stars[0] == edges[0, -1]
            yield pa.record_batch(list(stars[:, ~carry_over_mask]), ["node", "root"])
            buffer = [stars[:, carry_over_mask]]
            n_buffered = 0
    yield pa.record_batch(list(contract_to_stars(np.hstack(buffer))), ["node", "root"])


def connected_components(
    edges_df: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a `node` to a smaller `root`.

    The minimum node of a component has no output row. Each iteration repoints edges to their root's root, then
    partitions the edges by node and contracts them to stars (the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond"). This converges in about log(n) iterations.
    A root's edges are never collected in a single task, and each iteration is materialized, so losing an
    executor requires recomputing at most one iteration.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edge_stream(
            (np.stack(batch.columns) for batch in batches), links_in_memory
        )

    edges_df = materialize(edges_df, "links")
    n_edges = edges_df.count()
    while True:
        endpoints_df = edges_df.union(edges_df.select("root", F.lit(None)))
        # In a converged star, each non-root node appears exactly once.
        unconverged_df = endpoints_df.groupBy("node").agg(
            F.min("root").alias("above"), F.count("*").alias("n_ends")
        )
        unconverged_df = unconverged_df.filter(
            F.isnotnull("above") & (F.col("n_ends") > 1)
        ).select("node", "above")
        unconverged_df = materialize(
            resize_partitions(unconverged_df, n_edges), "unsettled-nodes"
        )
        if unconverged_df.isEmpty():
            return edges_df
        repointed_df = edges_df.join(
            unconverged_df.withColumnRenamed("node", "root"), "root", "left"
        )
        repointed_df = resize_partitions(
            repointed_df.select("node", F.coalesce("above", "root").alias("root")),
            n_edges,
        )
        partitioned_df = resize_partitions(
            repointed_df.repartition("node").sortWithinPartitions("node"), n_edges
        )
        edges_df = materialize(
            partitioned_df.mapInArrow(contract_partition, EDGE_SCHEMA), "links"
        )
