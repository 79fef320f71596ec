"""Test SimHash fingerprints, tiled Hamming comparison and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskframe.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edge_stream,
)
from riskframe.llm.hamming import build_hamming_edges
from riskframe.llm.jobs import simhash_components
from riskframe.llm.simhash import drop_near_duplicates, near_duplicate_components
from riskframe.session import local_table
from tests.llm.support import (
    ascii_lower,
    edge_case_rows,
    least_reachable,
    collect_row_counts,
    find_whitespace_tokens,
)


def reference_simhash(text):
    words = [match[0] for match in find_whitespace_tokens(ascii_lower(text))]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= radius
    ]


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = least_reachable(fingerprints, near_pairs(fingerprints, 4))

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, other in doc_fingerprints
                if i is not None and roots[other] == roots[fingerprint]
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert collect_row_counts(
        simhash_components(spark, small_dir)
    ) == reference_components(rows)


def test_edge_cases_match_brute_force(awkward_docs):
    assert collect_row_counts(
        near_duplicate_components(awkward_docs)
    ) == reference_components(edge_case_rows())


def test_deduplication_keeps_one_row_per_component_with_one_shuffle_per_join_side(
    awkward_docs, no_broadcasts, capsys
):
    deduplicated_df = drop_near_duplicates(awkward_docs)
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    actual = collect_row_counts(deduplicated_df)
    assert Counter(row[0] for row in actual.elements()) == Counter(
        [1, 4, 5, 6, 7, 8, 8, None, -9, 1 << 40, 11]
    )
    assert actual <= collect_row_counts(awkward_docs)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    ("radius", "tile_size", "n_fields"), [(4, 16, 1), (4, 8, 3), (3, 1000, 7)]
)
def test_tile_pruning_preserves_connectivity(spark, radius, tile_size, n_fields):
    rng, fingerprints = random.Random(n_fields), set()
    for value in (0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(40))):
        for _ in range(20):
            fingerprints.add(value - (value >> 63 << 64))
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
            )
    fingerprints_df = local_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_hamming_edges(fingerprints_df, radius, tile_size, n_fields).collect()
    assert least_reachable(fingerprints, edges) == least_reachable(
        fingerprints, near_pairs(fingerprints, radius)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    rows = [(1 << a | 1 << b,) for a, b in combinations(range(60), 2)]
    edges = build_hamming_edges(
        local_table(spark, rows, "fingerprint bigint"), 4
    ).collect()
    assert len(edges) < 10 * len(rows)
    assert set(
        least_reachable([fingerprint for fingerprint, in rows], edges).values()
    ) == {3}


def test_contraction_merges_node_edges_across_chunks_when_buffer_is_full():
    edge_chunks = [np.array([[8, 9], [1, 2]]), np.array([[9], [3]])]
    star_edges = [
        tuple(row.values())
        for batch in contract_edge_stream(edge_chunks, links_in_memory=1)
        for row in batch.to_pylist()
    ]
    assert sorted(star_edges) == [(3, 2), (8, 1), (9, 2)]


def test_connected_components_handles_long_chains_and_large_stars(spark, no_broadcasts):
    chain = random.Random(0).sample(range(100, 200), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(500, 1500) if leaf != 1000),
        (7, 3),
        (7, 3),
    ]
    edges_df = local_table(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert collect_row_counts(connected_components(edges_df)) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
