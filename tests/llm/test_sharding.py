"""Test shard balancing, rebalancing stability and slot map versioning."""

import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from riskframe.llm.jobs import balanced_shards
from riskframe.llm.sharding import SlotMap, build_shard_index, write_shards
from tests.llm.support import edge_case_rows, documents, random_text, collect_row_counts


@pytest.fixture(scope="module")
def rows():
    return [(i, random_text(i, 5 + i % 90)) for i in range(3000)]


def bytes_by_shard(slot_map, docs):
    totals = Counter()
    for row in slot_map.assign(docs).collect():
        totals[row.shard] += len(row.text.encode()) + 1
    return [totals[shard] for shard in range(slot_map.n_shards)]


def test_job_balances_bytes_colocates_duplicates_and_assigns_contiguous_slots(
    spark, medium_dir
):
    text_by_id = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = balanced_shards(spark, medium_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in text_by_id.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    shards = [[row for row in actual if row.shard == shard] for shard in range(8)]
    sizes = [sum(row.size for row in shard) for shard in shards]
    assert max(sizes) < 1.005 * min(sizes)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    assert len({(text_by_id[row.doc_id], row.shard) for row in actual}) == len(
        set(text_by_id.values())
    )


def test_oversized_duplicate_group_is_split_across_shards(spark, rows):
    docs = documents(
        spark, [*rows, *((-i, random_text("hot", 50)) for i in range(1, 1500))]
    )
    slot_map = SlotMap.plan(docs, 8)
    sizes = bytes_by_shard(slot_map, docs)
    assert len(slot_map.scattered) == 1 and max(sizes) < 1.01 * min(sizes)


def test_rebalancing_moves_few_slots_and_preserves_saved_versions(
    spark, rows, tmp_path
):
    docs = documents(spark, rows)
    output_dir = str(tmp_path)
    initial_map = SlotMap.plan(docs, 8)
    assert initial_map.rebalanced(docs).moves_since(initial_map) == []
    expanded_map = initial_map.rebalanced(docs, 9)
    moves = expanded_map.moves_since(initial_map)
    sizes = bytes_by_shard(expanded_map, docs)
    assert {new_shard for _, _, new_shard in moves} == {8} and max(sizes) < 1.06 * min(
        sizes
    )
    assert {
        old_shard
        for _, old_shard, _ in initial_map.rebalanced(docs, 7).moves_since(initial_map)
    } == {7}
    initial_map.save(spark, output_dir)
    expanded_map.save(spark, output_dir)
    assert (SlotMap.load(spark, output_dir), SlotMap.load(spark, output_dir, 1)) == (
        expanded_map,
        initial_map,
    )
    with pytest.raises(AnalysisException):
        initial_map.save(spark, output_dir)


def test_all_edge_case_rows_are_assigned_and_written(spark, awkward_docs, tmp_path):
    slot_map = SlotMap.plan(awkward_docs, 3)
    index_df = build_shard_index(awkward_docs, slot_map)
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, _ in edge_case_rows()
    )
    assert (
        collect_row_counts(index_df, "doc_id", "size") == expected_sizes
        and max(collect_row_counts(index_df, "shard", "position").values()) == 1
    )
    write_shards(awkward_docs, slot_map, str(tmp_path / "shards"))
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == collect_row_counts(index_df, "doc_id", "shard")


def test_plan_on_empty_input_distributes_slots_evenly(no_docs):
    slot_map = SlotMap.plan(no_docs, 8)
    assert (
        set(Counter(slot_map.shards).values()) == {512}
        and build_shard_index(no_docs, slot_map).collect() == []
    )
