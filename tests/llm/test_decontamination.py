"""Test contamination detection against brute-force and SQL references. The benchmark items are synthetic."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import decontamination, words
from riskframe.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from riskframe.llm.jobs import benchmark_contamination
from riskframe.llm.jobs_sql import BENCHMARK_CONTAMINATION
from riskframe.session import local_table
from tests.llm.support import (
    ascii_lower,
    edge_case_rows,
    documents,
    random_words,
    random_text,
    collect_row_counts,
    positions_to_ranges,
)

BENCHMARK_ITEMS = [
    (10, ", ".join(random_words("shared", 70)[20:45])),
    (9, " ".join(random_words("shared", 70)[30:43])),
    (9, "ONE!"),
    (3, "again again"),
    (None, random_text(3, 15)),
    (4, None),
    (5, "?!"),
    (6, random_text(6, 14)),
    (7, " ".join(random_words(3, 40)[-6:] + random_words(4, 7))),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return local_table(
        spark,
        [(*item, "extra") for item in items],
        "item_id bigint, text string, part string",
    )


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_findings(doc_id, text):
    ngram_index = {}
    for item_id, item_tokens in (
        (item_id, reference_tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(item_tokens) - 12, bool(item_tokens))):
            ngram_index.setdefault(tuple(item_tokens[start : start + 13]), set()).add(
                item_id
            )
    tokens, hit_positions, matched_ids = reference_tokenize(text), set(), set()
    for width in {len(ngram) for ngram in ngram_index}:
        for start in range(len(tokens) - width + 1):
            if item_ids := ngram_index.get(tuple(tokens[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids
    sorted_ids = sorted(str(matched_id) for matched_id in matched_ids - {None})
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        positions_to_ranges(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def test_job_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    actual = collect_row_counts(benchmark_contamination(spark, small_dir))
    assert actual == Counter(
        connection.sql(BENCHMARK_CONTAMINATION).fetchall()
    ) and any(row[-1] for row in actual)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 250])
def test_edge_cases_match_brute_force_for_any_index_size_limit(
    spark, awkward_docs, max_index_bytes
):
    result_df = find_contamination(
        awkward_docs,
        benchmark(spark),
        ContaminationRule(max_index_bytes=max_index_bytes),
    )
    rows = [
        (*row[:3], list(map(tuple, row.word_spans)), *row[4:])
        for row in result_df.collect()
    ]
    assert sorted(rows, key=str) == sorted(
        (reference_findings(*row[:2]) for row in edge_case_rows()), key=str
    )


def test_drop_contaminated_preserves_clean_rows(spark, awkward_docs):
    clean_rows = Counter(
        tuple(row)
        for row in awkward_docs.collect()
        if not reference_findings(*row[:2])[-1]
    )
    assert (
        collect_row_counts(drop_contaminated(awkward_docs, benchmark(spark)))
        == clean_rows
    )
    assert collect_row_counts(
        drop_contaminated(awkward_docs, benchmark(spark, []))
    ) == collect_row_counts(awkward_docs)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = documents(
        spark, [(1, f"one {random_text(0, 19)}"), (2, f"one {random_text(0, 20)}")]
    )
    assert [
        row.doc_id for row in drop_contaminated(docs, benchmark(spark)).collect()
    ] == [2]


def test_removes_matched_spans_from_original_text(spark, no_docs):
    docs = documents(
        spark, [(1, "Café: AGAIN -- again, naïve (One)."), (2, None), (3, "again")]
    )
    expected = Counter([(1, "Café: , naïve ()."), (2, None), (3, "again")])
    assert (
        collect_row_counts(remove_benchmark_spans(docs, benchmark(spark))) == expected
    )
    assert remove_benchmark_spans(no_docs, benchmark(spark)).collect() == []


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(words, "scrambled", np.zeros_like)
    index = decontamination._build_index(
        pa.table({"item_id": ["a", "b"], "text": ["red fox", "blue jay"]}), 13
    )
    tokenized = words.Words.of(
        pa.array(["a blue jay and a red hen"]), decontamination._ALPHABET
    )
    assert list(decontamination._iter_verified_hits(index, tokenized)) == [
        (0, 1, 3, {"b"})
    ]
