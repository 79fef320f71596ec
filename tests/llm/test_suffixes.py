"""Test the sparse suffix array against a brute-force comparison of all n-grams."""

import random
from collections import Counter

import pytest

from riskframe.llm.jobs import repeated_passages
from riskframe.llm.suffixes import remove_repeats, find_repeats
from tests.llm.support import (
    edge_case_rows,
    documents,
    random_text,
    collect_row_counts,
    positions_to_ranges,
    find_whitespace_tokens,
)


def reference_repeats(rows, width):
    distinct_rows = sorted(
        {tuple(row[:2]) for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    tokens_by_row = {row: find_whitespace_tokens(row[1]) for row in distinct_rows}

    def hash_ngrams(row):
        words = [match[0] for match in tokens_by_row[row]]
        return [
            hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
        ]

    counts = Counter(
        ngram_hash for row in distinct_rows for ngram_hash in hash_ngrams(row)
    )
    seen = set()
    results = {}
    for row in distinct_rows:
        repeated, removed = set(), set()
        for i, ngram_hash in enumerate(hash_ngrams(row)):
            repeated.update(range(i, i + width) if counts[ngram_hash] > 1 else ())
            removed.update(range(i, i + width) if ngram_hash in seen else ())
            seen.add(ngram_hash)
        tokens, text = tokens_by_row[row], row[1]
        token_ranges = (positions_to_ranges(repeated), positions_to_ranges(removed))
        spans = [
            [(tokens[low].start(), tokens[high - 1].end()) for low, high in ranges]
            for ranges in token_ranges
        ]
        for start, end in reversed(spans[1]):
            text = text[:start] + text[end:]
        results[row] = (
            row[0],
            len(tokens),
            len(repeated),
            len(removed),
            *map(tuple, spans),
            text,
        )
    return Counter(results[tuple(row[:2])] for row in rows)


def collect_repeats(repeats_df):
    return Counter(
        (*row[:4], *(tuple(map(tuple, spans)) for spans in row[4:6]), row.text)
        for row in repeats_df.collect()
    )


def test_job_matches_brute_force(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    assert collect_repeats(repeated_passages(spark, medium_dir)) == reference_repeats(
        rows, 50
    )


def test_edge_cases_match_brute_force_and_preserve_other_columns(awkward_docs, no_docs):
    expected = reference_repeats(edge_case_rows(), 50)
    assert collect_repeats(find_repeats(awkward_docs)) == expected
    deduplicated = collect_row_counts(remove_repeats(awkward_docs))
    assert Counter(row[:2] for row in deduplicated.elements()) == Counter(
        (row[0], row[-1]) for row in expected.elements()
    )
    assert Counter(row[2:] for row in deduplicated.elements()) == Counter(
        row[2:] for row in awkward_docs.collect()
    )
    assert remove_repeats(no_docs).collect() == []


@pytest.mark.parametrize(("width", "block_rows"), [(13, 4096), (12, 16), (1, 50)])
def test_overlapping_repeats_match_brute_force_for_any_block_size(
    spark, width, block_rows
):
    rng = random.Random(width)
    rows = [
        (i, " ".join(rng.choices(["a", "a\x01"], k=rng.randrange(120))))
        for i in range(40)
    ]
    assert collect_repeats(
        find_repeats(documents(spark, rows), width, block_rows)
    ) == reference_repeats(rows, width)


def test_deduplicates_frequent_passage_and_keeps_passage_below_min_length(
    spark, no_broadcasts
):
    passages = [random_text("hot", 50), random_text("short", 49), ""]
    rows = [
        (
            i,
            f"{random_text(i, i % 40)} in{i} {passages[i % 3]} out{i} {random_text(-i - 1, 9)}",
        )
        for i in range(600)
    ]
    actual = collect_repeats(find_repeats(documents(spark, rows), block_rows=32))
    assert actual == reference_repeats(rows, 50)
    assert {row[0] for row in actual if row[3]} == set(range(3, 600, 3))
