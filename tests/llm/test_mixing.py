"""Test that Poisson resampling reaches the target source shares and shuffles deterministically."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.llm.jobs import source_mixture
from riskframe.llm.mixing import (
    MixtureSpec,
    mix_sources,
    poisson_cdf_table,
    compute_repetition_rates,
)
from riskframe.operators import relational
from tests.llm.support import collect_row_counts

TARGET_MIXTURE = MixtureSpec({"web": 2, "books": 5, None: 3, "absent": 9}, epochs=1.5)


@pytest.fixture(scope="module")
def docs(spark):
    source = F.lit(["web"] * 6 + ["books", "spam", None, None])[F.col("id") % 10]
    text = F.repeat(F.lit("é"), (F.col("id") % 50).cast("int"))
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 4.0, 900.0, 250_000.0])
def test_cdf_table_matches_poisson_distribution(rate):
    min_count, cdf = poisson_cdf_table(rate)
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(min_count, min_count + len(cdf))
    ]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-7) and cdf[-1] == 1


def test_sources_reach_target_shares_with_poisson_copy_counts(docs):
    mixed_rows = mix_sources(docs, TARGET_MIXTURE, annotate=True).collect()
    bytes_by_source = Counter()
    for row in mixed_rows:
        bytes_by_source[row.source] += len(row.text.encode()) + 1
    total_bytes = 1.5 * 20_000 * 50
    assert bytes_by_source == pytest.approx(
        {"web": 0.2 * total_bytes, "books": 0.5 * total_bytes, None: 0.3 * total_bytes},
        rel=0.05,
    )
    book_rows = [row for row in mixed_rows if row.source == "books"]
    copy_counts = np.bincount([row.doc_id // 10 for row in book_rows], minlength=2000)
    assert copy_counts.var() == pytest.approx(book_rows[0].rate, rel=0.12)
    assert {(row.doc_id, row.copy) for row in book_rows} == {
        (row.doc_id, k) for row in book_rows for k in range(row.n_copies)
    }


def test_order_is_shuffled_and_independent_of_partitioning_and_join_strategy(
    docs, monkeypatch
):
    order = [row.doc_id for row in mix_sources(docs, TARGET_MIXTURE).collect()]
    assert (
        abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.03
        and (np.diff(order) == 0).mean() < 0.001
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 1)
    assert [
        row.doc_id for row in mix_sources(docs.repartition(5), TARGET_MIXTURE).collect()
    ] == order


def test_default_shares_scale_with_square_root_of_source_size(docs):
    rates = {
        row.source: row
        for row in compute_repetition_rates(
            docs, MixtureSpec(unit="documents")
        ).collect()
    }
    assert rates["web"].target_share / rates["books"].target_share == pytest.approx(
        6**0.5
    )
    assert sum(row.rate * row.size for row in rates.values()) == pytest.approx(20_000)


def test_small_source_can_be_upsampled_thousands_of_times(docs):
    rare_source_df = docs.withColumn("source", F.when(F.col("doc_id") == 7, "rare"))
    copy_indices = [
        row.copy
        for row in mix_sources(
            rare_source_df, MixtureSpec({"rare": 1}, unit="documents"), annotate=True
        ).collect()
    ]
    assert sorted(copy_indices) == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(20_000, rel=0.03)


def test_edge_case_rows_are_replicated_unchanged(awkward_docs, no_docs):
    mixed_df = mix_sources(awkward_docs, MixtureSpec(exponent=1, epochs=9))
    assert mixed_df.columns == awkward_docs.columns and set(
        collect_row_counts(mixed_df)
    ) == set(collect_row_counts(awkward_docs))
    assert (
        mix_sources(no_docs).collect()
        == mix_sources(awkward_docs, MixtureSpec({})).collect()
        == []
    )
    with pytest.raises(InputError):
        MixtureSpec({"web": -1})


def test_job_returns_about_one_epoch_sorted_by_shuffle_key(spark, medium_dir):
    keys = [row.shuffle_key for row in source_mixture(spark, medium_dir).collect()]
    assert keys == sorted(keys) and 900 < len(keys) < 1100
