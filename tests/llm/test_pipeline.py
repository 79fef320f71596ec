"""Test the corpus pipeline end to end, feeding each stage's output to the next. Injected texts are synthetic."""

import shutil
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import random_text, collect_row_counts

CLEAN, COPY, NEAR_COPY, LEAK, TOXIC = range(5000, 5005)


@pytest.fixture(scope="module")
def planted_dir(medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("planted")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{medium_dir}/{table}.parquet", output_dir)
    text = random_text("clean", 3000)
    benchmark_text = pd.read_parquet(output_dir / "benchmark.parquet").text[0]
    texts = [
        text,
        text,
        f"{text} more",
        f"{random_text('leak', 50)} {benchmark_text}",
        f"{random_text('rude', 50)} you stupid idiot",
    ]
    injected_pdf = pd.DataFrame(
        {
            "doc_id": range(5000, 5005),
            "text": texts,
            "lang": "en",
            "source": "src0",
            "n_chars": 0,
        }
    )
    documents_pdf = pd.concat(
        [pd.read_parquet(f"{medium_dir}/documents.parquet"), injected_pdf],
        ignore_index=True,
    )
    documents_pdf.to_parquet(output_dir / "documents.parquet")
    return str(output_dir)


def test_applies_every_stage_and_tokenizes_in_shuffled_order(
    spark, planted_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    token_rows = corpus_pipeline.run(spark, planted_dir).orderBy("start").collect()
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in docs.collect()) for docs in stage_inputs
    )
    assert decontaminated <= deduplicated <= non_toxic <= raw and len(
        decontaminated
    ) > 0.75 * len(raw)
    dropped_by_stage = [
        raw - non_toxic,
        non_toxic - deduplicated,
        deduplicated - decontaminated,
    ]
    assert [
        {doc_id for doc_id in ids if doc_id >= CLEAN} for ids in dropped_by_stage
    ] == [{TOXIC}, {COPY, NEAR_COPY}, {LEAK}]
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    order = [row.doc_id for row in token_rows]
    assert Counter(order) == mixed and order != sorted(order)
    assert [row.start for row in token_rows[1:]] == [
        row.start + row.n_tokens for row in token_rows[:-1]
    ]


@pytest.mark.parametrize("table", ["awkward_docs", "no_docs"])
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, medium_dir, tmp_path, request, table
):
    docs = request.getfixturevalue(table)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, medium_dir).write.parquet(str(tmp_path / name))
        input_docs = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == corpus_pipeline.STAGES[-1][0] or set(
            collect_row_counts(docs)
        ) <= set(collect_row_counts(input_docs))
    assert collect_row_counts(docs, "doc_id") == collect_row_counts(
        input_docs, "doc_id"
    ) and docs.isEmpty() == (table == "no_docs")
