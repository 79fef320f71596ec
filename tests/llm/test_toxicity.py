"""Test the toxicity classifier's gradients, held-out accuracy and edge cases. The insults are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.classifier import WindowClassifier
from riskframe.llm.jobs import toxicity_scores
from riskframe.llm.recurrent import forward, init_weights
from riskframe.llm.toxicity import drop_toxic, fit_toxicity_classifier, score_toxicity
from riskframe.session import local_table
from tests.llm.support import documents, random_words, random_text, collect_row_counts

INSULTS = ["grobwald", "grobwitz", "grobwump", "zarnix"]
LABELS_SCHEMA = "doc_id bigint, toxic int, text string"


def make_toxic_text(seed, n_words, position, insult):
    words = random_words(seed, n_words)
    return " ".join([*words[:position], insult, *words[position:]])


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_toxic_text(i, 20 + i % 200, i % 19, "" if i % 5 else INSULTS[i % 4])
        for i in range(500)
    ]
    labels = [(i, int(i % 5 == 0), "extra") for i in range(500)]
    labels += [(None, 1, ""), (1, None, ""), (0, 0, ""), (999, 1, "")]
    return documents(spark, [*enumerate(texts), (1, None), (2, texts[2])]), local_table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_classifier(*labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    grad_logits = rng.normal(size=2)
    grad_weights, grad_inputs = forward(weights, inputs, mask)[1](grad_logits)
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs, mask)[0] @ grad_logits
            values[index] += 1e-7
            numerical_grad = (
                forward(weights, inputs, mask)[0] @ grad_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_detects_single_insult_at_any_position_in_long_text(model):
    texts = [
        make_toxic_text("long", 3001, position, "ZARNIX,")
        for position in (0, *range(1500, 1525), 3001)
    ]
    assert (
        model.score(pa.array(texts)).min()
        > 0.5
        > model.score(pa.array([random_text("long", 3001)]))[0]
    )


def test_character_features_detect_known_stem_in_unseen_word(model):
    assert model.score(pa.array([make_toxic_text("new", 80, 40, "grobwolf")]))[0] > 0.5


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_toxicity_classifier(
        labelled[0].repartition(7), labelled[1].repartition(2)
    )
    assert np.array_equal(refit_model.table, model.table) and np.array_equal(
        refit_model.weights["input"], model.weights["input"]
    )


def test_training_sample_respects_document_and_byte_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        WindowClassifier, "fit", lambda texts, labels, *_: (texts.to_pylist(), labels)
    )
    assert Counter(fit_toxicity_classifier(*labelled, max_documents=40)[1])[0] == 20
    texts, labels = fit_toxicity_classifier(*labelled, max_bytes=9000)
    assert 6000 < len("".join(texts).encode()) <= 9000 and set(labels) == {0, 1}


def test_scores_edge_cases_and_preserves_non_toxic_rows(
    spark, awkward_docs, no_docs, model
):
    scores = score_toxicity(awkward_docs, model).collect()
    assert [row.score for row in scores[:3]] == [0, 0, 0] and all(
        0 < row.score < 0.5 for row in scores[3:]
    )
    toxic_df = documents(spark, [(99, "you zarnix")])
    assert collect_row_counts(
        drop_toxic(awkward_docs.unionByName(toxic_df, True), model)
    ) == collect_row_counts(awkward_docs)
    assert drop_toxic(no_docs, model).collect() == []


def test_model_fitted_without_labels_scores_near_zero(spark, awkward_docs):
    untrained_model = fit_toxicity_classifier(
        awkward_docs, local_table(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score(pa.array(["any words", None])) == pytest.approx(
        [0, 0], abs=1e-5
    )


def test_job_is_accurate_on_held_out_labels(spark, large_dir):
    labels = dict(
        spark.read.parquet(f"{large_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    positive_rates = [
        np.mean([row.predicted for row in eval_rows if labels[row.doc_id] == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
