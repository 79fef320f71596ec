"""Test locally consistent parsing against a reference implementation, and verify fingerprint properties."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    parse,
    phrase_signatures,
)
from riskframe.session import local_table
from tests.llm.support import edge_case_rows, documents, random_text


def reference_phrase_lengths(symbols):
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    labels = [symbol for symbol, _ in runs]
    for _ in range(4):
        bits = [
            0,
            *(((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(labels)),
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert max(labels) < 6 and all(a != b for a, b in pairwise(labels))
    boundaries = [
        i for i in range(2, len(runs) - 1) if labels[i - 1] < labels[i] > labels[i + 1]
    ]
    return [
        sum(count for _, count in runs[start:end])
        for start, end in pairwise([0, *boundaries, len(runs)])
    ]


def get_phrase_names(text):
    return {
        name
        for level in parse(pa.array([text]))
        if level.number >= 2
        for name in level.names.tolist()
    }


@given(
    st.lists(
        st.text("abé ", max_size=200) | st.text(max_size=30), min_size=1, max_size=4
    )
)
def test_parse_levels_match_reference_and_names_uniquely_identify_phrases(texts):
    symbols = [list(text.encode()) for text in texts]
    phrase_by_name = {}
    for level in parse(pa.array(texts)):
        for text_index, (low, high) in zip(level.texts, pairwise(level.offsets)):
            bounds = np.cumsum([0, *reference_phrase_lengths(symbols[text_index])])
            phrases = [
                tuple(symbols[text_index][start:end]) for start, end in pairwise(bounds)
            ]
            symbols[text_index] = level.names[low:high].tolist()
            assert [
                phrase_by_name.setdefault(*pair)
                for pair in zip(symbols[text_index], phrases, strict=True)
            ] == phrases
    assert all(len(remaining) <= 1 for remaining in symbols) and len(
        set(phrase_by_name.values())
    ) == len(phrase_by_name)


def test_interior_signatures_are_shift_invariant(spark):
    passage = random_text("passage", 600)
    prefixes = {1: "", 2: "x", 3: random_text(3, 77)}
    docs = documents(
        spark,
        [
            (doc_id, prefix + passage + random_text(-doc_id, 50))
            for doc_id, prefix in prefixes.items()
        ],
    )
    interior_signatures = {doc_id: set() for doc_id in prefixes}
    for doc_id, level, start, end, signature in (
        phrase_signatures(docs).filter("level <= 3").collect()
    ):
        shift = len(prefixes[doc_id].encode())
        if start - shift > 400 and end - shift < len(passage.encode()) - 400:
            interior_signatures[doc_id].add(
                (level, start - shift, end - shift, signature)
            )
    assert (
        len(interior_signatures[1]) > 200
        and interior_signatures[1] == interior_signatures[2] == interior_signatures[3]
    )


def test_similarity_approximates_phrase_jaccard_index(spark):
    text = random_text(1, 2000)
    variants = [
        text,
        "x" + text,
        text[:8000] + random_text(2, 600),
        random_text(3, 2000),
        "",
    ]
    pairs_df = local_table(
        spark,
        [*((text, variant) for variant in variants), (None, "")],
        "text string, other string",
    )
    *rows, empty_pair = compare_versions(pairs_df, "other").collect()
    for row in rows:
        left = get_phrase_names(row.text)
        right = get_phrase_names(row.other)
        assert abs(row.near_other - len(left & right) / len(left | right)) < 0.15
    assert (rows[0].near_other, rows[-1].near_other, empty_pair.near_other) == (1, 0, 1)
    assert len({row.other_fingerprint for row in rows}) == len(variants)


def test_edge_case_fingerprints_match_iff_texts_match(awkward_docs, no_docs):
    fingerprints = [
        row.fingerprint for row in fingerprint_documents(awkward_docs).collect()
    ]
    texts = [text or "" for _, text, _ in edge_case_rows()]
    assert (
        len(set(zip(texts, fingerprints, strict=True)))
        == len(set(texts))
        == len(set(fingerprints))
    )
    assert (
        fingerprints[0] == "0" * 272 and fingerprint_documents(no_docs).collect() == []
    )
