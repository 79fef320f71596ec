"""Test token files against direct tokenizer output, and the separator scan against known document lengths."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.errors import InputError
from riskframe.llm.jobs import token_id_files
from riskframe.llm.token_counts import count_tokens, list_token_files
from riskframe.llm.token_files import TokenCorpus
from riskframe.llm.tokenization import DEFAULT_TOKENIZER, TextEncoder
from riskframe.session import local_table
from tests.llm.support import documents, collect_row_counts

FRAGMENTS = [*" \n\t\u00a0\u0085\u2003\u3000\x1c'sa7.é", "  ", "'re", "<|endoftext|>"]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, 2)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token for text in texts for token in plain_ids(text)]
    assert lengths.tolist() == [len(plain_ids(text)) for text in texts]


def test_job_matches_reference_tokenizer(spark, small_dir, plain_ids):
    expected, start = Counter(), 0
    for row in (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    ):
        ids = np.array(plain_ids(row.text), "<u4")
        expected[row.doc_id, start, len(ids), zlib.crc32(ids)] = 1
        start += len(ids)
    assert collect_row_counts(token_id_files(spark, small_dir)) == expected


def test_edge_case_rows_round_trip_in_order_through_flat_files(
    spark, awkward_docs, encoder, plain_ids, tmp_path
):
    output_dir = tmp_path / "token files"
    TokenCorpus.write(awkward_docs, str(output_dir), encoder)
    rows = (
        TokenCorpus.open(spark, str(output_dir))
        .documents()
        .orderBy("position")
        .collect()
    )
    expected = [(row.doc_id, plain_ids(row.text)) for row in awkward_docs.collect()]
    assert [(row.doc_id, row.ids) for row in rows] == expected
    stream = np.concatenate(
        [np.memmap(path, "<u2", "r") for path in sorted(output_dir.glob("*.bin"))]
    )
    assert all(
        stream[row.start : row.start + row.n_tokens].tolist() == row.ids for row in rows
    )
    assert sum(
        np.fromfile(path, "<u8")[-1] for path in output_dir.glob("*.idx")
    ) == len(stream)
    with pytest.raises(InputError, match="already exists"):
        TokenCorpus.write(awkward_docs, str(output_dir), encoder)


def test_supports_custom_tokenizer_and_uint32_ids(spark, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    text = "Two  WORDS, and more.\n"
    corpus = TokenCorpus.write(
        documents(spark, [(1, text)]),
        str(tmp_path / "wide"),
        TextEncoder(spark, 70_000, path),
    )
    expected = [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        70_000,
    ]
    assert (
        corpus.documents().first().ids == expected
        and corpus.id_files().first().length == 4 * len(expected)
    )


def test_empty_input_writes_empty_corpus(no_docs, encoder, tmp_path):
    corpus = TokenCorpus.write(no_docs, str(tmp_path / "empty"), encoder)
    assert (
        corpus.checksums().collect()
        == count_tokens(corpus.id_files(), 2).collect()
        == []
    )


@pytest.mark.parametrize(
    ("block_ids", "dtype", "tail"), [(7, "<u2", 30), (1000, "<u4", 0)]
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, block_ids, dtype, tail
):
    lengths = [0, 0, 6, 7, 300, 0, *random.Random(0).choices(range(20), k=60)]
    stream = np.array(
        [token for length in lengths for token in [*[9 << 8] * length, 9]] + [5] * tail,
        dtype,
    )
    for file_index, chunk in enumerate(np.split(stream, [0, 9, 100, 100, 200, 600])):
        chunk.tofile(tmp_path / f"{file_index}.bin")
    files_df = list_token_files(spark, str(tmp_path))
    manifest_df = files_df.union(files_df).union(
        local_table(spark, [(None, 4), ("gone", None)], "path string, length bigint")
    )
    starts = np.cumsum([0, *(length + 1 for length in lengths)]).tolist()
    expected = [(i, starts[i], length, True) for i, length in enumerate(lengths)]
    expected += [(len(lengths), starts[-1], tail, False)] * bool(tail)
    assert collect_row_counts(
        count_tokens(
            manifest_df.withColumn("offset", manifest_df.length), 9, dtype, block_ids
        )
    ) == Counter(expected)


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(InputError, match="cut.bin"):
        count_tokens(list_token_files(spark, str(tmp_path)), 2)
