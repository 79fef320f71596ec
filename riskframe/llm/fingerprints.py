"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin 1994; Mehlhorn et al. 1997).

A text's bytes are grouped into short phrases, each phrase is hashed, and the hashes are parsed recursively
until one remains. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin 1986), which depends
on only a few neighbouring symbols. Equal substrings are therefore parsed identically except near their ends
and share their interior hashes at any offset; an edit changes only a few hashes per level.

A fingerprint is the text's root hash as 16 hex digits, followed by a MinHash sketch of its phrase hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    GOLDEN_RATIO,
    chunk_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    scrambled,
    to_utf8_bytes,
)
from riskframe.llm.documents import chunked_text_udf

# Phrases at this level are about nine bytes long. Shorter ones are common to all texts in a language.
MIN_LEVEL = 2
SKETCH_BINS = 64
# Four rounds reduce 64-bit hashes to six distinct labels.
COIN_TOSS_ROUNDS = 4
ROOT_BYTES, BIN_BYTES = 8, 2
_EMPTY_BIN = np.iinfo(np.uint64).max


class PhraseLevel(NamedTuple):
    """One parse level of the active texts. Text `texts[t]` has the phrase hashes `names[offsets[t]:offsets[t + 1]]`."""

    number: int
    texts: np.ndarray
    offsets: np.ndarray
    names: np.ndarray
    n_bytes: np.ndarray


def fingerprint(
    text: Column | str, n_bins: int = SKETCH_BINS, min_level: int = MIN_LEVEL
) -> Column:
    """Return the fingerprint of `text` as 16 + 4 * `n_bins` hex digits. Null and empty texts give all zeros."""
    return chunked_text_udf(
        lambda texts: _compute_fingerprints(texts, n_bins, min_level), "string"
    )(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints built with the same settings.

    The result is 1 for equal texts, including empty ones, and null if either fingerprint is null.
    """
    empty_bin = F.lit(bytes(BIN_BYTES))

    def estimate_jaccard(pair: Column) -> Column:
        def get_bins(pos: Column) -> tuple[Column, Column]:
            return F.substring(pair["left"], pos, BIN_BYTES), F.substring(
                pair["right"], pos, BIN_BYTES
            )

        positions = F.sequence(
            F.lit(ROOT_BYTES + 1), F.length(pair["left"]), F.lit(BIN_BYTES)
        )
        non_empty = F.filter(
            positions, lambda pos: F.greatest(*get_bins(pos)) != empty_bin
        )
        return F.try_divide(
            F.size(F.filter(non_empty, lambda pos: F.equal_null(*get_bins(pos)))),
            F.size(non_empty),
        )

    # Wrap the pair in a single-element array so it is decoded once rather than once per bin.
    decoded = F.array(
        F.struct(F.unhex(left).alias("left"), F.unhex(right).alias("right"))
    )
    return F.when(left == right, 1.0).when(
        left != right, F.transform(decoded, estimate_jaccard)[0]
    )


def fingerprint_documents(
    docs: DataFrame, n_bins: int = SKETCH_BINS, min_level: int = MIN_LEVEL
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each input row, without a shuffle."""
    return docs.select(
        "doc_id", fingerprint("text", n_bins, min_level).alias("fingerprint")
    )


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and `near_<name>` for each of `version_cols`.

    `near_<name>` is the similarity of that version to `text`. Existing columns with these names are replaced.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": fingerprint(name) for name in version_cols
    } | {"fingerprint": fingerprint("text")}
    similarity_cols = {
        f"near_{name}": fingerprint_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in version_cols
    }
    return docs.withColumns(fingerprint_cols).withColumns(similarity_cols)


def phrase_signatures(docs: DataFrame, min_level: int = MIN_LEVEL) -> DataFrame:
    """Return `doc_id`, `level`, byte offsets `start` and `end`, and `signature` for each phrase from `min_level` up.

    Equal signatures identify equal substrings, regardless of document or offset.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            for level in (
                level for level in parse(batch["text"]) if level.number >= min_level
            ):
                parent_indices = offsets_to_parent_indices(level.offsets)
                byte_offsets = lengths_to_offsets(level.n_bytes)
                starts = byte_offsets[:-1] - byte_offsets[level.offsets[parent_indices]]
                position_cols = {
                    "level": np.full(len(starts), level.number),
                    "start": starts,
                    "end": starts + level.n_bytes,
                }
                doc_ids = batch["doc_id"].take(level.texts[parent_indices])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        **position_cols,
                        "signature": level.names.view(np.int64),
                    }
                )

    schema = "doc_id bigint, level bigint, start bigint, end bigint, signature bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        extract_phrases, schema
    )


def parse(texts: pa.Array) -> Iterator[PhraseLevel]:
    """Yield the parse levels of all texts, starting at 1. A text is dropped after it is reduced to a single phrase."""
    encoded = to_utf8_bytes(texts)
    lengths = np.array([len(text) for text in encoded], np.int64)
    symbols = np.frombuffer(b"".join(encoded), np.uint8)
    non_empty = np.flatnonzero(lengths)
    level = PhraseLevel(
        0,
        non_empty,
        lengths_to_offsets(lengths[non_empty]),
        symbols,
        np.ones(len(symbols), np.int32),
    )
    while len(level.texts):
        level = _build_next_level(level)
        yield level
        counts = np.diff(level.offsets)
        text_mask = counts > 1
        phrase_mask = np.repeat(counts > 1, counts)
        offsets = lengths_to_offsets(counts[text_mask])
        level = PhraseLevel(
            level.number,
            level.texts[text_mask],
            offsets,
            level.names[phrase_mask],
            level.n_bytes[phrase_mask],
        )


def _build_next_level(level: PhraseLevel) -> PhraseLevel:
    """Group a level's symbols into phrases. A run of equal symbols counts as one, so neighbours always differ."""
    symbols = level.names
    is_run_start = np.ones(len(symbols), bool)
    is_run_start[1:] = symbols[1:] != symbols[:-1]
    is_run_start[level.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    starts = run_starts[
        _find_phrase_starts(
            symbols[run_starts], np.searchsorted(run_starts, level.offsets)
        )
    ]

    positions = np.arange(1, len(symbols) + 1) - np.repeat(
        starts, np.diff(starts, append=len(symbols))
    )
    ends = np.append(starts[1:], len(symbols)) - 1
    prefix_sums = np.cumsum(
        scrambled(symbols + positions.view(np.uint64) * GOLDEN_RATIO)
    )[ends]
    phrase_hashes = np.diff(prefix_sums, prepend=np.uint64(0))
    n_bytes = np.diff(np.cumsum(level.n_bytes)[ends], prepend=0)
    return PhraseLevel(
        level.number + 1,
        level.texts,
        np.searchsorted(starts, level.offsets),
        phrase_hashes,
        n_bytes,
    )


def _find_phrase_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find phrase starts by deterministic coin tossing: the start of each text and the local maxima of the labels.

    Each round relabels a symbol with the position and value of the lowest bit that differs from its left
    neighbour. Adjacent labels stay distinct as their range shrinks, so maxima end up two to ten symbols apart.
    """
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    labels = symbols
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[first_indices] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_start = np.zeros(len(labels), bool)
    is_start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # Avoid single-symbol phrases at either end of a text.
    is_start[last_indices] = is_start[np.minimum(first_indices + 1, last_indices)] = (
        False
    )
    is_start[first_indices] = True
    return np.flatnonzero(is_start)


def _compute_fingerprints(texts: pa.Array, n_bins: int, min_level: int) -> pa.Array:
    """Compute fingerprints with one-permutation MinHash: bin the phrase hashes and keep 16 bits of each minimum."""
    root_hashes = np.zeros((len(texts), 1), ">u8")
    min_hashes = np.full((len(texts), n_bins), _EMPTY_BIN)
    for level in parse(texts):
        completed = np.flatnonzero(np.diff(level.offsets) == 1)
        text_indices = level.texts[completed]
        hashes = level.names[level.offsets[completed]]
        root_hashes[text_indices, 0] = hashes
        if level.number >= min_level:
            text_indices = level.texts[offsets_to_parent_indices(level.offsets)]
            hashes = level.names
        np.minimum.at(
            min_hashes.reshape(-1),
            text_indices * n_bins + ((hashes >> 16) % n_bins).view(np.int64),
            hashes,
        )
    sketches = np.where(min_hashes == _EMPTY_BIN, 0, min_hashes % 0xFFFF + 1).astype(
        ">u2"
    )
    rows = np.hstack([root_hashes.view(np.uint8), sketches.view(np.uint8)])
    return pa.array([row.tobytes().hex() for row in rows], pa.string())
