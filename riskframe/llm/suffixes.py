"""Find and remove repeated passages with a sparse suffix array (Grabowski and Raniszewski 2015).

A window is a sequence of `min_words` words, compared exactly except for the whitespace between them. Its seed is
its minimiser: the shorter n-gram inside it with the smallest hash. Equal windows select the same seed at the same
offset, so only suffixes that start at a seed need to be indexed: about one word in sixteen.

1. Count seeds across the corpus. Suffixes whose seed is unique cannot match anything and are dropped.
2. Partition the remaining suffixes by seed and sort them. Each includes the left and right context that its
   windows cover.
3. Extend matches to the right by comparing adjacent suffixes, and to the left by comparing their left contexts.
   A window is repeated if and only if another suffix matches its full extent in both directions.
4. Salt frequent seeds across tasks and compare them in blocks. Each block emits its first occurrence of every
   window as a candidate, and comparing these few candidates finds the duplicates that span blocks.

Overlapping repeated windows are then merged into passages, so the result equals that of comparing all windows.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.llm.arrays import (
    chunk_batches,
    to_list_array,
    concat_ranges,
    to_utf8_bytes,
)
from riskframe.llm.documents import document_key, chunked_text_udf, unique_column_name
from riskframe.llm.spans import SPANS_SCHEMA, WordSpans
from riskframe.llm.words import (
    WHITESPACE,
    RollingHashes,
    Words,
    build_translation_table,
)
from riskframe.sources.storage import materialize

MIN_WORDS = 50
# Maximum number of positions considered when selecting a window's seed.
MINIMISER_WINDOW_SIZE = 32
BLOCK_ROWS = 4096
_ALPHABET = build_translation_table(WHITESPACE, lower_case=False)
_DOCUMENT_FIELD = "document struct<id: bigint, digest: bigint>"
_SUFFIX_SCHEMA = f"seed bigint, suffix binary, before binary, {_DOCUMENT_FIELD}, position int, n_suffixes bigint"
_MATCH_SCHEMA = (
    f"{_DOCUMENT_FIELD}, start int, end int, is_later boolean, nominated binary"
)
_REPEATS_SCHEMA = (
    f"struct<n_words: bigint, n_repeated_words: bigint, n_removed_words: bigint, "
    f"repeated_spans: {SPANS_SCHEMA}, removed_spans: {SPANS_SCHEMA}, text: string>"
)


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find repeated passages and return one result per input row.

    The columns are `doc_id`, `n_words`, `n_repeated_words`, `n_removed_words`, `repeated_spans`,
    `removed_spans` and `text`.

    A word is repeated if it is in a window that also occurs elsewhere, in the same or another document. It is
    removed if that window has an earlier occurrence, ordered by `doc_id` (nulls last) and position; `text`
    excludes the removed words. Spans are code point offsets into the original text. Rows with the same `doc_id`
    and text count as one document and get the same result. `block_rows` affects only performance.
    """
    annotated_df, repeats_col = _with_repeats(
        docs.select("doc_id", "text"), min_words, block_rows
    )
    return annotated_df.select("doc_id", f"{repeats_col}.*")


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage from `text`, keeping all rows. See `find_repeats`."""
    annotated_df, repeats_col = _with_repeats(docs, min_words, block_rows)
    return annotated_df.withColumn("text", F.col(repeats_col)["text"]).drop(repeats_col)


def _with_repeats(
    docs: DataFrame, min_words: int, block_rows: int
) -> tuple[DataFrame, str]:
    if min_words < 1:
        raise InputError("a passage has at least one word")
    key_col = unique_column_name(docs, "document")
    repeats_col = unique_column_name(docs, "repeats")
    shared_seeds_df = _find_shared_seeds(docs, min_words)
    suffixes = (
        docs.select("doc_id", "text")
        .join(shared_seeds_df.hint("shuffle_hash"), document_key() == F.col("document"))
        .dropDuplicates(["document"])
        .mapInArrow(
            lambda batches: _generate_suffix_rows(batches, min_words), _SUFFIX_SCHEMA
        )
    )
    salt = F.pmod(
        F.xxhash64("document", "position"), F.ceil(F.col("n_suffixes") / block_rows)
    )
    suffix_array = suffixes.repartition("seed", salt).sortWithinPartitions(
        "seed", "suffix"
    )
    matches = _confirm_matches(
        suffix_array.mapInArrow(
            lambda batches: _find_matches(batches, min_words, block_rows), _MATCH_SCHEMA
        )
    )

    span = F.struct("start", "end")
    spans = F.struct(
        F.collect_list(span).alias("all"),
        F.collect_list(F.when(F.col("is_later"), span)).alias("later"),
    )
    spans_df = matches.groupBy(F.col("document").alias(key_col)).agg(
        spans.alias(repeats_col)
    )
    # Keep both joins against the texts in one plan so that they can share a shuffle.
    joined_df = docs.join(
        spans_df.hint("shuffle_hash"), document_key() == F.col(key_col), "left"
    ).drop(key_col)
    return (
        joined_df.withColumn(
            repeats_col,
            chunked_text_udf(_summarize_repeats, _REPEATS_SCHEMA)("text", repeats_col),
        ),
        repeats_col,
    )


def _find_shared_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Return, per document, the indices of suffixes with a non-unique seed and each seed's corpus-wide count."""

    def extract_seeds(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _ALPHABET)
        positions, seeds, _, _ = _compute_minimisers(words, min_words)
        return to_list_array(np.searchsorted(positions, words.firsts), seeds)

    seed_lists_df = docs.select(
        document_key().alias("document"),
        chunked_text_udf(extract_seeds, "array<bigint>")("text").alias("seeds"),
    )
    seeds_df = materialize(seed_lists_df.distinct(), "seeds").select(
        "document", F.posexplode("seeds").alias("number", "seed")
    )
    shared_counts_df = materialize(
        seeds_df.groupBy("seed").count().filter(F.col("count") > 1), "shared-seeds"
    )
    shared_seeds = F.collect_list(F.struct("number", "count")).alias("wanted")
    return seeds_df.join(shared_counts_df, "seed").groupBy("document").agg(shared_seeds)


def _confirm_matches(matches: DataFrame) -> DataFrame:
    """Keep matches confirmed within a block, plus candidates whose window is also a candidate in another block."""
    location = F.struct("document", "start")
    is_confirmed = F.col("nominated").isNull()
    window_spec = Window.partitionBy("nominated", F.when(is_confirmed, location))
    return (
        matches.withColumns(
            {
                "first": F.min(location).over(window_spec),
                "last": F.max(location).over(window_spec),
            }
        )
        .filter(is_confirmed | (F.col("first") != F.col("last")))
        .withColumn("is_later", F.col("is_later") | (location != F.col("first")))
    )


def _minimiser_window_size(min_words: int) -> int:
    return max(1, min(MINIMISER_WINDOW_SIZE, 2 * min_words // 3))


def _compute_minimisers(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each seed's position and hash, and the word range covered by the windows that selected it."""
    n_offsets = _minimiser_window_size(min_words)
    hashes = RollingHashes(words).sliding(min_words - n_offsets + 1)
    # Pack the position into the low 32 bits so that ties on the hash resolve to the leftmost position.
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_offsets:
        step = min(width, n_offsets - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = concat_ranges(
        words.firsts[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    min_positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    is_new_seed = np.diff(min_positions, prepend=-1) != 0
    positions = min_positions[is_new_seed]
    return (
        positions,
        hashes[positions].view(np.int64),
        window_starts[is_new_seed],
        window_starts[np.roll(is_new_seed, -1)] + min_words,
    )


def _generate_suffix_rows(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words.of(batch["text"], _ALPHABET)
        minimisers = np.stack(_compute_minimisers(words, min_words))
        shared_seeds = pc.list_flatten(batch["wanted"])
        parent_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        seed_indices = (
            np.searchsorted(minimisers[0], words.firsts)[parent_indices]
            + shared_seeds.field("number").to_numpy()
        )
        for start in range(0, len(seed_indices), BLOCK_ROWS):
            block_slice = slice(start, start + BLOCK_ROWS)
            doc_indices, (positions, seeds, begins, ends) = (
                parent_indices[block_slice],
                minimisers[:, seed_indices[block_slice]],
            )
            yield pa.record_batch(
                {
                    "seed": seeds,
                    "suffix": words.runs(positions, ends),
                    "before": words.runs(begins, positions),
                    "document": batch["document"].take(doc_indices),
                    "position": (positions - words.firsts[doc_indices]).astype(
                        np.int32
                    ),
                    "n_suffixes": shared_seeds.field("count")[block_slice],
                }
            )


def _find_matches(
    batches: Iterable[pa.RecordBatch], min_words: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            yield from _compare_block(batch.slice(start, block_rows), min_words)


def _compare_block(block: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows in a block of sorted suffixes, plus candidates for seeds that span blocks."""
    left_contexts = to_utf8_bytes(block["before"])
    suffixes = to_utf8_bytes(block["suffix"])
    words = Words.of(
        pa.array([text for pair in zip(left_contexts, suffixes) for text in pair]),
        _ALPHABET,
    )
    anchors = words.firsts[1::2]
    positions = block["position"].to_numpy()
    ids, digests = (field.to_numpy() for field in block["document"].flatten())
    is_window, is_repeated, is_later = _classify_windows(
        words, np.lexsort((positions, digests, ids)), min_words
    )

    def build_match_batch(
        rows: np.ndarray,
        min_offsets: np.ndarray,
        max_offsets: np.ndarray,
        has_earlier: bool,
        candidate_hashes: pa.Array,
    ):
        starts = positions[rows] - max_offsets
        ends = positions[rows] - min_offsets + min_words
        columns = [
            block["document"].take(rows),
            starts.astype(np.int32),
            ends.astype(np.int32),
        ]
        columns += [np.full(len(rows), has_earlier), candidate_hashes]
        return pa.record_batch(
            columns, ["document", "start", "end", "is_later", "nominated"]
        )

    for has_earlier, mask in ((True, is_later), (False, is_repeated & ~is_later)):
        rows, run_bounds = np.nonzero(
            np.diff(mask, axis=1, prepend=False, append=False)
        )
        yield build_match_batch(
            rows[::2],
            run_bounds[::2],
            run_bounds[1::2] - 1,
            has_earlier,
            pa.nulls(len(rows) // 2, pa.binary()),
        )

    _, group_ids, group_sizes = np.unique(
        block["seed"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_cross_block = group_sizes[group_ids] < block["n_suffixes"].to_numpy()
    rows, offsets = np.nonzero(is_window & ~is_later & is_cross_block[:, None])
    windows = words.runs(anchors[rows] - offsets, anchors[rows] - offsets + min_words)
    yield build_match_batch(
        rows,
        offsets,
        offsets,
        False,
        pa.array([sha256(window).digest() for window in windows], pa.binary()),
    )


def _classify_windows(
    words: Words, corpus_order: np.ndarray, min_words: int
) -> np.ndarray:
    """Flag, per suffix and left offset, whether the window exists, is repeated, and has an earlier occurrence.

    The texts in `words` alternate between a suffix's left context and the suffix itself.
    """
    word_ids = words.numbered()[0]
    anchors = words.firsts[1::2, None]
    n_offsets = _minimiser_window_size(min_words)
    n_left, n_right = words.counts.reshape(-1, 2).T

    def gather_context(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.where(
            np.arange(len(offsets)) < lengths[:, None],
            word_ids.take(anchors + offsets, mode="clip"),
            -1,
        )

    # Spark has already sorted the suffixes, so only the reversed left contexts are sorted here.
    right_lcp = _lcp_array(gather_context(np.arange(min_words), n_right))
    reversed_left = gather_context(-1 - np.arange(n_offsets), n_left)
    left_order = np.lexsort(reversed_left.T[::-1])
    left_lcp = _lcp_array(reversed_left[left_order])
    left_rank = np.argsort(left_order)

    flags = is_window, is_repeated, is_later = np.zeros(
        (3, len(anchors), n_offsets), bool
    )
    for offset in range(n_offsets):
        is_window[:, offset] = (n_left >= offset) & (n_right >= min_words - offset)
        rows = corpus_order[is_window[corpus_order, offset]]
        right_class = np.cumsum(right_lcp < min_words - offset)
        left_class = np.cumsum(left_lcp < offset)
        classes = right_class[rows] * (len(anchors) + 1) + left_class[left_rank[rows]]
        _, first_indices, inverse, counts = np.unique(
            classes, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated[rows, offset], is_later[rows, offset] = counts[
            inverse
        ] > 1, first_indices[inverse] != np.arange(len(rows))
    return flags


def _lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each sorted row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )


def _summarize_repeats(texts: pa.Array, found: pa.Array) -> pa.Array:
    words = Words.of(texts, _ALPHABET)
    repeated, removed = (
        WordSpans.from_column(words, spans) for spans in found.flatten()
    )
    columns = {
        "n_words": words.counts,
        "n_repeated_words": repeated.n_words(),
        "n_removed_words": removed.n_words(),
        "repeated_spans": repeated.in_code_points(texts),
        "removed_spans": removed.in_code_points(texts),
        "text": removed.cut_from(texts),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
