"""Detect and remove benchmark contamination in training documents by word n-gram matching.

A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Each benchmark item is
split into n-grams of `window_words` words; a shorter item is a single n-gram, and a null or blank item has
none. The n-gram hashes are broadcast as an index. Every document n-gram is looked up in that index, and each
hash match is verified against the item's words to rule out collisions.

Each broadcast holds at most `max_index_bytes` of benchmark text, plus one item. A larger benchmark is split
into parts and the corpus is scanned once per part, which does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.llm.documents import chunked_text_udf, text_bytes, unique_column_name
from riskframe.llm.spans import SPANS_SCHEMA, WordSpans
from riskframe.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    RollingHashes,
    Words,
    build_translation_table,
)
from riskframe.operators.ordering import prefix_scan
from riskframe.sources.storage import materialize

_ALPHABET = build_translation_table(ASCII_NON_ALPHANUMERIC, lower_case=True)
_PARTIAL_HITS_SCHEMA = f"struct<word_spans: {SPANS_SCHEMA}, items: array<string>>"
_HITS_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, word_spans: {SPANS_SCHEMA}, items: array<string>>"
# Per-item overhead counted towards the index size, in addition to the item's text and id.
ITEM_BYTES = 8


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has a hit and hits cover at least 1 / `hit_one_in` of its words."""

    window_words: int = 13
    hit_one_in: int = 20
    max_index_bytes: int = 16 << 20

    def __post_init__(self):
        if min(self.window_words, self.hit_one_in, self.max_index_bytes) < 1:
            raise InputError("the numbers of a contamination rule must be positive")

    def holds(self, hits: Column) -> Column:
        """Return a boolean column that is true where `hits` meets the contamination threshold."""
        return (hits["n_hit"] > 0) & (
            hits["n_hit"] * self.hit_one_in >= hits["n_words"]
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `word_spans`, `items` and `contaminated` for each input row.

    `word_spans` holds the word index ranges covered by hits, and `n_hit` counts those words. `items` lists the
    distinct `item_id`s of benchmark rows that share an n-gram with the text, sorted as strings. Items with a
    null id still produce hits but are not listed.
    """
    scanned_df, hits_col = _with_hits(docs.select("doc_id", "text"), benchmark, rule)
    return scanned_df.select(
        "doc_id", f"{hits_col}.*", rule.holds(F.col(hits_col)).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    scanned_df, hits_col = _with_hits(docs, benchmark, rule)
    return scanned_df.filter(~rule.holds(F.col(hits_col))).drop(hits_col)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return all rows with every hit removed from `text`, regardless of the contamination threshold."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return WordSpans.from_column(Words.of(texts, _ALPHABET), spans).cut_from(texts)

    scanned_df, hits_col = _with_hits(docs, benchmark, rule)
    return scanned_df.withColumn(
        "text",
        chunked_text_udf(remove_spans, "string")("text", f"{hits_col}.word_spans"),
    ).drop(hits_col)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, str]:
    """Return `docs` with a hits column added, and that column's name. Intermediate scans materialize only hits."""
    hits_col = unique_column_name(docs, "findings")
    digest_col = unique_column_name(docs, "digest")
    null_hits = F.lit(None).cast(_PARTIAL_HITS_SCHEMA)
    *leading_parts, last_part = _split_benchmark(benchmark, rule.max_index_bytes)
    hits_df = None
    for part in leading_parts:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_index(part.toArrow(), rule.window_words)
        )
        part_hits_df = docs.select(
            F.sha2("text", 256).alias(digest_col),
            _make_scan_udf(broadcast_index)("text", null_hits).alias(hits_col),
        )
        part_hits_df = part_hits_df.filter(F.col(hits_col)["n_hit"] > 0).select(
            digest_col, f"{hits_col}.word_spans", f"{hits_col}.items"
        )
        part_hits_df = materialize(part_hits_df.distinct(), "benchmark-hits")
        broadcast_index.destroy()
        hits_df = part_hits_df if hits_df is None else hits_df.unionByName(part_hits_df)
    if hits_df is None:
        docs = docs.withColumn(hits_col, null_hits)
    else:
        merged_hits = F.struct(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("word_spans", "items")
            )
        )
        prior_hits_df = materialize(
            hits_df.groupBy(digest_col).agg(merged_hits.alias(hits_col)),
            "benchmark-hits",
        )
        docs = docs.join(
            prior_hits_df, F.sha2("text", 256) == F.col(digest_col), "left"
        ).drop(digest_col)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_index(last_part.toArrow(), rule.window_words)
    )
    return (
        docs.withColumn(hits_col, _make_scan_udf(broadcast_index)("text", hits_col)),
        hits_col,
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    item_size = text_bytes() + F.zeroifnull(F.octet_length("item_id")) + ITEM_BYTES
    total_bytes = items_df.select(F.zeroifnull(F.sum(item_size))).first()[0]
    if total_bytes <= max_bytes:
        return [items_df]
    assigned_df = prefix_scan(
        items_df.distinct(), [], ["item_id", "text"], {"before": item_size}
    )
    assigned_df = materialize(
        assigned_df.withColumn("part", F.floor(F.col("before") / max_bytes)),
        "benchmark-parts",
    )
    part_ids = sorted(
        row.part for row in assigned_df.select("part").distinct().collect()
    )
    return [
        assigned_df.filter(F.col("part") == part_id).select("item_id", "text")
        for part_id in part_ids
    ]


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Index n-grams by sorted hash, with their item, their byte range in `text` and a single-hash Bloom filter."""
    words = Words.of(items["text"].combine_chunks(), _ALPHABET)
    starts, widths, _ = words.windows(window_words)
    hashes = RollingHashes(words).at(starts, widths)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts[order]
    widths = widths[order]
    shift = 60 - max(12, len(hashes).bit_length())
    bloom_bits = np.zeros(1 << 64 - shift, bool)
    bloom_bits[hashes >> shift] = True
    return {
        "widths": np.unique(widths).tolist(),
        "shift": shift,
        "occupied": np.packbits(bloom_bits, bitorder="little"),
        "hashes": hashes,
        "bounds": np.stack(
            [words.starts[starts], words.starts[starts + widths]], axis=1
        ).astype(np.uint32),
        "owners": words.text_numbers(starts).astype(np.uint32),
        "text": words.data.tobytes(),
        "item_ids": items["item_id"].to_pylist(),
    }


def _make_scan_udf(broadcast_index):
    return chunked_text_udf(
        lambda texts, prior_hits: _scan(broadcast_index.value, texts, prior_hits),
        _HITS_SCHEMA,
    )


def _scan(index: dict, texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
    words = Words.of(texts, _ALPHABET)
    prior_spans, prior_items = prior_hits.flatten()
    item_ids_by_text = [set(ids or ()) for ids in prior_items.to_pylist()]
    bounds = []
    for text_idx, start, end, item_ids in _iter_verified_hits(index, words):
        bounds.append((start, end))
        item_ids_by_text[text_idx] |= item_ids
    spans = WordSpans.covering(words, *np.array(bounds, np.int64).reshape(-1, 2).T)
    spans |= WordSpans.from_column(words, prior_spans)
    sorted_item_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids_by_text], pa.list_(pa.string())
    )
    columns = [words.counts, spans.n_words(), spans.in_words(), sorted_item_ids]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_hit", "word_spans", "items"]
    )


def _iter_verified_hits(
    index: dict, words: Words
) -> Iterator[tuple[int, int, int, set]]:
    """Yield (text index, start word, end word, matching item ids) for each occurrence of a benchmark n-gram."""
    rolling_hashes = RollingHashes(words)
    index_hashes = index["hashes"]
    item_ids_by_ngram: dict[bytes, set] = {}
    for width in index["widths"]:
        hashes = rolling_hashes.sliding(width)
        bit_indices = (hashes >> index["shift"]).view(np.int64)
        starts = np.flatnonzero(
            index["occupied"][bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)
            & 1
        )
        lows, highs = (
            np.searchsorted(index_hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        text_indices = words.text_numbers(starts)
        is_candidate = (lows < highs) & (
            starts + width <= words.firsts[text_indices + 1]
        )
        candidates = np.stack([text_indices, starts, lows, highs], axis=1)[
            is_candidate
        ].tolist()
        for (text_idx, start, low, high), ngram in zip(
            candidates, words.runs(starts[is_candidate], starts[is_candidate] + width)
        ):
            if ngram not in item_ids_by_ngram:
                entries = zip(
                    index["bounds"][low:high].tolist(),
                    index["owners"][low:high].tolist(),
                )
                matches = (
                    item_idx
                    for (byte_start, byte_end), item_idx in entries
                    if index["text"][byte_start:byte_end] == ngram
                )
                item_ids_by_ngram[ngram] = {
                    index["item_ids"][item_idx] for item_idx in matches
                }
            if item_ids_by_ngram[ngram]:
                yield text_idx, start, start + width, item_ids_by_ngram[ngram]
