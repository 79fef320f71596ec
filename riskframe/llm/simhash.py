"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` words joined
by spaces, or the whole text if it is shorter. Every shingle, including duplicates, is hashed with XXH64, and
a fingerprint bit is set if it is set in more than half of the hashes. Null or blank text has fingerprint
zero, which is matched like any other fingerprint.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.errors import InputError
from riskframe.llm.arrays import lengths_to_offsets
from riskframe.llm.components import connected_components
from riskframe.llm.documents import (
    NULL_ID_SENTINEL,
    document_key,
    chunked_text_udf,
    resize_partitions,
    unique_column_name,
)
from riskframe.llm.hamming import FINGERPRINT_BITS, build_hamming_edges
from riskframe.llm.words import WHITESPACE, Words, build_translation_table
from riskframe.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
VOTE_BATCH_SIZE = 1 << 15
_ALPHABET = build_translation_table(WHITESPACE, lower_case=True)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a bigint."""
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")
    return chunked_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )(text)


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is the
    smallest non-null `doc_id` in the connected component, or null if there is none.
    """
    fingerprints_df, components_df, canonical_df = _compute_components(
        docs, shingle_words, max_distance
    )
    return fingerprints_df.join(
        components_df.join(canonical_df, "root"), "fingerprint"
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("keeper.id"), F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest `doc_id`, even if that row is duplicated."""
    *key_cols, row_number_col = (
        unique_column_name(docs, name) for name in ("id", "digest", "repeat")
    )
    canonical_df = (
        _compute_components(docs, shingle_words, max_distance)[-1]
        .select("keeper.*")
        .toDF(*key_cols)
    )
    # Using top-level key columns lets the window and the join share one shuffle of the texts. Spark also applies
    # the row number limit before that shuffle, so duplicate rows do not cause skew.
    keyed_df = docs.withColumns(
        {key_cols[0]: document_key()["id"], key_cols[1]: document_key()["digest"]}
    )
    ranked_df = keyed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    )
    return (
        ranked_df.filter(F.col(row_number_col) == 1)
        .join(canonical_df, key_cols)
        .drop(*key_cols, row_number_col)
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's `fingerprint`, each distinct fingerprint's `root`, and each root's smallest document key (`keeper`)."""
    if not 0 <= max_distance <= FINGERPRINT_BITS:
        raise InputError(
            f"the distance between fingerprints lies between 0 and {FINGERPRINT_BITS} bits"
        )
    fingerprints_df = docs.select(
        "doc_id",
        document_key().alias("identity"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "simhashes")
    n_rows = fingerprints_df.count()
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("identity").alias("first")
    )
    distinct_df = materialize(
        resize_partitions(distinct_df, n_rows), "distinct-simhashes"
    )
    roots_df = connected_components(
        build_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("keeper"))
    return (
        fingerprints_df,
        components_df,
        materialize(resize_partitions(canonical_df, n_rows), "keepers"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, _ALPHABET)
    begins, widths, n_shingles = words.windows(shingle_words)
    buffer = words.data.tobytes()
    byte_starts = words.starts[begins]
    byte_ends = words.starts[begins + widths] - 1
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for doc_bit_counts, (doc_start, doc_end) in zip(
        bit_counts, pairwise(lengths_to_offsets(n_shingles).tolist())
    ):
        for start in range(doc_start, doc_end, VOTE_BATCH_SIZE):
            batch_slice = slice(start, min(start + VOTE_BATCH_SIZE, doc_end))
            bounds = zip(
                byte_starts[batch_slice].tolist(), byte_ends[batch_slice].tolist()
            )
            hashes = np.array(
                [xxh64_intdigest(buffer[low:high], HASH_SEED) for low, high in bounds],
                np.uint64,
            )
            doc_bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))
