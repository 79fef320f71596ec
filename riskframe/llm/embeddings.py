"""Word and character n-gram embeddings for a text classifier.

A word vector concatenates the whole-word embedding with the max-pooled embeddings of its character n-grams.
The n-gram half lets the model recognise known stems in out-of-vocabulary words.

Embeddings are stored in a fixed-size hash table. Each bucket is tagged with the hash of the word or n-gram
assigned to it, so a bucket collision cannot give a benign word a toxic word's embedding. Hashes without a
matching tag share the last entry, the out-of-vocabulary bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    scrambled,
)
from riskframe.llm.words import SPACE, Words, build_translation_table, read_packed_bytes

# N-gram lengths in UTF-8 bytes, including a boundary space on either side of the word. Shorter n-grams would
# match "rash" in "trash".
NGRAM_LENGTHS = (5, 6, 8)
_SPACE_DELIMITED_ALPHABET = build_translation_table(b" ", lower_case=False)


def bucket_indices(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return the bucket index of each hash. `len(tags)` must be a power of two."""
    return (hashes & len(tags) - 1).view(np.int32)


@dataclass(frozen=True)
class Spellings:
    """Feature ids for distinct words and their n-grams: hashes before lookup, embedding table indices after.

    Word `w` has the id `whole[w]`, and its n-grams have the ids `grams[offsets[w]:offsets[w + 1]]`.
    """

    whole: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, distinct_words: pa.Array) -> "Spellings":
        """Compute case-insensitive 32-bit hashes for the distinct words returned by `Words.numbered`."""
        words = Words.of(
            pc.utf8_lower(distinct_words.view(pa.large_string())),
            _SPACE_DELIMITED_ALPHABET,
        )
        padded = np.append(np.uint8(SPACE), words.data)
        sizes = np.diff(words.starts) + 1
        counts = np.maximum(sizes[:, None] - np.array(NGRAM_LENGTHS) + 1, 0)
        counts[:, 0] = np.maximum(counts[:, 0], 1)
        lengths = np.repeat(np.minimum(sizes[:, None], NGRAM_LENGTHS), counts.ravel())
        ngrams = read_packed_bytes(
            padded,
            concat_ranges(
                np.repeat(words.starts[:-1], len(NGRAM_LENGTHS)), counts.ravel()
            ),
            lengths,
        )
        word_hashes, ngrams = (
            hashes.astype(np.uint32) for hashes in (words.hashes(), scrambled(ngrams))
        )
        return cls(word_hashes, ngrams, lengths_to_offsets(counts.sum(axis=1)))

    def looked_up(self, tags: np.ndarray) -> "Spellings":
        """Map the hashes to embedding table indices, using the out-of-vocabulary bucket where the tag differs."""

        def lookup_indices(hashes: np.ndarray) -> np.ndarray:
            buckets = bucket_indices(hashes, tags)
            return np.where(tags.take(buckets) == hashes, buckets, len(tags))

        return Spellings(
            lookup_indices(self.whole), lookup_indices(self.grams), self.offsets
        )

    def take(self, indices: np.ndarray) -> "Spellings":
        """Select the words at `indices`, along with their n-grams."""
        counts = self.offsets[indices + 1] - self.offsets[indices]
        return Spellings(
            self.whole[indices],
            self.grams[concat_ranges(self.offsets[indices], counts)],
            lengths_to_offsets(counts),
        )

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Return one column vector per word, plus a final zero column for padding. `table` has a column per bucket."""
        vectors = np.zeros((2 * len(table), len(self.whole) + 1), table.dtype)
        for dim, weights in enumerate(table):
            vectors[dim, :-1] = weights.take(self.whole)
            vectors[len(table) + dim, :-1] = np.maximum.reduceat(
                weights.take(self.grams), self.offsets[:-1]
            )
        return vectors

    def descend(
        self, table: np.ndarray, vectors: np.ndarray, updates: np.ndarray
    ) -> None:
        """Apply a gradient step in place, subtracting `updates` from the table entries that produced `vectors`."""
        word_indices = offsets_to_parent_indices(self.offsets)
        for dim, weights in enumerate(table):
            max_indices = np.flatnonzero(
                weights.take(self.grams) == vectors[len(table) + dim].take(word_indices)
            )
            np.subtract.at(weights, self.whole, updates[dim, :-1])
            np.subtract.at(
                weights,
                self.grams[max_indices],
                updates[len(table) + dim, word_indices[max_indices]],
            )
