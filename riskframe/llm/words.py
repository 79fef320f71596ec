"""Vectorized word splitting and word and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    scrambled,
    to_utf8_bytes,
)

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one buffer, each followed by a space, so an n-gram is a contiguous slice.

    Word `i` is `data[starts[i]:starts[i + 1] - 1]`, and text `t` contains words `firsts[t]:firsts[t + 1]`.
    `origins` holds each word's byte offset within its source text.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts on the bytes that `translation_table` maps to a space. Null texts have no words."""
        utf8_texts = to_utf8_bytes(texts)
        padded = np.frombuffer(
            b" ".join([b"", *utf8_texts, b""]).translate(translation_table), np.uint8
        )
        in_word = padded != SPACE
        word_starts, word_ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in utf8_texts])
        first_word_indices = np.searchsorted(word_starts, text_starts)
        source_offsets = word_starts - np.repeat(
            text_starts[:-1], np.diff(first_word_indices)
        )
        return cls(
            padded[1:][in_word[1:] | in_word[:-1]],
            lengths_to_offsets(word_ends - word_starts + 1),
            first_word_indices,
            source_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and length of each sliding window of `width` words, and the window count per text.

        A text shorter than `width` yields one window, or none if it has no words.
        """
        counts = self.counts
        n_windows = np.maximum(counts - width + 1, counts > 0)
        return (
            concat_ranges(self.firsts[:-1], n_windows),
            np.repeat(np.minimum(counts, width), n_windows),
            n_windows,
        )

    def runs(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of each [start, end) range of words, with a space after every word."""
        buffer = self.data.tobytes()
        return [
            buffer[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(), self.starts[end_indices].tolist()
            )
        ]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the distinct words with trailing spaces."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        lengths = np.diff(self.starts) - 1
        n_chunks = (lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        positions = np.repeat(self.starts[:-1], n_chunks) + chunk_offsets
        remaining = np.repeat(lengths, n_chunks) - chunk_offsets
        chunk_hashes = scrambled(
            read_packed_bytes(self.data, positions, remaining)
            + (chunk_offsets + 1).astype(np.uint64) * GOLDEN_RATIO
        )
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])


def read_packed_bytes(
    data: np.ndarray, positions: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Read `counts` bytes (at most eight) from each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return strided_view[positions] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


class RollingHashes:
    """Computes a position-independent polynomial hash of any word n-gram in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_INVERSE))

    def at(self, start_indices: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams with the given start indices and widths."""
        return scrambled(
            (self._sums[start_indices + widths] - self._sums[start_indices])
            * self._unshift[start_indices]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every window of `width` words, including windows that cross text boundaries."""
        window_sums = self._sums[width:] - self._sums[:-width]
        return scrambled(window_sums * self._unshift[: len(window_sums)])
