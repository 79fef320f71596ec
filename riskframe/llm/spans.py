"""Merge word spans, map them to offsets in the original text, and remove them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import to_list_array, lengths_to_offsets, to_utf8_bytes
from riskframe.llm.words import Words

# Zero-based, half-open ranges.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class WordSpans:
    """Sorted, disjoint ranges of word positions in `words`. No range crosses a text boundary."""

    words: Words
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def covering(
        cls, words: Words, begins: np.ndarray, ends: np.ndarray
    ) -> "WordSpans":
        """Merge overlapping or adjacent ranges within each text."""
        order = np.argsort(begins, kind="stable")
        begins = begins[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = np.ones(len(begins), bool)
        is_span_start[1:] = (begins[1:] > max_ends[:-1]) | (
            np.diff(words.text_numbers(begins)) > 0
        )
        return cls(words, begins[is_span_start], max_ends[np.roll(is_span_start, -1)])

    @classmethod
    def from_column(cls, words: Words, spans: pa.Array) -> "WordSpans":
        """Build merged spans from a column of text-relative word ranges. Null is treated as an empty list."""
        flat_spans = pc.list_flatten(spans)
        base = words.firsts[pc.list_parent_indices(spans).to_numpy()]
        return cls.covering(
            words,
            base + flat_spans.field("start").to_numpy(),
            base + flat_spans.field("end").to_numpy(),
        )

    def __or__(self, other: "WordSpans") -> "WordSpans":
        return self.covering(
            self.words,
            np.append(self.begins, other.begins),
            np.append(self.ends, other.ends),
        )

    def n_words(self) -> np.ndarray:
        """Return the number of covered words in each text."""
        return np.diff(lengths_to_offsets(self.ends - self.begins)[self._offsets()])

    def in_words(self) -> pa.Array:
        """Return each text's spans as text-relative word ranges."""
        base = self.words.firsts[self.words.text_numbers(self.begins)]
        return self._column(self.begins - base, self.ends - base)

    def in_code_points(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans as code point ranges, from the start of the first word to the end of the last."""
        encoded_texts = to_utf8_bytes(texts)
        base = lengths_to_offsets([len(text) for text in encoded_texts])[
            self.words.text_numbers(self.begins)
        ]
        continuations = np.flatnonzero(
            np.frombuffer(b"".join(encoded_texts), np.uint8) >> 6 == 0b10
        )
        n_preceding = np.searchsorted(continuations, base)
        return self._column(
            *(
                offsets - (np.searchsorted(continuations, base + offsets) - n_preceding)
                for offsets in self._bytes()
            )
        )

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Return the texts with the spans removed, preserving surrounding characters and nulls."""
        result = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        offsets, (starts, ends) = self._offsets(), self._bytes()
        for text_idx in np.flatnonzero(np.diff(offsets)):
            span_slice, text = (
                slice(*offsets[text_idx : text_idx + 2]),
                result[text_idx],
            )
            result[text_idx] = b"".join(
                text[low:high]
                for low, high in zip(
                    [0, *ends[span_slice]], [*starts[span_slice], len(text)]
                )
            )
        return pa.array(result, pa.binary()).view(pa.string())

    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.begins, self.words.firsts)

    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        source_offsets = self.words.origins
        starts = self.words.starts
        last_words = self.ends - 1
        return (
            source_offsets[self.begins],
            source_offsets[last_words] + starts[self.ends] - starts[last_words] - 1,
        )

    def _column(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        pairs = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return to_list_array(self._offsets(), pairs)
