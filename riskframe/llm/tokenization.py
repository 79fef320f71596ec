"""Tokenize text with a tokenizer file from the `tokenizers` library.

Most words in a corpus repeat. For byte-level BPE, texts are therefore split into segments at guaranteed
pre-tokenizer boundaries, and each worker only encodes segments that are not in its cache. The token ids are
identical to those from encoding each text whole, which is the fallback for other tokenizers.
"""

import json
import os
import re
import string
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskframe.errors import InputError
from riskframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from riskframe.sources.storage import exists, read_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Limits on the number and length of cached segments, which cap the cache at about 100 MB per worker.
MAX_CACHED_PIECES = 690_000
MAX_CACHED_PIECE_BYTES = 48
WORDS_PER_CALL = 256
# Control characters, the space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_WHITESPACE_CANDIDATE_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
_SPACE_PREFIXED_WORD_PATTERN = re.compile(b" [^" + _WHITESPACE_CANDIDATE_BYTES + b"]+")


def default_tokenizer_path() -> str:
    """Return the URI of the default byte-level BPE tokenizer in the local TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


class TextEncoder:
    """Encodes texts as token ids on executors, appending `end_id` to each. No other id is added.

    As in the library, a special token's string within a text is encoded as that token, unless `specials_as_text` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        end_id: int,
        path: str | None = None,
        specials_as_text: bool = False,
    ):
        path = path or default_tokenizer_path()
        if not exists(spark, path):
            raise InputError(f"the tokenizer file does not exist: {path}")
        if not 0 <= end_id < 1 << 32:
            raise InputError("the end id must be an unsigned 32-bit number")
        tokenizer_json = read_text(spark, path)
        config = json.loads(tokenizer_json)
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.end_id = end_id
        self.dtype = "<u2" if max(end_id + 1, len(token_lengths)) <= 1 << 16 else "<u4"
        self._specials_as_text = specials_as_text
        self._cuts_into_words = _is_plain_byte_level(
            config
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        # Workers retain broadcast values between tasks, so the loaded tokenizer and segment cache are reused.
        state = {
            "definition": tokenizer_json,
            "token_bytes": token_lengths,
            "known": {},
        }
        self._per_worker = spark.sparkContext.broadcast(state)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts are treated as empty."""
        utf8_texts = to_utf8_bytes(texts)
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in utf8_texts])
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_into_words
            else np.zeros(len(data) + 1, bool)
        )
        for start, text in zip(text_starts, utf8_texts):
            if any(token in text for token in self._added):
                is_boundary[start : start + len(text)] = False
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids = self._packed_ids(to_utf8_bytes(segments.dictionary))
        indices = segments.indices.to_numpy()
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // np.dtype(self.dtype).itemsize
        )
        lengths = token_counts[indices]
        ids = np.frombuffer(b"".join(packed_ids), self.dtype)[
            concat_ranges(lengths_to_offsets(token_counts)[indices], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_starts)]
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        cache = self._per_worker.value["known"]
        cached_ids = list(map(cache.get, segments))
        cache_misses = [
            segment for segment, ids in zip(segments, cached_ids) if ids is None
        ]
        new_entries = self._packed_words(cache_misses) if self._cuts_into_words else {}
        remaining = [segment for segment in cache_misses if segment not in new_entries]
        new_entries |= {
            segment: np.array(ids, self.dtype).tobytes()
            for segment, ids in zip(remaining, self._ids_of(remaining))
        }
        if len(cache) + len(new_entries) > MAX_CACHED_PIECES:
            # Evict the newest half, because frequent words tend to be cached first.
            for _ in range(len(cache) // 2):
                cache.popitem()
        cache.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= MAX_CACHED_PIECE_BYTES
        )
        return [
            new_entries[segment] if ids is None else ids
            for segment, ids in zip(segments, cached_ids)
        ]

    def _packed_words(self, segments: list[bytes]) -> dict[bytes, bytes]:
        """Encode space-prefixed words in concatenated batches, then split the ids per word using token byte lengths."""
        words = list(filter(_SPACE_PREFIXED_WORD_PATTERN.fullmatch, segments))
        batches = list(map(b"".join, batched(words, WORDS_PER_CALL)))
        if any(token in batch for token in self._added for batch in batches):
            return {}
        ids = np.fromiter(chain.from_iterable(self._ids_of(batches)), self.dtype)
        token_starts = lengths_to_offsets(self._per_worker.value["token_bytes"][ids])
        offsets = (
            np.searchsorted(token_starts, lengths_to_offsets(list(map(len, words))))
            * ids.itemsize
        )
        packed_ids = ids.tobytes()
        return {
            word: packed_ids[start:end]
            for word, (start, end) in zip(words, pairwise(offsets.tolist()))
        }

    def _ids_of(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer().encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _tokenizer(self) -> Tokenizer:
        state = self._per_worker.value
        if "tokenizer" not in state:
            # Spark already runs one task per core, so disable the library's own threading.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = state["tokenizer"] = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._specials_as_text
        return state["tokenizer"]


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the model is deterministic and the standard byte-level regex is its only preprocessing."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model_options = (
        config["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    return uses_regex and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or any(model_options)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex starts a new word regardless of context.

    Boundaries fall before a space not followed by whitespace, between an ASCII letter or punctuation mark
    and a newline, and between an ASCII letter and punctuation.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(code in byte_values for code in range(256))),
            bool,
        )

    is_letter = byte_mask(string.ascii_letters.encode())
    is_punctuation = byte_mask(string.punctuation.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~byte_mask(
        _WHITESPACE_CANDIDATE_BYTES
    )[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:] | (
        is_letter | is_punctuation
    )[:-1] & (data[1:] == ord("\n"))
    return is_boundary
