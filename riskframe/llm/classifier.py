"""Training and inference for a recurrent classifier that scores a text by its highest-scoring sliding window.

Labels apply to whole texts but often depend on only a few words. Training therefore alternates between selecting
each text's highest-scoring window and fitting the network to those windows (multiple-instance learning). As a
warm start, the first dimension of each embedding is initialized from the word's or n-gram's label log odds ratio.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskframe.config import SEED
from riskframe.errors import InputError
from riskframe.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
)
from riskframe.llm.embeddings import Spellings, bucket_indices
from riskframe.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from riskframe.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    RollingHashes,
    Words,
    build_translation_table,
)

WINDOW_BATCH_SIZE = 512
WORD_BATCH_SIZE = 1 << 15
PADDING = -1
# Shingle size in words. Texts with the same MinHash are near-duplicates and are counted once in training.
COPY_RUN_WORDS = 5
# Words and n-grams with a lower document frequency in the training set get no dedicated embedding.
MIN_DOC_FREQUENCY = 3
# An n-gram counts once per distinct word containing it, up to this cap per text: several words are stronger evidence.
MAX_WORDS_PER_TEXT = 2
_ALPHABET = build_translation_table(ASCII_NON_ALPHANUMERIC, lower_case=True)


@dataclass(frozen=True)
class ClassifierSettings:
    """Network architecture and training hyperparameters.

    `word_dropout` masks whole-word embeddings during training, so the model learns to rely on character n-grams.
    `input_noise` adds Gaussian noise to training inputs, so the model cannot memorize texts by their rare words.
    `label_noise` is the probability that a text is labelled positive with no supporting evidence in its content.
    """

    window_words: int = 24
    stride_words: int = 18
    table_bits: int = 19
    embedding_size: int = 3
    hidden_size: int = 8
    n_passes: int = 3
    steps_per_pass: int = 100
    batch_size: int = 64
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.3
    input_noise: float = 0.2
    label_noise: float = 0.05
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.stride_words <= self.window_words:
            raise InputError(
                "windows must advance by at least one word, and leave no gaps"
            )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows that cover texts encoded as word IDs. Each text's last window is aligned to its end."""

    numbers: np.ndarray
    firsts: np.ndarray
    begins: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def over(
        cls,
        word_ids: np.ndarray,
        text_offsets: np.ndarray,
        settings: ClassifierSettings,
    ) -> "_Windows":
        word_counts = np.diff(text_offsets)
        stride = settings.stride_words
        max_shift = np.maximum(word_counts - settings.window_words, 0)
        n_windows = (max_shift + stride - 1) // stride + (word_counts > 0)
        shifts = np.minimum(
            stride * concat_ranges(np.zeros_like(word_counts), n_windows),
            np.repeat(max_shift, n_windows),
        )
        starts = np.repeat(text_offsets[:-1], n_windows) + shifts
        return cls(
            word_ids,
            text_offsets,
            starts,
            lengths_to_offsets(n_windows),
            settings.window_words,
        )

    def words(self, window_indices: slice | np.ndarray) -> np.ndarray:
        """Return the padded word IDs of the selected windows, one window per column."""
        starts = self.begins[window_indices]
        positions = starts + np.arange(self.width)[:, None]
        text_ends = self.firsts[np.searchsorted(self.firsts, starts, "right")]
        return np.where(
            positions < text_ends, self.numbers.take(positions, mode="clip"), PADDING
        )

    def scored(self, score_fn) -> np.ndarray:
        """Apply `score_fn` to the word IDs of all windows in batches of at most `WINDOW_BATCH_SIZE`."""
        scores = np.empty(len(self.begins), np.float32)
        for start in range(0, len(scores), WINDOW_BATCH_SIZE):
            scores[start : start + WINDOW_BATCH_SIZE] = score_fn(
                self.words(slice(start, start + WINDOW_BATCH_SIZE))
            )
        return scores

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that contains words."""
        return np.lexsort((scores, offsets_to_parent_indices(self.offsets)))[
            np.unique(self.offsets)[1:] - 1
        ]


@dataclass(frozen=True)
class WindowClassifier:
    """An embedding `table`, its hash `tags` and the network `weights`. Their size depends only on the settings."""

    settings: ClassifierSettings
    tags: np.ndarray
    table: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        base_rate: float,
        settings: ClassifierSettings,
    ) -> "WindowClassifier":
        """Train on texts labelled 0 or 1, for a corpus whose positive class rate is `base_rate`.

        Unless both classes are present, training is skipped and the model predicts the base rate.
        """
        rng = np.random.default_rng(settings.seed)
        tags = np.zeros(1 << settings.table_bits, np.uint32)
        table = 0.01 * rng.standard_normal(
            (settings.embedding_size, len(tags) + 1), np.float32
        )
        model = cls(
            settings,
            tags,
            table,
            init_weights(2 * settings.embedding_size, settings.hidden_size, rng),
        )
        unique_indices = _deduplicate_texts(texts)
        if len(np.unique(labels[unique_indices])) == 2:
            model._train(texts.take(unique_indices), labels[unique_indices], rng)
        else:
            model.weights["output"][:] = 0
        # Training batches are class-balanced, so shift the bias to restore the corpus prior.
        base_rate = np.clip(base_rate, 1e-6, 1 - 1e-6)
        model.weights["output_bias"] += np.log(base_rate / (1 - base_rate))
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum positive class probability over its windows, or 0 if it has no words."""
        words = Words.of(texts, _ALPHABET)
        word_ids, vocabulary = words.numbered()
        windows = _Windows.over(word_ids, words.firsts, self.settings)
        logits = self._logits(windows, Spellings.of(vocabulary).looked_up(self.tags))
        scores = np.zeros(len(texts))
        scores[words.counts > 0] = sigmoid(
            logits[windows.worst(logits)].astype(np.float64)
        )
        return scores

    def _logits(self, windows: _Windows, subwords: Spellings) -> np.ndarray:
        vectors = subwords.vectors(self.table)
        return windows.scored(
            lambda ids: forward(
                self.weights, _lookup_embeddings(vectors, ids), ids != PADDING
            )[0]
        )

    def _train(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        settings = self.settings
        windows, subwords = _index_corpus(texts, settings)
        self._fill_table(*_doc_frequencies_by_label(windows, subwords, labels))
        subwords = subwords.looked_up(self.tags)
        word_scores = subwords.vectors(self.table[:1]).max(axis=0)
        initial_scores = windows.scored(lambda ids: word_scores[ids].max(axis=0))
        optimizer = Adam(self.weights, settings.learning_rate)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for pass_index in range(settings.n_passes):
            top_windows = windows.worst(
                self._logits(windows, subwords) if pass_index else initial_scores
            )
            for _ in range(settings.steps_per_pass):
                batch = np.concatenate(
                    [
                        rng.choice(indices, settings.batch_size // 2)
                        for indices in class_indices
                    ]
                )
                word_ids = windows.words(top_windows[batch])
                # Augment a few negative windows by repeating words, so repetition alone does not raise the score.
                repeat_indices = np.arange(len(word_ids)) // rng.integers(
                    1, len(word_ids) + 1
                )
                word_ids[:, : len(batch) // 16] = word_ids[
                    repeat_indices, : len(batch) // 16
                ]
                self._step(optimizer, subwords, word_ids, labels[batch], rng)

    def _fill_table(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Assign words and n-grams to hash buckets, resolving collisions by highest log odds ratio, then frequency."""
        log_odds = _significant_log_odds_ratios(counts)
        totals = counts.sum(axis=0)
        frequent = np.flatnonzero(totals >= MIN_DOC_FREQUENCY)
        by_priority = frequent[
            np.lexsort((-totals[frequent], -log_odds[frequent].round(1)))
        ]
        buckets, first_indices = np.unique(
            bucket_indices(hashes[by_priority], self.tags), return_index=True
        )
        self.tags[buckets] = hashes[by_priority[first_indices]]
        self.table[0, buckets] += log_odds[by_priority[first_indices]]

    def _step(
        self,
        optimizer: Adam,
        subwords: Spellings,
        word_ids: np.ndarray,
        labels: np.ndarray,
        rng,
    ) -> None:
        settings = self.settings
        mask = word_ids != PADDING
        unique_ids = np.unique(word_ids[mask])
        subwords, word_ids = subwords.take(unique_ids), np.where(
            mask, np.searchsorted(unique_ids, word_ids), len(unique_ids)
        )
        vectors = subwords.vectors(self.table)
        inputs = _lookup_embeddings(vectors, word_ids)
        dropout_mask = np.ones_like(inputs)
        dropout_mask[:, : settings.embedding_size] = (
            rng.random(len(labels)) >= settings.word_dropout
        )
        input_noise = settings.input_noise * rng.standard_normal(
            inputs.shape, np.float32
        )
        logits, backward = forward(
            self.weights, inputs * dropout_mask + input_noise, mask
        )

        probs = sigmoid(logits)
        label_noise = settings.label_noise
        posterior = (
            (1 - label_noise)
            * probs
            / (label_noise + (1 - label_noise) * probs + 1e-12)
        )
        weight_grads, input_grads = backward(
            np.where(labels == 1, posterior * (probs - 1), probs) / len(labels)
        )
        optimizer.step(weight_grads)
        feature_grads = (input_grads * dropout_mask).swapaxes(0, 1)
        vector_grads = np.stack(
            [
                np.bincount(word_ids.ravel(), grad.ravel(), len(unique_ids) + 1)
                for grad in feature_grads
            ]
        )
        subwords.descend(
            self.table,
            vectors,
            (settings.embedding_rate * vector_grads).astype(np.float32),
        )


def _lookup_embeddings(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return vectors.take(word_ids, axis=1).swapaxes(0, 1)


def _deduplicate_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that contain words, keeping the first of each group of near-duplicates.

    Near-duplicates would make every word of the repeated text appear predictive of its label.
    """
    first_index_by_signature = {}
    for chunk_slice in iter_chunk_slices(texts):
        words = Words.of(texts[chunk_slice], _ALPHABET)
        starts, widths, n_shingles = words.windows(COPY_RUN_WORDS)
        text_indices = np.flatnonzero(n_shingles)
        min_hashes = np.minimum.reduceat(
            RollingHashes(words).at(starts, widths),
            lengths_to_offsets(n_shingles)[text_indices],
        )
        for text_index, signature in zip(text_indices.tolist(), min_hashes.tolist()):
            first_index_by_signature.setdefault(
                signature, chunk_slice.start + text_index
            )
    return np.array(list(first_index_by_signature.values()), np.int64)


def _index_corpus(
    texts: pa.Array, settings: ClassifierSettings
) -> tuple[_Windows, Spellings]:
    """Encode all texts with a shared vocabulary, one chunk at a time, and return the windows and subword hashes."""
    encoded_chunks, word_counts = [], []
    for chunk_slice in iter_chunk_slices(texts):
        words = Words.of(texts[chunk_slice], _ALPHABET)
        encoded_chunks.append(pa.DictionaryArray.from_arrays(*words.numbered()))
        word_counts.append(words.counts)
    corpus = pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
    starts = range(0, len(corpus.dictionary), WORD_BATCH_SIZE)
    batches = [
        Spellings.of(corpus.dictionary.slice(start, WORD_BATCH_SIZE))
        for start in starts
    ]
    word_hashes, ngram_hashes, n_ngrams = map(
        np.concatenate, zip(*((b.whole, b.grams, np.diff(b.offsets)) for b in batches))
    )
    windows = _Windows.over(
        corpus.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(word_counts)),
        settings,
    )
    return windows, Spellings(word_hashes, ngram_hashes, lengths_to_offsets(n_ngrams))


def _doc_frequencies_by_label(
    windows: _Windows, subwords: Spellings, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word and n-gram hashes and their counts per label, capped at `MAX_WORDS_PER_TEXT` per text."""
    encoded = pa.array(
        np.concatenate([subwords.whole, subwords.grams])
    ).dictionary_encode()
    encoded_subwords = Spellings(
        *np.split(encoded.indices.to_numpy(), [len(subwords.whole)]), subwords.offsets
    )
    counts = np.zeros((2, len(encoded.dictionary)), np.float32)
    for label, (start, end) in zip(labels, pairwise(windows.firsts)):
        text_subwords = encoded_subwords.take(np.unique(windows.numbers[start:end]))
        feature_ids, n_words = np.unique(
            np.concatenate([text_subwords.whole, text_subwords.grams]),
            return_counts=True,
        )
        counts[label][feature_ids] += np.minimum(n_words, MAX_WORDS_PER_TEXT)
    return encoded.dictionary.to_numpy(), counts


def _significant_log_odds_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the positive class log odds ratio of each word or n-gram, weighted by statistical significance.

    A likelihood-ratio test, corrected for multiple comparisons, shrinks insignificant ratios toward zero.
    """
    base_rate = counts[1].sum() / counts.sum()
    candidates = np.flatnonzero(
        (counts[1] > 1) & (counts[1] * (1 - base_rate) > counts[0] * base_rate)
    )
    n_neg, n_pos = counts[:, candidates]
    pos_rate = n_pos / (n_pos + n_neg)
    log_likelihood_ratio = n_pos * np.log(pos_rate / base_rate) + n_neg * np.log(
        np.maximum(1 - pos_rate, 1e-9) / (1 - base_rate)
    )
    log_odds_ratio = np.log((n_pos / base_rate + 2) / (n_neg / (1 - base_rate) + 2))
    scores = np.zeros(counts.shape[1], np.float32)
    scores[candidates] = log_odds_ratio * sigmoid(
        log_likelihood_ratio - np.log1p(len(candidates))
    )
    return scores / max(1.0, scores.max() / 2)
