"""Text classifier that scores overlapping word windows and takes the maximum per text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.adam import Adam
from tallyard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    merge_intervals,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
    to_struct_array,
)
from tallyard.llm.kernels.gru import (
    Weights,
    compute_gradients,
    init_weights,
    compute_logits,
)
from tallyard.llm.kernels.rule_fit import sigmoid
from tallyard.llm.kernels.words import ALPHANUMERIC, Words, chunk_texts

# Character n-grams as (length in bytes, relative position from word start (0) to word end (1)).
_NGRAM_SPECS = [(length, 0) for length in range(3, 9)] + [
    (4, 1 / 3),
    (4, 2 / 3),
    (3, 1),
    (5, 1),
]
_TABLE_BITS = 18
_WINDOW_BATCH_SIZE = 384


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 192
    stride: int = 160
    embedding: int = 8
    hidden: int = 12
    vocabulary: int = 4096
    # Minimum log-likelihood ratio for a word or n-gram to count as associated with label 1.
    evidence: float = 15.0
    common_words: int = 256
    steps: int = 300
    batch: int = 32
    rate: float = 0.02
    dropout: float = 0.2
    decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps word and n-gram hashes to embedding rows. Unknown hashes map to the all-zero row 0."""

    hashes: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Vocabulary:
        """Build the lookup table, keeping the first hash when slots collide."""
        slots, first_indices = np.unique(hashes >> 64 - _TABLE_BITS, return_index=True)
        table = np.zeros(2**_TABLE_BITS, np.min_scalar_type(len(slots)))
        table[slots] = np.arange(1, len(slots) + 1)
        return cls(np.insert(hashes[first_indices], 0, 0), table)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each hash."""
        rows = self.table.take((hashes >> 64 - _TABLE_BITS).view(np.int64))
        return rows * (self.hashes.take(rows) == hashes)


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as word ids, with the embedding rows of each word and its n-grams."""

    words: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Vocabulary) -> EncodedTexts:
        """Encode the texts, reserving word id 0 for padding short windows."""
        word_ids = []
        counts = []
        rows = [np.zeros((1 + len(_NGRAM_SPECS), 1), vocabulary.table.dtype)]
        for chunk in chunk_texts(texts):
            chunk_word_ids, chunk_counts, hashes = _hash_word_features(texts[chunk])
            word_ids.append(
                chunk_word_ids + sum(previous.shape[1] for previous in rows)
            )
            counts.append(chunk_counts)
            rows.append(vocabulary.rows(hashes))
        return cls(
            np.concatenate([*word_ids, [0]]), np.concatenate(counts), np.hstack(rows)
        )

    def windows(
        self, text_indices: np.ndarray, settings: NetworkSettings
    ) -> tuple[np.ndarray, ...]:
        """Return a column of word ids per window and the window count of each selected text."""
        positions, window_counts = self.places(text_indices, settings)
        return self.words[positions], window_counts

    def places(
        self, text_indices: np.ndarray, settings: NetworkSettings
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`windows`, but return global word positions, with -1 for padding.

        The last window is aligned to the end of the text, so every word is covered.
        """
        counts = self.counts[text_indices]
        max_starts = np.maximum(counts - settings.window, 0)
        window_counts = (-(-max_starts // settings.stride) + 1) * (counts > 0)
        text_ids = segment_ids(window_counts)
        starts = np.minimum(
            concat_ranges(0, window_counts) * settings.stride, max_starts[text_ids]
        )
        positions = starts + np.arange(settings.window)[:, None]
        positions = np.where(
            positions < counts[text_ids],
            positions + lengths_to_offsets(self.counts)[text_indices][text_ids],
            -1,
        )
        return positions, window_counts


@dataclass(frozen=True)
class WindowClassifier:
    """GRU classifier over word embeddings concatenated with summed character n-gram embeddings."""

    settings: NetworkSettings
    vocabulary: Vocabulary
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
    ) -> WindowClassifier:
        """Train on text-level labels, using each text's highest-scoring window at each step.

        Batches are class-balanced. Unless both labels occur in texts with words, the network
        stays untrained and predicts the smoothed positive rate for every window.
        """
        rng = np.random.default_rng(settings.seed)
        hashes, strengths = _select_features(texts, labels, settings)
        vocabulary = Vocabulary.of(hashes)
        weights = init_weights(2 * settings.embedding, settings.hidden, rng)
        # Give features associated with label 1 similar initial embeddings to speed up convergence.
        weights["embeddings"] = np.zeros(
            (len(vocabulary.hashes), settings.embedding), np.float32
        )
        weights["embeddings"][vocabulary.rows(hashes)] = strengths[:, None] / 4
        weights["embeddings"][0] = 0
        model = cls(settings, vocabulary, weights)
        encoded = EncodedTexts.of(texts, vocabulary)

        by_label = [
            np.flatnonzero((labels == label) & (encoded.counts > 0)) for label in (0, 1)
        ]
        if not all(map(len, by_label)):
            weights["output"][:] = 0
            weights["output_bias"][:] = np.log(
                (len(by_label[1]) + 1) / (len(by_label[0]) + 1)
            )
            return model
        optimiser = Adam(weights, settings.rate)
        for step in range(settings.steps):
            optimiser.rate = settings.rate * min(1, 2 - 2 * step / settings.steps)
            batch = np.concatenate(
                [rng.choice(indices, settings.batch // 2) for indices in by_label]
            )
            optimiser.step(model._gradients(encoded, batch, labels[batch], rng))
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 for a text without words."""
        return self._judged(texts)[0]

    def passages(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's ``score`` and merged ``spans`` of windows that reach ``threshold``."""
        scores, window_probs, positions = self._judged(texts)
        positions = positions[:, window_probs >= threshold]
        spans = Words.of(texts, ALPHANUMERIC).spans(
            *merge_intervals(positions[0], positions.max(axis=0) + 1)
        )
        return to_struct_array(score=scores, spans=spans)

    def _judged(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text probabilities, window probabilities and each window's word positions."""
        encoded = EncodedTexts.of(texts, self.vocabulary)
        positions, window_counts = encoded.places(np.arange(len(texts)), self.settings)
        scores = np.zeros(len(texts))
        vectors = self._embedded(encoded.rows)
        window_probs = sigmoid(
            self._logits(vectors, encoded.words[positions]).astype(float)
        )
        np.maximum.at(scores, segment_ids(window_counts), window_probs)
        return scores, window_probs, positions

    def _embedded(self, rows: np.ndarray) -> np.ndarray:
        embeddings = self.weights["embeddings"]
        ngram_sum = sum(embeddings.take(ngram_rows, axis=0) for ngram_rows in rows[1:])
        return np.concatenate([embeddings.take(rows[0], axis=0), ngram_sum], axis=-1)

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.zeros(windows.shape[1], np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
            inputs = vectors.take(batch, axis=0).mT
            logits[start : start + _WINDOW_BATCH_SIZE] = compute_logits(
                self.weights, inputs, batch > 0
            )
        return logits

    def _gradients(
        self,
        encoded: EncodedTexts,
        batch: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        windows, window_counts = encoded.windows(batch, self.settings)
        word_ids, local_ids = np.unique(np.append(0, windows), return_inverse=True)
        vectors = self._embedded(encoded.rows[:, word_ids])
        scores = self._logits(vectors, local_ids[1:].reshape(windows.shape))
        top_windows = windows[
            :,
            np.lexsort([scores, segment_ids(window_counts)])[
                window_counts.cumsum() - 1
            ],
        ]

        rows = encoded.rows[:, top_windows]
        rows *= rng.random(rows.shape, np.float32) >= self.settings.dropout
        grads, d_inputs = compute_gradients(
            self.weights,
            self._embedded(rows).mT,
            top_windows > 0,
            lambda logits: (sigmoid(logits) - labels) / len(labels),
        )
        slot, step, window = np.nonzero(rows)
        split_grads = d_inputs[step, :, window].reshape(
            len(slot), 2, self.settings.embedding
        )
        grads["embeddings"] = (
            self.settings.decay / len(encoded.counts) * self.weights["embeddings"]
        )
        feature_grads = split_grads[np.arange(len(slot)), np.minimum(slot, 1)]
        np.add.at(grads["embeddings"], rows[slot, step, window], feature_grads)
        return grads


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids, word counts per text, and a column of feature hashes per distinct word."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.zeros(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    lengths = (words.ends - words.starts)[representatives]

    sizes, relative_positions = (
        np.array(column)[:, None] for column in zip(*_NGRAM_SPECS)
    )
    max_offsets = np.maximum(lengths - sizes, 0)
    ngrams = words.packed(
        starts + (max_offsets * relative_positions).astype(np.int64),
        lengths - max_offsets,
    )
    salts = (
        np.arange(1, len(_NGRAM_SPECS) + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    return (
        word_ids,
        words.counts,
        np.vstack([encoded.dictionary.to_numpy(), mix64(ngrams + salts)]),
    )


def _select_features(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and strengths of features predictive of label 1, then of the most frequent."""
    positives = texts.filter(labels == 1)
    negatives = texts.filter(labels == 0)
    hashes = np.zeros(0, np.uint64)
    pos_counts = np.zeros(0)
    for chunk_hashes, counts in _iter_document_frequencies(positives):
        hashes, inverse = np.unique(
            np.append(hashes, chunk_hashes), return_inverse=True
        )
        pos_counts = np.bincount(inverse, np.append(pos_counts, counts))
    hashes = hashes[pos_counts > 1]
    pos_counts = pos_counts[pos_counts > 1]
    neg_counts = np.zeros(len(hashes))
    for chunk_hashes, counts in _iter_document_frequencies(negatives):
        _, feature_indices, chunk_indices = np.intersect1d(
            hashes, chunk_hashes, True, return_indices=True
        )
        neg_counts[feature_indices] += counts[chunk_indices]

    # G-test on the contingency table of text counts by label and feature presence.
    observed = np.array(
        [
            [pos_counts, len(positives) - pos_counts],
            [neg_counts, len(negatives) - neg_counts],
        ]
    )
    expected = observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / len(texts)
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    precision = pos_counts / (pos_counts + neg_counts + 2)
    predictive = np.flatnonzero(
        (pos_counts > expected[0, 0]) & (g_statistic >= settings.evidence)
    )
    predictive = predictive[
        np.argsort(-g_statistic[predictive], kind="stable")[: settings.vocabulary]
    ]
    common = np.argsort(-pos_counts - neg_counts, kind="stable")[
        : settings.common_words
    ]
    common = np.setdiff1d(common, predictive)
    return hashes[np.append(predictive, common)], np.append(
        precision[predictive] ** 2, 0 * common
    )


def _iter_document_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature hashes and their document frequencies for each chunk of texts."""
    for chunk in chunk_texts(texts):
        word_ids, counts, hashes = _hash_word_features(texts[chunk])
        ids_by_text = map(np.unique, np.split(word_ids, counts.cumsum()))
        hashes_by_text = [np.sort(hashes[:, ids], axis=None) for ids in ids_by_text]
        yield np.unique(
            np.concatenate([h[find_runs(h)[0]] for h in hashes_by_text]),
            return_counts=True,
        )
