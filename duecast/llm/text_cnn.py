"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling.

Max pooling lets a single abusive phrase determine the prediction regardless of text length. It also turns every hash
collision with an abusive word into a false positive. Words are therefore hashed into a very large space, and only
buckets seen in training are stored; all others map to the zero vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecast.llm.arrays import sizes_to_offsets, row_indices, ranges, run_start_mask
from duecast.llm.tasks import iter_text_slices
from duecast.llm.words import Words, hash_words

BLANK = 0
POOLED_AT_ONCE = 32_768


@dataclass(frozen=True)
class CnnSettings:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_documents: int = 3
    updates: int = 500
    batch_documents: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    # Cost of a false negative relative to a false positive. Scores are shifted so that 0.5 is the optimal threshold.
    miss_cost: float = 8.0
    seed: int = 0


class TextCnn:
    def __init__(self, buckets: np.ndarray, settings: CnnSettings):
        rng = np.random.default_rng(settings.seed)
        self.settings = settings
        self.buckets = buckets
        self.reach = max(settings.widths)
        self.embeddings = 0.01 * rng.standard_normal(
            (len(buckets) + 1, settings.dimensions), np.float32
        )
        self.embeddings[BLANK] = 0
        # All filters share one matrix, with narrower filters zero-padded to the maximum width.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.within_width = (
            np.arange(self.reach * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.filters = (
            rng.normal(0, 0.2, self.within_width.shape) * self.within_width
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @classmethod
    def fit(
        cls, texts: pa.Array, is_positive: np.ndarray, settings: CnnSettings
    ) -> TextCnn:
        """Minimize log loss on class-balanced mini-batches, then correct the output bias for the true class prior.

        Max pooling propagates gradients only to the selected words, so training from a random initialization rarely
        finds the few predictive ones. The first embedding dimension is therefore initialized to each word's log odds.
        """
        buckets, log_odds = _bucket_log_odds(texts, is_positive, settings.min_documents)
        model = cls(buckets, settings)
        model.embeddings[1:, 0] = log_odds
        encoded = (model._encode(texts[rows]) for rows in iter_text_slices(texts))
        documents = [
            document
            for token_ids, offsets in encoded
            for document in np.split(token_ids, offsets[1:])[:-1]
        ]
        if class_indices := [
            np.flatnonzero(is_positive == label) for label in np.unique(is_positive)
        ]:
            model._descend(documents, is_positive, class_indices)
        model.output_bias += np.log(_smoothed_odds(is_positive) * settings.miss_cost)
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        token_ids, offsets = self._encode(texts)
        pooled = np.zeros((len(self.output), len(texts)), np.float32)
        text_indices = row_indices(np.diff(offsets))
        for start in range(0, len(token_ids), POOLED_AT_ONCE):
            positions = np.arange(start, min(start + POOLED_AT_ONCE, len(token_ids)))
            text_starts = np.flatnonzero(run_start_mask(text_indices[positions]))
            chunk_max = np.maximum.reduceat(
                self._convolve(self._windows(token_ids, positions)), text_starts, axis=1
            )
            pooled[:, text_indices[start + text_starts]] = np.maximum(
                pooled[:, text_indices[start + text_starts]], chunk_max
            )
        return _sigmoid(self.output.astype(np.float64) @ pooled + self.output_bias)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices and text offsets. Each text is padded on both sides so no filter spans two texts."""
        words = Words.as_read(texts)
        vocabulary, word_ids = words.vocabulary()
        bucket_indices = pc.index_in(
            pa.array(_hash_to_buckets(vocabulary)), value_set=pa.array(self.buckets)
        )
        offsets = sizes_to_offsets(words.counts + 2 * self.reach)
        token_ids = np.full(offsets[-1], BLANK, np.int32)
        token_ids[ranges(offsets[:-1] + self.reach, words.counts)] = (
            pc.fill_null(bucket_indices, -1).to_numpy() + 1
        )[word_ids]
        return token_ids, offsets

    def _windows(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return rows.take(positions[..., None] + np.arange(self.reach), mode="clip")

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(windows, axis=0).reshape(*windows.shape[:-1], -1)

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ self._inputs(windows).T + self.filter_bias[:, None]

    def _descend(
        self,
        documents: list[np.ndarray],
        is_positive: np.ndarray,
        class_indices: list[np.ndarray],
    ) -> None:
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        params = [self.filters, self.filter_bias, self.output, self.output_bias]
        mean_squares = [np.zeros_like(param) for param in params]
        for step in range(settings.updates):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_documents // len(class_indices))
                    for indices in class_indices
                ]
            )
            gradients, windows, grad_inputs = self.gradients(
                [documents[i] for i in batch], is_positive[batch]
            )
            decay = 1 - step / settings.updates
            for param, gradient, mean_square in zip(params, gradients, mean_squares):
                mean_square += (gradient**2 - mean_square) / min(step + 1, 100)
                param -= (
                    settings.learning_rate
                    * decay
                    * gradient
                    / (np.sqrt(mean_square) + 1e-4)
                )
            np.subtract.at(
                self.embeddings, windows, settings.embedding_rate * decay * grad_inputs
            )
            self.embeddings[BLANK] = 0

    def gradients(
        self, documents: list[np.ndarray], is_positive: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss.

        Returns the gradients of the four dense parameters, the embedding indices of the windows selected by max
        pooling, and the gradients of those embeddings.
        """
        token_ids = np.concatenate(documents)
        offsets = sizes_to_offsets([len(document) for document in documents])
        feature_maps = self._convolve(
            self._windows(token_ids, np.arange(len(token_ids)))
        )
        max_positions = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        pooled = np.maximum(feature_maps[np.arange(len(self.output)), max_positions], 0)
        error = (_sigmoid(pooled @ self.output + self.output_bias) - is_positive) / len(
            documents
        )

        grad_pooled = np.outer(error, self.output) * (pooled > 0)
        windows = self._windows(token_ids, max_positions)
        grad_filters = (
            np.einsum("df,dfi->fi", grad_pooled, self._inputs(windows))
            * self.within_width
        )
        grad_inputs = (grad_pooled[..., None] * self.filters).reshape(
            *windows.shape, -1
        )
        return (
            [
                grad_filters,
                grad_pooled.sum(axis=0),
                error @ pooled,
                error.sum(keepdims=True),
            ],
            windows,
            grad_inputs,
        )


def _hash_to_buckets(words: pa.LargeBinaryArray) -> np.ndarray:
    return hash_words(words).astype(np.uint32)


def _bucket_log_odds(
    texts: pa.Array, is_positive: np.ndarray, min_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in at least ``min_documents`` texts and their log odds ratios, clipped at zero."""
    all_buckets, positive_buckets = [], []
    for rows in iter_text_slices(texts):
        words = Words.as_read(texts[rows])
        vocabulary, word_ids = words.vocabulary()
        pairs = np.sort(
            row_indices(words.counts) << 32 | _hash_to_buckets(vocabulary)[word_ids]
        )
        pairs = pairs[run_start_mask(pairs)]
        all_buckets.append(pairs.astype(np.uint32))
        positive_buckets.append(all_buckets[-1][is_positive[rows][pairs >> 32]])
    buckets, doc_freq = np.unique(np.concatenate(all_buckets), return_counts=True)
    pos_freq = np.bincount(
        np.searchsorted(buckets, np.concatenate(positive_buckets)),
        minlength=len(buckets),
    )
    # Smooth counts towards the base rate, and subtract one standard error to discount noisy estimates for rare words.
    log_odds = (
        np.log(
            (pos_freq + 1) / ((doc_freq - pos_freq) * _smoothed_odds(is_positive) + 1)
        )
        - (pos_freq + 1) ** -0.5
    )
    return buckets[doc_freq >= min_documents], np.maximum(
        log_odds[doc_freq >= min_documents], 0
    )


def _smoothed_odds(is_positive: np.ndarray) -> float:
    return (is_positive.sum() + 1) / ((~is_positive).sum() + 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
