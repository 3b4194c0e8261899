"""A text classifier based on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented as the mean embedding of its hashed words, word bigrams and character n-grams, and a softmax
layer maps that mean to class probabilities. Case and punctuation are preserved because they help distinguish
low-quality text from prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duecast.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    sizes_to_offsets,
    row_indices,
    ranges,
)
from duecast.llm.tasks import iter_text_slices
from duecast.llm.words import Words, hash_words

# Two buckets are reserved. END_OF_TEXT occurs once per text, so its weight in the mean encodes the text's length.
END_OF_TEXT, SAME_WORD_AGAIN, FIRST_HASHED = range(3)


@dataclass(frozen=True)
class SubwordSettings:
    buckets: int = 1 << 18
    dimensions: int = 8
    character_grams: tuple[int, ...] = (3, 4)
    # Minimum number of passes over the training set. Small datasets get extra passes to reach min_updates.
    epochs: int = 2
    min_updates: int = 16_000
    learning_rate: float = 0.2
    # Each feature contributes little to the mean, so embeddings need a much higher rate than the softmax layer.
    embedding_rate: float = 200.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_classes: int,
        settings: SubwordSettings,
    ) -> SubwordModel:
        """Train with stochastic gradient descent, one text per update, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        output = rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, num_classes)
        ).astype(np.float32)
        bias = np.zeros(num_classes, np.float32)
        bags = [
            bag
            for rows in iter_text_slices(texts)
            for bag in _HashedFeatures(texts[rows], settings).bags()
        ]
        order = (
            rng.permutation(max(settings.epochs * len(bags), settings.min_updates))
            % len(bags)
            if bags
            else []
        )
        for step, text_index in enumerate(order):
            buckets, weights = bags[text_index]
            vectors = embeddings.take(buckets, axis=0)
            mean = weights @ vectors
            error = _softmax(mean @ output + bias)
            error[labels[text_index]] -= 1
            error *= 1 - step / len(order)
            # Damp the step size so that texts with few distinct features do not overshoot.
            step_size = settings.embedding_rate / (
                1 + settings.embedding_rate * (weights @ weights)
            )
            embeddings[buckets] = vectors - np.outer(
                step_size * weights, output @ error
            )
            output -= settings.learning_rate * np.outer(mean, error) / (1 + mean @ mean)
            bias -= settings.learning_rate * error
        return cls(settings, embeddings, output, bias)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities per text. The output layer is linear, so it is applied before averaging."""
        features = _HashedFeatures(texts, self.settings)
        logits = [
            features.means(bucket_scores)
            for bucket_scores in self.output.T @ self.embeddings.T
        ]
        return _softmax(np.column_stack(logits) + self.bias)


class _HashedFeatures:
    """Hashed feature buckets for a batch of texts. Subword buckets are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (mix64(hashes) % np.uint64(settings.buckets - FIRST_HASHED)).astype(
                np.int64
            ) + FIRST_HASHED

        self.words = Words.of(texts)
        vocabulary, self.places = self.words.vocabulary()
        word_hashes = hash_words(vocabulary)
        feature_groups = [
            (np.arange(len(vocabulary)), word_hashes),
            *_hash_character_ngrams(vocabulary, settings.character_grams),
        ]
        self.subword_owners = np.concatenate(
            [word_ids for word_ids, _ in feature_groups]
        )
        self.subwords = to_buckets(
            np.concatenate([hashes for _, hashes in feature_groups])
        )
        self.subword_counts = np.bincount(
            self.subword_owners, minlength=len(vocabulary)
        )

        current = word_hashes[self.places]
        previous = np.roll(current, 1)
        previous[self.words.offsets[:-1][self.words.counts > 0]] = 0
        self.pairs = np.where(
            previous == current,
            SAME_WORD_AGAIN,
            to_buckets(previous * GOLDEN_RATIO_64 + current),
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over the features of each text."""
        word_sums = np.bincount(
            self.subword_owners, values[self.subwords], len(self.subword_counts)
        )
        text_indices = row_indices(self.words.counts)
        num_texts = len(self.words.counts)
        sums = (
            np.bincount(
                text_indices, word_sums[self.places] + values[self.pairs], num_texts
            )
            + values[END_OF_TEXT]
        )
        return sums / (
            np.bincount(text_indices, self.subword_counts[self.places] + 1, num_texts)
            + 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        sorted_subwords = self.subwords[np.argsort(self.subword_owners)]
        subword_offsets = sizes_to_offsets(self.subword_counts)
        for start, end in zip(self.words.offsets, self.words.offsets[1:]):
            word_ids = self.places[start:end]
            subwords = sorted_subwords[
                ranges(subword_offsets[word_ids], self.subword_counts[word_ids])
            ]
            features = np.concatenate([subwords, self.pairs[start:end], [END_OF_TEXT]])
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _hash_character_ngrams(
    words: pa.LargeBinaryArray, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the word index and hash of every character n-gram. Spaces mark word boundaries."""
    word_bytes, offsets = from_binary(words, np.uint8)
    padded = np.insert(word_bytes, offsets, ord(" ")).tobytes().decode(errors="replace")
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_ids = np.cumsum(code_points == ord(" ")) - 1
    hashes = code_points.astype(np.uint64)
    for size in range(2, max(sizes) + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + code_points[size - 1 :]
        if size in sizes:
            starts = np.flatnonzero(word_ids[: len(hashes)] == word_ids[size - 2 : -1])
            yield word_ids[starts], hashes[starts]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
