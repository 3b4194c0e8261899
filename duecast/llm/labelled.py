"""Label aggregation and bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, crc32, octet_length

from duecast.functions.hashing import uniform
from duecast.llm.arrays import GOLDEN_RATIO_64, mix64, row_indices
from duecast.llm.tasks import iter_text_slices, materialize, select_texts
from duecast.llm.words import Words

BANDS, HASHES_PER_BAND = 4, 2


class SampleBounds(NamedTuple):
    """Limits on the document count and total UTF-8 bytes of full text held in memory for training."""

    documents: int
    text_bytes: int


class Sample(NamedTuple):
    texts: pa.ChunkedArray
    labels: np.ndarray

    def thinned(self) -> Sample:
        """Drop near-duplicates with the same label, so rare words in a heavily duplicated text do not look predictive."""
        signatures = (
            np.hstack(
                [
                    _minhash_signatures(self.texts[rows])
                    for rows in iter_text_slices(self.texts)
                ]
            )
            + self.labels
        )
        first_indices = (np.unique(band, return_index=True)[1] for band in signatures)
        keep_mask = np.isin(
            np.arange(len(self.labels)), reduce(np.intersect1d, first_indices)
        )
        return Sample(self.texts.filter(keep_mask), self.labels[keep_mask])


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def aggregate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return (doc_id, label), true if any row for the id has a 1 in ``label_column``. Null labels are ignored."""
    return (
        labels.where(col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col(label_column) == 1).alias("label"))
    )


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> Sample:
    """Sample documents labelled by ``aggregate_labels``, in order of their id's hash, until a bound is reached.

    If an id has several texts, the lexicographically smallest is used. Texts over a tenth of the byte limit are skipped.
    """
    texts = select_texts(documents)
    sample_key = uniform("doc_id", "sample")
    labelled = materialize(
        labels.join(texts.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sort_keys = [sample_key, "doc_id"]
    # Prefilter with a generous margin; otherwise every partition would send a full-size sample to the global limit.
    candidates = labelled.where(
        sample_key * labelled.count() < 2 * bounds.documents + 100
    )
    sampled_labels = candidates.orderBy(*sort_keys).limit(bounds.documents)
    texts = texts.where(octet_length("text") <= bounds.text_bytes // 10).join(
        broadcast(sampled_labels), "doc_id"
    )
    sampled_rows = materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "sample"
    )

    running_totals = sampled_rows.select(
        "doc_id",
        F.sum(octet_length("text")).over(Window.orderBy(*sort_keys)).alias("so_far"),
    )
    within_limit = running_totals.where(col("so_far") <= bounds.text_bytes)
    sample = (
        sampled_rows.join(broadcast(within_limit), "doc_id").orderBy("doc_id").toArrow()
    )
    return Sample(sample["text"], sample["label"].to_numpy().astype(bool))


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return a (bands, texts) array of word-bigram MinHashes summed per band. Similar texts tend to match in a band."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    text_indices = row_indices(words.counts)
    bigram_hashes = word_hashes.copy()
    starts = words.window_starts(2)
    bigram_hashes[starts] += word_hashes[starts + 1] * GOLDEN_RATIO_64
    min_hashes = np.full(
        (BANDS * HASHES_PER_BAND, len(texts)), np.iinfo(np.uint64).max, np.uint64
    )
    for seed, row in enumerate(min_hashes):
        np.minimum.at(row, text_indices, mix64(bigram_hashes + np.uint64(seed)))
    return min_hashes.reshape(BANDS, HASHES_PER_BAND, len(texts)).sum(axis=1)
