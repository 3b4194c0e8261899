"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into ``d + 2`` blocks, two fingerprints that differ in at most ``d`` bits match on at least two blocks.
Distinct fingerprints are therefore bucketed by every pair of blocks, and candidates in the same bucket are verified
by Hamming distance. Oversized buckets are split rather than truncated: their unmasked bits are divided into ``d + 1``
blocks, at least one of which near-duplicates share. Each bucket emits only enough edges to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    size,
    struct,
)

from duecast.functions.aggregates import row_count
from duecast.llm.arrays import row_indices, ranges
from duecast.llm.components import EDGES_SCHEMA, connected_components, contract_to_stars
from duecast.llm.rows import ROW_KEY, filter_by_decisions, row_key
from duecast.llm.tasks import HOT_COPIES, materialize, text_udf, select_texts
from duecast.llm.words import Words
from duecast.operators.joins import Lookup, salted_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_BUCKET_ROWS = 512
VERIFY_BATCH_SIZE = 8_192
BUCKET_KEYS = ["mask", "block"]


def simhash(text: Column | str, shingle: int) -> Column:
    """Compute a text's 64-bit fingerprint by a per-bit majority vote over the XXH64 hashes of its word shingles.

    ASCII letters are lowercased, and a tied vote gives 0. A text with fewer than ``shingle`` words is treated as a
    single shingle; a text with no words has fingerprint zero.
    """
    return text_udf(
        lambda texts: _compute_fingerprints(Words.of(texts, lower=True), shingle),
        "bigint",
    )(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle: int,
    max_distance: int,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, row_key) for every row.

    ``component_id`` is the smallest doc_id reachable through edges of Hamming distance at most ``max_distance``.
    Null, empty and blank texts have fingerprint zero and are clustered like any other text. Components are assigned
    by fingerprint, so rows with the same doc_id may belong to different components. A row with a null doc_id adds no
    edges: it takes the component of the documents with an identical fingerprint, or null if there are none.
    """
    fingerprints = select_texts(documents).select(
        "doc_id", simhash("text", shingle).alias("fingerprint"), row_key()
    )
    clustered = cluster_fingerprints(
        materialize(fingerprints, "fingerprints"), max_distance, max_bucket_rows
    )
    return clustered.select("doc_id", "fingerprint", "component_id", ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component, preserving all columns.

    If several rows share that doc_id, one is kept per fingerprint. Rows without a component are also kept.
    """
    clustered = find_near_duplicates(documents, shingle, max_distance).where(
        col("component_id").isNotNull()
    )
    return filter_by_decisions(
        documents, _select_representatives(materialize(clustered, "components"))
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint) rows. ``max_bucket_rows`` affects only performance."""
    nodes = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .where(col("node").isNotNull())
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    members = collect_list(struct("node", "fingerprint")).alias("members")
    buckets = (
        _build_bounded_buckets(nodes, max_distance, max_bucket_rows)
        .groupBy(*BUCKET_KEYS)
        .agg(members)
    )
    candidates = buckets.where(size("members") > 1).select("members")
    edges = candidates.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance), EDGES_SCHEMA
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("parent", "node").alias("component_id")
    )
    return salted_join(fingerprints, components, ["fingerprint"], hot_rows=HOT_COPIES)


def _select_representatives(clustered: DataFrame) -> DataFrame:
    """Return (row_key, kept) for rows with duplicates. Ties are broken by aggregation to avoid skew on hot ids."""
    is_root = col("doc_id").eqNullSafe(col("component_id"))
    tie_keys = ["doc_id", "fingerprint"]
    roots = (
        clustered.where(is_root)
        .groupBy(*tie_keys)
        .agg(F.min(ROW_KEY).alias(ROW_KEY), row_count().alias("rows"))
    )
    tie_winners = Lookup.of(roots.where(col("rows") > 1))
    duplicates = clustered.where(~is_root).unionByName(
        tie_winners.attach_to(clustered, tie_keys, "left_semi")
    )
    return duplicates.select(ROW_KEY, lit(False).alias("kept")).union(
        tie_winners.rows.select(ROW_KEY, lit(True))
    )


def _compute_fingerprints(words: Words, shingle: int) -> pa.Array:
    widths = np.minimum(words.counts, shingle)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = row_indices(counts)
    shingles = words.phrases(ranges(words.offsets[:-1], counts), widths[text_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(text_indices),
    )
    # Building a histogram per byte and deriving bit counts from it takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    votes = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _build_bounded_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return (node, fingerprint, mask, block) rows such that every near-duplicate pair shares a size-bounded bucket."""
    masks = [
        a | b for a, b in combinations(_split_unmasked_bits(0, max_distance + 2), 2)
    ]
    pending = _assign_buckets(nodes, _mask_array(masks))
    bounded = pending.limit(0)
    # A bucket with at most max_distance unmasked bits cannot be split, but it also cannot exceed this size.
    size_limit = max(max_bucket_rows, 2**max_distance)
    while True:
        oversized = Lookup.of(
            pending.groupBy(*BUCKET_KEYS)
            .agg(row_count().alias("rows"))
            .where(col("rows") > size_limit)
            .drop("rows")
        )
        if not (
            masks := [
                mask for [mask] in oversized.rows.select("mask").distinct().collect()
            ]
        ):
            return bounded.unionByName(pending)
        bounded = bounded.unionByName(
            oversized.attach_to(pending, BUCKET_KEYS, "left_anti")
        )
        splits = [
            _mask_array(
                [mask | block for block in _split_unmasked_bits(mask, max_distance + 1)]
            )
            for mask in masks
        ]
        child_masks = map_from_arrays(_mask_array(masks), array(*splits))[col("mask")]
        pending = materialize(
            _assign_buckets(
                oversized.attach_to(pending, BUCKET_KEYS, "left_semi"), child_masks
            ).distinct(),
            "buckets",
        )


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    exploded = nodes.select("node", "fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))


def _split_unmasked_bits(mask: int, num_blocks: int) -> list[int]:
    """Distribute the bits not set in ``mask`` round-robin across ``num_blocks`` signed 64-bit masks."""
    unmasked_bits = [
        bit
        for bit in (1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)).tolist()
        if not mask & bit
    ]
    return [sum(unmasked_bits[offset::num_blocks]) for offset in range(num_blocks)]


def _mask_array(masks: list[int]) -> Column:
    return array(*[lit(mask).cast("bigint") for mask in masks])


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["members"].offsets.to_numpy()
        chunk_starts = np.unique(offsets[:-1] // VERIFY_BATCH_SIZE, return_index=True)[
            1
        ].tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield _compare_bucket_members(batch["members"][start:end], max_distance)


def _compare_bucket_members(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket, with one vectorized pass per offset between members."""
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten()
    nodes = members.field("node").to_numpy()
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    max_offsets = np.repeat(sizes, sizes) - 1 - ranges(0, sizes)
    active = np.arange(len(nodes))
    left = []
    right = []
    for offset in range(1, sizes.max()):
        active = active[max_offsets[active] >= offset]
        matches = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
            <= max_distance
        ]
        left.append(nodes[matches])
        right.append(nodes[matches + offset])
    return contract_to_stars(np.concatenate(left), np.concatenate(right))
