"""Exact substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned once into blocks of a few megabytes, and each block is processed in three passes:

1. Sketch the block's window counts. The corpus-wide sketch must grow with the corpus to avoid saturating, so it
   is sharded by hash and never broadcast. Each shard merges its part of every block's sketch and returns one bit
   per key, indicating whether the key is estimated to repeat. Count-min only overestimates, so there are no false
   negatives.
2. Shuffle only those candidate windows for exact grouping, keyed by a 128-bit cryptographic digest of their words.
   Every occurrence except the first in each group is reported back to its block.
3. Remove the words covered by those occurrences.

With up to ``FAN_OUT`` shards, a block sends one message per shard. Beyond that, messages would shrink to single
windows, so the block sends one per group of shards (a lane) instead. An intermediate aggregator (a hub) merges the
messages that a subset of blocks sends to one lane, queries that lane's shards, and routes the responses back. Blocks
and aggregators deduplicate locally before sending, so even a passage in a third of all documents causes no task skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from duecast.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    sizes_to_offsets,
    ranges,
    run_start_mask,
    to_binary,
)
from duecast.llm.count_min import COUNTERS_PER_KEY, MAX_COUNT, CountMinSketch
from duecast.llm.tasks import get_shuffle_partitions, select_texts
from duecast.llm.words import Words

BLOCK_BYTES = 2 << 20
BLOCKS_PER_SHARD = 6
# This fan-out covers 37 GB of text with direct block-to-shard messages, and 110 TB with aggregators.
FAN_OUT = 3_000
# Above this many shards, each task processes several shards sequentially.
MAX_TASKS = 100_000
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 32

SKETCHES = "shard int, block int, keys binary, repeats binary"
ESTIMATES = "block int, shard int, repeats binary"
OCCURRENCES = "shard int, block int, digests binary, doc_ids binary, starts binary, settled binary"
REMOVALS = "block int, starts binary"
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, text string"
DIGEST = np.dtype([("high", "<u8"), ("low", "<u8")])


def remove_repeated_passages(
    documents: DataFrame,
    window_size: int,
    block_bytes: int = BLOCK_BYTES,
    counters_per_key: float = COUNTERS_PER_KEY,
) -> DataFrame:
    """Return (doc_id, n_words, n_removed, text) for every row, with the remaining words joined by single spaces.

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``window_size`` consecutive words
    that also occur earlier in the input: under a smaller doc_id, or earlier in the same text. Rows with the same
    doc_id are ordered by text, so one copy of a duplicated row is preserved. Rows with a null doc_id are excluded
    from comparison and keep all their words. Null text has no words, and empty input produces no rows.
    ``block_bytes`` and ``counters_per_key`` trade memory for compute and never change the result.
    """
    texts = select_texts(documents)
    [[total_bytes]] = texts.agg(
        zeroifnull(F.sum(octet_length("text") + ROW_BYTES))
    ).collect()
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    layout = _ShardLayout.of(total_bytes, block_bytes, num_partitions)

    def group_by(key: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(
            min(layout.shards, max(num_partitions, MAX_TASKS)), key
        ).groupBy(key)

    def query_shards(
        messages: DataFrame,
        handler: Callable,
        schema: str,
        aggregator_cls: type[_SketchAggregator | _DigestAggregator],
    ) -> DataFrame:
        if layout.per_lane == 1:
            return group_by("shard", messages).applyInArrow(handler, schema)
        routed = messages.withColumn(
            "hub", col("shard") * layout.per_lane + col("block") % layout.per_lane
        )
        merged = group_by("hub", routed).applyInArrow(
            lambda requests: aggregator_cls(requests, layout).forward(), messages.schema
        )
        shard_responses = group_by(
            "block", group_by("shard", merged).applyInArrow(handler, schema)
        )
        return (
            group_by("hub", routed)
            .cogroup(shard_responses)
            .applyInArrow(
                lambda requests, responses: aggregator_cls(requests, layout).reply(
                    responses
                ),
                schema,
            )
        )

    # All three passes reuse the same shuffle files.
    partition_key = coalesce(col("doc_id").cast("string"), "text")
    partitioned = texts.withColumn(
        "block", pmod(xxhash64(partition_key), layout.blocks).cast("int")
    )
    sketches = group_by("block", partitioned).applyInArrow(
        lambda rows: _DocumentBlock(rows, window_size, layout).sketch(), SKETCHES
    )
    estimates = query_shards(
        sketches,
        lambda shard_sketches: _estimate_repeats(shard_sketches, counters_per_key),
        ESTIMATES,
        _SketchAggregator,
    )
    occurrences = (
        group_by("block", partitioned)
        .cogroup(group_by("block", estimates))
        .applyInArrow(
            lambda rows, responses: _DocumentBlock(rows, window_size, layout).suspects(
                responses
            ),
            OCCURRENCES,
        )
    )
    removals = query_shards(
        occurrences, _find_exact_repeats, REMOVALS, _DigestAggregator
    )
    return (
        group_by("block", partitioned)
        .cogroup(group_by("block", removals))
        .applyInArrow(
            lambda rows, responses: _DocumentBlock(rows, window_size, layout).without(
                responses
            ),
            RESULT,
        )
    )


class _ShardLayout(NamedTuple):
    """Block and shard counts, where shard ``s`` belongs to lane ``s // per_lane``.

    A lane with multiple shards has the same number of aggregators, and the blocks are distributed among them.
    """

    blocks: int
    lanes: int
    per_lane: int

    @classmethod
    def of(cls, size: int, block_bytes: int, num_partitions: int) -> _ShardLayout:
        num_blocks = max(num_partitions, math.ceil(size / block_bytes))
        num_shards = max(num_partitions, math.ceil(num_blocks / BLOCKS_PER_SHARD))
        shards_per_lane = math.ceil(num_shards / FAN_OUT)
        return cls(num_blocks, math.ceil(num_shards / shards_per_lane), shards_per_lane)

    @property
    def shards(self) -> int:
        return self.lanes * self.per_lane


class _DocumentBlock:
    """The documents of one block, sorted deterministically so that word positions are the same in every pass."""

    def __init__(self, rows: pa.Table, window_size: int, layout: _ShardLayout):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.words = Words.of(self.rows["text"])
        self.window, self.layout = window_size, layout

    def sketch(self) -> pa.Table:
        return _serialize_sketches(
            self.number,
            *np.unique(self._keys()[1], return_counts=True),
            self.layout.per_lane,
        )

    def suspects(self, estimates: pa.Table) -> pa.Table:
        """Emit the first local occurrence of each candidate window, and report local duplicates in ``settled``."""
        (starts, keys), layout = self._keys(), self.layout
        keys, inverse = np.unique(keys, return_inverse=True)
        starts = starts[_decode_repeat_flags(keys, estimates, layout.per_lane)[inverse]]
        phrases = self.words.phrases(starts, self.window)
        digests = np.frombuffer(
            b"".join(
                hashlib.blake2b(phrase, digest_size=16).digest() for phrase in phrases
            ),
            DIGEST,
        )
        doc_ids = (
            self.rows["doc_id"]
            .take(np.searchsorted(self.words.offsets, starts, "right") - 1)
            .to_numpy()
        )

        candidates = _WindowOccurrences(digests, doc_ids, starts.astype(np.uint32))
        is_duplicate = candidates.are_later()
        first_occurrences = candidates.messages(
            self.number, ~is_duplicate, layout.shards, layout.per_lane
        )
        # Local duplicates are only passed through, so any lane works. Routing by digest would skew on common passages.
        local_duplicates = _build_messages(
            self.number,
            [self.number % layout.lanes],
            settled=pa.array([candidates.starts[is_duplicate].tobytes()]),
        )
        return pa.concat_tables(
            [first_occurrences, local_duplicates], promote_options="default"
        )

    def without(self, removals: pa.Table) -> pa.Table:
        starts = from_binary(removals["starts"], np.uint32)[0].astype(np.int64)
        coverage_deltas = np.zeros(len(self.words.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        retained = self.words.keep(np.cumsum(coverage_deltas[:-1]) == 0)
        columns = [
            self.rows["doc_id"],
            self.words.counts,
            self.words.counts - retained.counts,
            retained.joined(),
        ]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "text"])

    def _keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start position and sketch key. The key's upper 32 bits hold the shard id."""
        starts = self.words.window_starts(self.window)
        # Exclude rows with a null doc_id, which sort last.
        starts = starts[
            starts < self.words.offsets[len(self.rows) - self.rows["doc_id"].null_count]
        ]
        word_hashes = self.words.hashes()
        rolling_hashes = np.zeros(max(len(word_hashes) - self.window + 1, 0), np.uint64)
        for shift in range(self.window):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
        window_hashes = mix64(rolling_hashes[starts])
        return starts, (
            (window_hashes >> 32) % np.uint64(self.layout.shards) << 32
        ) | window_hashes.astype(np.uint32)


class _WindowOccurrences(NamedTuple):
    digests: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table) -> _WindowOccurrences:
        dtypes = DIGEST, np.int64, np.uint32
        return cls(
            *[
                from_binary(messages[name], dtype)[0]
                for name, dtype in zip(cls._fields, dtypes)
            ]
        )

    def are_later(self) -> np.ndarray:
        """Return a mask that is True for every occurrence of a window except the first."""
        order = np.lexsort(
            (self.starts, self.doc_ids, self.digests["low"], self.digests["high"])
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~run_start_mask(
            self.digests["high"][order], self.digests["low"][order]
        )
        return is_duplicate

    def messages(
        self, sender_id: int, mask: np.ndarray, shards: int, per_message: int
    ) -> pa.Table:
        destinations = (
            self.digests["high"][mask] % np.uint64(shards) // np.uint64(per_message)
        )
        indices, (destinations, offsets) = np.flatnonzero(mask)[
            destinations.argsort()
        ], _group_shard_runs(np.sort(destinations))
        payload = {
            name: to_binary(values[indices], offsets)
            for name, values in self._asdict().items()
        }
        return _build_messages(sender_id, destinations, **payload)


class _SketchAggregator:
    """Merges block sketches for one lane, acting as a single shard to its blocks and a single block to its shards."""

    def __init__(self, sketches: pa.Table, _: _ShardLayout):
        keys, self.offsets = from_binary(sketches["keys"], np.uint64)
        self.sketches, (self.keys, self.places) = sketches, np.unique(
            keys, return_inverse=True
        )

    def forward(self) -> pa.Table:
        counts = np.bincount(
            self.places, _unpack_flags(self.sketches["repeats"], self.offsets) + 1
        )
        return _serialize_sketches(
            self.sketches["hub"][0].as_py(), self.keys, counts, per_message=1
        )

    def reply(self, estimates: pa.Table) -> pa.Table:
        repeat_flags = _pack_flags(
            _decode_repeat_flags(self.keys, estimates, per_message=1)[self.places],
            self.offsets,
        )
        return self.sketches.select(["block", "shard"]).append_column(
            "repeats", repeat_flags
        )


class _DigestAggregator:
    """Forwards only the first local occurrence of each window, identified by its index within this aggregator."""

    def __init__(self, occurrences: pa.Table, layout: _ShardLayout):
        self.messages = occurrences.sort_by("block")
        self.layout = layout
        self.own = _WindowOccurrences.of(self.messages)
        self.later = self.own.are_later()

    def forward(self) -> pa.Table:
        reindexed = self.own._replace(
            starts=np.arange(len(self.later), dtype=np.uint32)
        )
        first_occurrences = reindexed.messages(
            self.messages["hub"][0].as_py(),
            ~self.later,
            self.layout.shards,
            per_message=1,
        )
        return first_occurrences.append_column(
            "settled", pa.nulls(len(first_occurrences), pa.binary())
        )

    def reply(self, removals: pa.Table) -> pa.Table:
        self.later[from_binary(removals["starts"], np.uint32)[0]] = True
        return _build_removals(self.messages, self.later)


def _build_messages(
    sender_id: int, destinations: Sequence[int], **contents: pa.Array
) -> pa.Table:
    contents = {name: column.cast(pa.binary()) for name, column in contents.items()}
    return pa.table(
        {
            "shard": np.int32(destinations),
            "block": np.full(len(destinations), sender_id, np.int32),
            **contents,
        }
    )


def _serialize_sketches(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, per_message: int
) -> pa.Table:
    """Serialize a sparse sketch as sorted keys and repeat flags, with ``per_message`` shards per row."""
    destinations, offsets = _group_shard_runs((keys >> 32) // np.uint64(per_message))
    keys = to_binary(keys if per_message > 1 else keys.astype(np.uint32), offsets)
    return _build_messages(
        sender_id,
        destinations,
        keys=keys,
        repeats=_pack_flags(counts >= MAX_COUNT, offsets),
    )


def _decode_repeat_flags(
    keys: np.ndarray, estimates: pa.Table, per_message: int
) -> np.ndarray:
    """Decode the responses to ``_serialize_sketches`` messages into one repeat flag per key."""
    return _unpack_flags(
        estimates.sort_by("shard")["repeats"],
        _group_shard_runs((keys >> 32) // np.uint64(per_message))[1],
    )


def _estimate_repeats(sketches: pa.Table, counters_per_key: float) -> pa.Table:
    """Merge all blocks' sketches for one shard, and flag the keys in each block that may be repeated."""
    keys, offsets = from_binary(sketches["keys"], np.uint32)
    counts = _unpack_flags(sketches["repeats"], offsets).astype(np.uint8) + 1
    merged = CountMinSketch(math.ceil(len(keys) * counters_per_key))
    key_chunks = np.array_split(keys, BLOCKS_PER_SHARD)
    for chunk, chunk_counts in zip(
        key_chunks, np.array_split(counts, BLOCKS_PER_SHARD)
    ):
        merged.merge(chunk, chunk_counts)
    is_repeated = np.concatenate(
        [merged.estimate(chunk) >= MAX_COUNT for chunk in key_chunks]
    )
    return pa.table(
        {
            "block": sketches["block"],
            "shard": sketches["shard"],
            "repeats": _pack_flags(is_repeated, offsets),
        }
    )


def _find_exact_repeats(occurrences: pa.Table) -> pa.Table:
    """Return, for each block, the start positions of its windows in this shard that duplicate an earlier window."""
    return _build_removals(occurrences, _WindowOccurrences.of(occurrences).are_later())


def _build_removals(occurrences: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
    starts, offsets = from_binary(occurrences["starts"], np.uint32)
    payloads = [
        to_binary(starts[is_duplicate], sizes_to_offsets(is_duplicate)[offsets]),
        occurrences["settled"],
    ]
    return pa.concat_tables(
        pa.table({"block": occurrences["block"], "starts": p.cast(pa.binary())})
        for p in payloads
    )


def _group_shard_runs(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in a sorted array of shard ids, and the offsets of their runs."""
    run_starts = np.flatnonzero(run_start_mask(shards))
    return shards[run_starts].astype(np.int64), np.append(run_starts, len(shards))


def _pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = sizes_to_offsets((np.diff(offsets) + 7) // 8)
    padded = np.zeros(byte_offsets[-1] * 8, bool)
    padded[ranges(byte_offsets[:-1] * 8, np.diff(offsets))] = flags
    return to_binary(np.packbits(padded), byte_offsets).cast(pa.binary())


def _unpack_flags(rows: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    packed, byte_offsets = from_binary(rows, np.uint8)
    return np.unpackbits(packed).view(bool)[
        ranges(byte_offsets[:-1] * 8, np.diff(offsets))
    ]
