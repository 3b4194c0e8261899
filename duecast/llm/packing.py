"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest
first. In that order, each gap is pushed onto a stack and each piece pops the top one, which is the smallest gap
that fits it. No task has to scan all the rows, because the stack height at any row is a prefix sum. Pieces that
compete for the same gap are distinguished by rank, so each pops a different stack level, and a window partitioned
by level matches it with the gap most recently pushed there. The longest unmatched pieces open new sequences, the
gaps are updated, and the next iteration begins.

Each iteration places every piece whose length is within a fixed ratio of the longest, so the number of iterations
depends on the capacity and not on the number of documents. Only ids and sizes are shuffled between iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from duecast.functions.aggregates import row_count
from duecast.functions.hashing import hashable_columns
from duecast.llm.arrays import sizes_to_offsets, row_indices, ranges, to_binary
from duecast.llm.tasks import (
    broadcast_with_class,
    iter_text_slices,
    materialize,
    select_texts,
)
from duecast.llm.tokenizer import Tokenizer

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# The number of pieces that fit in a newly opened sequence grows by at least this factor per iteration.
STEP_RATIO = 1.5
RUN_KEYS = ["slice", "size", "is_piece"]


def tokenize_and_split(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than that. ``ids``
    holds little-endian 32-bit integers. A null or empty text yields one piece containing only ``end_id``. Duplicate
    rows and rows with a null id are processed like any other row.
    """
    broadcast_tokenizer = broadcast_with_class(documents.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    broadcast_tokenizer.value.encode(batch["text"][rows]),
                    capacity,
                    end_id,
                )

    return select_texts(documents).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and a token ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``length`` must be from 1 to ``capacity``.
    Pieces of equal length are ordered by a hash of their columns, so the result does not depend on partitioning.
    Duplicate rows are placed separately. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces_with_ids = pieces.select(
        monotonically_increasing_id().alias("id"),
        col("length").cast("bigint").alias("size"),
        xxhash64(*hashable_columns(pieces)).alias("tie"),
        struct("*").alias("piece"),
    )
    materialized = materialize(pieces_with_ids, "pieces")
    [[num_pending, num_valid]] = materialized.agg(
        row_count(), count_if(col("size").between(1, capacity))
    ).collect()
    if num_valid < num_pending:
        raise ValueError(
            f"{num_pending - num_valid} pieces do not have a length from 1 to {capacity}"
        )

    pending = materialized.select("id", "size", "tie")
    gaps = pending.limit(0)
    placed = [pending.limit(0).withColumn("sequence_id", col("id"))]
    num_sequences = 0
    while num_pending:
        sorted_items = _sort_pieces_and_gaps(pending, gaps)
        prefix_sums = _RunPrefixSums.over(
            _collect_runs(sorted_items), capacity, num_sequences
        )
        assignments = materialize(
            _assign_pieces_to_gaps(sorted_items, prefix_sums, capacity), "placements"
        )
        placed.append(assignments.where(col("sequence_id").isNotNull()))
        pending = assignments.where(col("sequence_id").isNull()).drop("sequence_id")
        gaps = _update_gaps(
            sorted_items.where(~col("is_piece")), placed[-1], capacity
        ).where(col("size") >= prefix_sums.shortest)
        num_pending = prefix_sums.left
        num_sequences = prefix_sums.sequences

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "tie", "id"
    )
    offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    placements = reduce(DataFrame.unionByName, placed).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return materialized.join(placements, "id").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, offsets) training rows. Offsets mark where to reset attention."""
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    num_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
    doc_index = row_indices(num_full_pieces + 1)
    piece_index = ranges(0, num_full_pieces + 1)
    end = remainder[doc_index] + 1 + piece_index * capacity
    start = np.maximum(end - capacity, 0)
    token_bytes = to_binary(ids, sizes_to_offsets(end - start)).cast(pa.binary())
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        end - start,
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _sort_pieces_and_gaps(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    """Sort pieces and gaps by descending size, gaps first on ties. Materialized because Spark samples range bounds."""
    items = pending.withColumn("is_piece", lit(True)).unionByName(
        gaps.withColumn("is_piece", lit(False))
    )
    sort_keys = [desc("size"), "is_piece", "tie", "id"]
    sorted_items = items.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_columns = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(sorted_items.withColumns(position_columns), "line")


def _collect_runs(sorted_items: DataFrame) -> list[Row]:
    """Collect the runs of rows with equal ``RUN_KEYS`` in order: at most two per size, plus one per partition."""
    runs = sorted_items.groupBy(*RUN_KEYS).agg(
        F.min("position").alias("first"), row_count().alias("rows")
    )
    return sorted(runs.collect(), key=lambda run: run.first)


@dataclass(frozen=True)
class _RunPrefixSums:
    """Prefix sums at the start of each run of sorted items, and the totals after the last run."""

    starts: pa.Table
    longest: int
    shortest: int
    opens_above: int
    lowest_level: int
    sequences: int
    left: int

    @classmethod
    def over(cls, runs: list[Row], capacity: int, num_sequences: int) -> _RunPrefixSums:
        sizes = [run.size for run in runs if run.is_piece]
        open_threshold = capacity // math.ceil(capacity // sizes[0] * STEP_RATIO)
        starts = []
        heights = []
        height = 0
        free_space = 0
        num_pending = 0
        for run in runs:
            starts.append(
                {
                    **run.asDict(),
                    "height": height,
                    "sequences": num_sequences,
                    "room": free_space,
                }
            )
            if not run.is_piece:
                height += run.rows * max(1, run.size // sizes[0])
                continue
            unmatched = max(0, run.rows - height)
            height = max(0, height - run.rows)
            heights.append(height)
            if run.size <= open_threshold:
                num_pending += unmatched
            elif unmatched <= free_space // run.size:
                free_space -= unmatched * run.size
            else:
                num_filled, last_slot = divmod(
                    unmatched - free_space // run.size - 1, capacity // run.size
                )
                num_sequences = num_sequences + num_filled + 1
                free_space = capacity - (last_slot + 1) * run.size
        return cls(
            pa.Table.from_pylist(starts),
            sizes[0],
            sizes[-1],
            open_threshold,
            min(heights),
            num_sequences,
            num_pending,
        )


def _assign_pieces_to_gaps(
    sorted_items: DataFrame, prefix_sums: _RunPrefixSums, capacity: int
) -> DataFrame:
    """Return each piece with its assigned ``sequence_id``, or null if it is deferred to the next iteration."""
    ranked = sorted_items.join(
        broadcast(sorted_items.sparkSession.createDataFrame(prefix_sums.starts)),
        RUN_KEYS,
    )
    rank = col("position") - col("first")
    height = col("height")
    size = col("size")

    # A gap that fits the longest piece n times is pushed onto the stack n times.
    slots = greatest(lit(1), _integer_divide(size, prefix_sums.longest))
    bottom = height + rank * slots
    top = height + (rank + 1) * slots - 1
    pushes = ranked.where(~col("is_piece") & (top >= prefix_sums.lowest_level)).select(
        explode(sequence(greatest(bottom, lit(prefix_sums.lowest_level)), top)).alias(
            "level"
        ),
        "position",
        col("id").alias("gap"),
    )
    pieces = ranked.where("is_piece")
    pops = pieces.where(rank < height).select(
        (height - 1 - rank).alias("level"), "position", "id", "size", "tie"
    )
    # Within a stack level, pushes and pops alternate, with at most one of each per size.
    best_fit_gap = lag("gap").over(Window.partitionBy("level").orderBy("position"))
    stack_ops = pushes.unionByName(pops, allowMissingColumns=True)
    matched = stack_ops.select(
        "id", "size", "tie", best_fit_gap.alias("sequence_id")
    ).where(col("id").isNotNull())

    # Unmatched pieces first fill the free space in the most recently opened sequence.
    overflow_rank = rank - height - _integer_divide(col("room"), size)
    new_sequence_id = col("sequences") + when(overflow_rank < 0, -1).otherwise(
        _integer_divide(overflow_rank, _integer_divide(capacity, size))
    )
    sequence_id = when(size > prefix_sums.opens_above, new_sequence_id).alias(
        "sequence_id"
    )
    return matched.unionByName(
        pieces.where(rank >= height).select("id", "size", "tie", sequence_id)
    )


def _update_gaps(gaps: DataFrame, placed: DataFrame, capacity: int) -> DataFrame:
    previous_usage = gaps.select("id", (capacity - col("size")).alias("used"))
    usage = previous_usage.unionByName(
        placed.select(col("sequence_id").alias("id"), col("size").alias("used"))
    )
    return (
        usage.groupBy("id")
        .agg((capacity - F.sum("used")).alias("size"))
        .withColumn("tie", col("id"))
    )


def _integer_divide(dividend: Column | int, divisor: Column | int) -> Column:
    return call_function("div", lit(dividend), lit(divisor))
