"""SHA-256 digests of sorted id lists that may be too large to fit in a single task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

EMPTY_LIST = hashlib.sha256().hexdigest()
DIGESTS_PER_BATCH = 10_000
# The hashing stage receives thousands of chunks per Arrow batch, so each chunk must stay small.
IDS_PER_PIECE = 256


def compute_id_list_digests(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return (key, sha256) per string ``key``, hashing its integer ids sorted ascending and joined by commas.

    Ids are sorted and serialised in range partitions, so a large group is spread across tasks. SHA-256 itself is
    sequential, so one task streams a group's serialised chunks through it without buffering the whole list.
    """
    pairs = rows.select(
        col(key).alias("key"), col(id_column).cast("bigint").alias("member")
    )
    pairs = pairs.repartitionByRange("key", "member").sortWithinPartitions(
        "key", "member"
    )
    chunks = pairs.mapInArrow(_serialize_ids, "key string, first bigint, piece string")
    chunks = chunks.repartition("key").sortWithinPartitions("key", "first")
    return chunks.mapInArrow(
        _hash_id_lists, "key string, sha256 string"
    ).withColumnRenamed("key", key)


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_indices = pa.array(
            [row // IDS_PER_PIECE for row in range(batch.num_rows)], pa.int32()
        )
        table = (
            pa.table(batch)
            .append_column("part", chunk_indices)
            .append_column("text", batch["member"].cast(pa.string()))
        )
        id_lists = table.group_by(["key", "part"], use_threads=False).aggregate(
            [("member", "min"), ("text", "list")]
        )
        columns = {
            "key": id_lists["key"],
            "first": id_lists["member_min"],
            "piece": pc.binary_join(id_lists["text_list"], ","),
        }
        yield from pa.table(columns).to_batches()


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_group(key: str, group: Iterator[tuple[str, str]]) -> dict[str, str]:
        hasher = hashlib.sha256(next(group)[1].encode())
        for _, chunk in group:
            hasher.update(f",{chunk}".encode())
        return {"key": key, "sha256": hasher.hexdigest()}

    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["key"].to_pylist(), batch["piece"].to_pylist())
    )
    digests = (hash_group(key, group) for key, group in groupby(chunks, itemgetter(0)))
    while digest_batch := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch)
