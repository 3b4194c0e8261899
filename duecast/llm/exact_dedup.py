"""Exact deduplication using a sharded cuckoo filter index of document digests.

Each new document's digest is looked up in its shard's filter. A miss proves that the content is new, and the digest
is inserted. A hit may be a duplicate, a fingerprint false positive or a 64-bit digest collision, so the matching
documents are grouped by digest and compared on their full content. A filter that overflows is rebuilt at twice
the size from its shard's stored keys. A digest is removed when the last document that has it is deleted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftleft,
    struct,
    xxhash64,
)

from duecast.functions.aggregates import row_count
from duecast.llm.cuckoo import CuckooFilter
from duecast.llm.rows import ROW_KEY, filter_by_decisions, row_key
from duecast.llm.tasks import (
    HOT_COPIES,
    get_shuffle_partitions,
    materialize,
    select_texts,
)
from duecast.operators.joins import Lookup, salted_join

DIGESTS_PER_SHARD = 250_000
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
CONTENTS_SCHEMA = f"doc_id bigint, {ROW_KEY} string, n_chars int, digest bigint, text_sha256 string, content string"
SHARDS_SCHEMA = "shard int, filter binary, keys array<bigint>, hits array<bigint>"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Build a new index over the documents and return its duplicate groups (see ``DigestIndex.groups``)."""
    return (
        DigestIndex.create(documents.sparkSession, documents.count())
        .insert(documents)
        .groups()
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row from each group of duplicate texts, preserving all columns."""
    return filter_by_decisions(documents, find_exact_duplicates(documents))


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of document contents and cuckoo filters over their digests. Updates return a new index."""

    contents: DataFrame
    shards: DataFrame
    shard_count: int
    digest_bits: int = 64

    @classmethod
    def create(
        cls, spark: SparkSession, expected_documents: int, digest_bits: int = 64
    ) -> DigestIndex:
        """Create an empty index. Shorter digests produce more hits to verify but do not change the results."""
        shard_count = max(
            get_shuffle_partitions(spark),
            math.ceil(expected_documents / DIGESTS_PER_SHARD),
        )
        return cls(
            spark.read.schema(CONTENTS_SCHEMA).parquet(),
            spark.read.schema(SHARDS_SCHEMA).parquet(),
            shard_count,
            digest_bits,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        contents, shards, layout = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("contents", "shards", "layout")
        )
        return cls(contents, shards, **layout.first().asDict())

    def save(self, path: str) -> None:
        """Write the index to a new directory. The layout is written last so that a partial write cannot be loaded."""
        self.contents.write.parquet(f"{path}/contents")
        self.shards.write.parquet(f"{path}/shards")
        layout = [
            lit(self.shard_count).alias("shard_count"),
            lit(self.digest_bits).alias("digest_bits"),
        ]
        self.shards.sparkSession.range(1).select(*layout).write.parquet(
            f"{path}/layout"
        )

    def insert(self, documents: DataFrame) -> DigestIndex:
        """Append all rows to the index without reading or rewriting its existing contents."""
        normalised = select_texts(documents).withColumn(
            "content", regexp_replace("text", WHITESPACE_PATTERN, "")
        )
        hashed = normalised.select(
            "doc_id",
            row_key(),
            length("text").alias("n_chars"),
            shiftleft(xxhash64("content"), 64 - self.digest_bits).alias("digest"),
            sha2("content", 256).alias("text_sha256"),
            "content",
        )
        new_contents = materialize(hashed, "contents")
        new_digests = new_contents.select("digest").mapInArrow(
            _limit_to_two_per_key, "digest bigint"
        )
        return replace(
            self,
            contents=self.contents.unionByName(new_contents),
            shards=self._apply(_FilterShard.offer, new_digests),
        )

    def delete(self, doc_ids: DataFrame) -> DigestIndex:
        """Delete the rows with the given ``doc_id`` values. Unknown ids are ignored."""
        deleted_ids = Lookup.of(doc_ids.select("doc_id").distinct())
        remaining = deleted_ids.attach_to(self.contents, ["doc_id"], "left_anti")
        affected_digests = deleted_ids.attach_to(
            self.contents.select("doc_id", "digest"), ["doc_id"], "left_semi"
        ).select("digest")
        orphaned_digests = affected_digests.distinct().join(
            remaining.select("digest").distinct(), "digest", "left_anti"
        )
        return replace(
            self,
            contents=remaining,
            shards=self._apply(_FilterShard.forget, orphaned_digests),
        )

    def groups(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, text_sha256, row_key) for every row in the index.

        Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts
        form one group. The row with the most characters is kept. Ties are broken by the smallest doc_id (nulls
        last), then by a hash of the text. Identical rows all count towards ``group_size``, and exactly one row
        per group is marked ``kept``.
        """
        hits = Lookup.of(self.shards.select(explode("hits").alias("digest")))
        id_columns = ["doc_id", ROW_KEY, "text_sha256"]
        singletons = hits.attach_to(
            self.contents.select(*id_columns, "digest"), ["digest"], "left_anti"
        ).withColumns(
            {
                "keep_id": col("doc_id"),
                "group_size": lit(1).cast("bigint"),
                "kept": lit(True),
            }
        )
        verified = _verify_duplicates(
            hits.attach_to(self.contents, ["digest"], "left_semi")
        )
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", ROW_KEY]
        return singletons.select(*columns).unionByName(verified.select(*columns))

    def _apply(
        self, operation: Callable[[_FilterShard, int], None], digests: DataFrame
    ) -> DataFrame:
        def update_shard(key: tuple, stored: pa.Table, incoming: pa.Table) -> pa.Table:
            shard = _FilterShard(stored)
            for digest in np.sort(incoming["digest"].to_numpy()):
                operation(shard, int(digest))
            return shard.as_table(key[0].as_py())

        sharded_digests = digests.withColumn(
            "shard", pmod(xxhash64("digest"), self.shard_count).cast("int")
        )
        grouped = [
            df.repartitionById(self.shard_count, "shard").groupBy("shard")
            for df in (self.shards, sharded_digests)
        ]
        return materialize(
            grouped[0].cogroup(grouped[1]).applyInArrow(update_shard, SHARDS_SCHEMA),
            "filters",
        )


class _FilterShard:
    """One shard's cuckoo filter, the keys needed to rebuild it, and the digests that produced a filter hit."""

    def __init__(self, stored: pa.Table):
        [row] = stored.to_pylist() or [
            {"filter": bytes(CuckooFilter.of([])), "keys": [], "hits": []}
        ]
        self.filter = CuckooFilter(row["filter"])
        self.keys = set(row["keys"])
        self.hits = set(row["hits"])

    def offer(self, digest: int) -> None:
        if digest in self.filter:
            self.hits.add(digest)
            # A false positive still needs its own entry, or deleting the colliding digest would cause a false negative.
            if digest in self.keys:
                return
        self.keys.add(digest)
        if not self.filter.insert(digest):
            self.filter = CuckooFilter.of(self.keys, 2 * self.filter.buckets)

    def forget(self, digest: int) -> None:
        self.keys.remove(digest)
        self.hits.discard(digest)
        self.filter.delete(digest)

    def as_table(self, shard_id: int) -> pa.Table:
        keys, hits = (
            pa.array([sorted(digests)], pa.list_(pa.int64()))
            for digests in (self.keys, self.hits)
        )
        return pa.table(
            {
                "shard": np.int32([shard_id]),
                "filter": [bytes(self.filter)],
                "keys": keys,
                "hits": hits,
            }
        )


def _limit_to_two_per_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two occurrences of each digest per batch to shrink the shuffle. Two are enough to record a hit."""
    for batch in batches:
        digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
        yield pa.record_batch({"digest": np.repeat(digests, np.minimum(counts, 2))})


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Group candidate duplicates by their full content and choose the row to keep in each group."""
    # A materialized unique id distinguishes identical rows, so they need not be shuffled to the same task.
    candidates = materialize(
        candidates.withColumn("serial", monotonically_increasing_id()), "hits"
    )
    negated_length = (-col("n_chars")).alias("shortness")
    is_null_id = col("doc_id").isNull().alias("unnamed")
    sort_key = struct(negated_length, is_null_id, "doc_id", ROW_KEY, "serial")
    group_keys = ["digest", "content"]
    groups = candidates.groupBy(*group_keys).agg(
        F.min(sort_key).alias("best"), row_count().alias("group_size")
    )
    return salted_join(
        candidates, groups, group_keys, "inner", hot_rows=HOT_COPIES
    ).withColumns(
        {"keep_id": col("best.doc_id"), "kept": col("serial") == col("best.serial")}
    )
