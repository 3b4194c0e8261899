"""Detect benchmark contamination in a training corpus with suffix arrays, and drop the contaminated documents.

Documents are split into shards of a few megabytes, and the task that reads a shard builds a word-level suffix array
for it. Every suffix of every benchmark item is searched in every shard, giving its longest exact match and all
occurrences of its leading n-gram. The corpus is scanned once, regardless of the benchmark's size.

If the benchmark's measured size is small, it is broadcast and no documents are shuffled. Otherwise only a Bloom filter
of its n-grams is broadcast. Documents that pass the filter are hash-partitioned into shards, and a join on n-gram
hashes routes to each shard only the items whose suffixes can match in it.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from duecast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    row_indices,
    ranges,
)
from duecast.llm.key_filter import BloomFilter
from duecast.llm.rows import ROW_KEY, drop_rows, row_key
from duecast.llm.suffix_array import SEPARATOR, SuffixSearch
from duecast.llm.tasks import (
    broadcast_with_class,
    iter_text_slices,
    materialize,
    text_or_empty,
    text_udf,
    select_texts,
)
from duecast.llm.words import ALPHANUMERIC_BYTES, Words
from duecast.operators.joins import Lookup

SHARD_BYTES = 3 << 20
PART_BYTES = 4 << 20
OVERLAP_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"
MATCHES_SCHEMA = (
    "item_id string, item_start bigint, length bigint, doc_id bigint, doc_start bigint"
)
WINDOWS_SCHEMA = "n_words bigint, keys array<bigint>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    words_per_hit: int,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, spans, items, contaminated, row_key) for every row of ``documents``.

    A word is a hit if it is part of a match of ``ngram_size`` consecutive words from a benchmark item, or of an entire
    shorter item. ``spans`` holds the end-exclusive ranges of hits, and ``items`` the sorted, distinct ids of the
    matched items as strings, with null ids mapped to "". A document is contaminated if at least one word in
    ``words_per_hit`` is a hit. Null and empty texts, in either input, have no words and match nothing.
    """
    texts, (items, can_broadcast) = select_texts(documents), _prepare_benchmark_items(
        benchmark, part_bytes
    )
    if can_broadcast:
        benchmark_bc = broadcast_with_class(
            documents.sparkSession, _BenchmarkPart(items.toArrow())
        )
        overlap_udf = text_udf(
            lambda batch: _DocumentShard(batch, benchmark_bc.value).overlap(ngram_size),
            OVERLAP_SCHEMA,
            SHARD_BYTES,
        )
        overlaps = texts.select(
            "doc_id", row_key(), overlap_udf("text").alias("found")
        ).select("doc_id", ROW_KEY, "found.*")
    else:
        overlaps = _find_routed_overlaps(texts, items, ngram_size, part_bytes)
    overlaps = overlaps.withColumns(
        {"spans": array_sort("spans"), "items": array_sort(array_distinct("items"))}
    )
    hit_counts = overlaps.withColumn("n_hit", _covered_length(col("spans")))
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * words_per_hit >= col("n_words")
    )
    return hit_counts.select(
        "doc_id",
        "n_words",
        "n_hit",
        "spans",
        "items",
        is_contaminated.alias("contaminated"),
        ROW_KEY,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, words_per_hit: int
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. An empty benchmark drops nothing."""
    return drop_rows(
        documents,
        find_contamination(documents, benchmark, ngram_size, words_per_hit).where(
            "contaminated"
        ),
    )


def find_longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return (item_id, item_start, length, doc_id, doc_start) for each benchmark suffix's longest match in the corpus.

    Suffixes that match fewer than ``min_words`` words are omitted. Ties are broken arbitrarily.
    """
    texts, (items, can_broadcast), min_words = (
        select_texts(documents),
        _prepare_benchmark_items(benchmark, part_bytes),
        max(min_words, 1),
    )

    def search_shard(shard: _DocumentShard, rows: pa.RecordBatch) -> pa.RecordBatch:
        return shard.longest(rows["doc_id"], min_words)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], SHARD_BYTES)
        )
        return (
            search_shard(_DocumentShard(rows["text"], benchmark_bc.value), rows)
            for rows in shards
        )

    if can_broadcast:
        benchmark_bc = broadcast_with_class(
            documents.sparkSession, _BenchmarkPart(items.toArrow())
        )
        matches = texts.mapInArrow(search_partition, MATCHES_SCHEMA)
    else:
        matches = _CandidateRouter(texts, items, min_words).search(
            search_shard, MATCHES_SCHEMA, part_bytes
        )
    longest_match = F.max(struct("length", "doc_id", "doc_start")).alias("best")
    return (
        matches.groupBy("item_id", "item_start")
        .agg(longest_match)
        .select("item_id", "item_start", "best.*")
    )


class _EncodedTexts:
    """Texts encoded as one flat array of word ids, with a separator after each text."""

    def __init__(self, words: Words, word_ids: np.ndarray):
        self.numbers = np.insert(word_ids, words.offsets[1:], SEPARATOR)
        self.counts = words.counts
        self.offsets = sizes_to_offsets(words.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


class _BenchmarkPart:
    def __init__(self, items: pa.Table):
        words = Words.of(items["text"], ALPHANUMERIC_BYTES, lower=True)
        self.vocabulary, word_ids = words.vocabulary()
        self.items = _EncodedTexts(words, word_ids)
        self.item_ids = items["item_id"].combine_chunks()


class _DocumentShard:
    """A shard of documents whose suffix array is searched for every suffix of a benchmark partition."""

    def __init__(self, texts: pa.Array, part: _BenchmarkPart):
        words = Words.of(texts, ALPHANUMERIC_BYTES, lower=True)
        # Matches cannot span words missing from the benchmark vocabulary, so suffixes need not be sorted past them.
        word_ids = pc.fill_null(
            pc.index_in(words.values, value_set=part.vocabulary), SEPARATOR
        ).to_numpy()
        self.documents = _EncodedTexts(words, word_ids)
        self.part = part
        self.search = SuffixSearch(self.documents.numbers, part.items.numbers)

    def longest(self, doc_ids: pa.Array, min_words: int) -> pa.RecordBatch:
        starts = np.flatnonzero(self.search.lengths >= min_words)
        item_indices, item_starts = self.part.items.locate(starts)
        doc_indices, doc_starts = self.documents.locate(
            self.search.suffixes[self.search.slots[starts]]
        )
        lengths = self.search.lengths[starts]
        columns = [
            self.part.item_ids.take(item_indices),
            item_starts,
            lengths,
            doc_ids.take(doc_indices),
            doc_starts,
        ]
        return pa.record_batch(
            columns, ["item_id", "item_start", "length", "doc_id", "doc_start"]
        )

    def overlap(self, ngram_size: int) -> pa.StructArray:
        word_counts = self.part.items.counts
        widths = np.repeat(np.clip(word_counts, 1, ngram_size), word_counts + 1)
        starts = np.flatnonzero(self.search.lengths >= widths)
        first_slots, match_counts = self.search.occurrences(starts, widths[starts])
        # Identical n-grams share a suffix array range, so deduplicate them to read each range only once.
        _, unique_indices, ngram_ids = np.unique(
            first_slots * ngram_size + widths[starts] - 1,
            return_index=True,
            return_inverse=True,
        )
        positions = self.search.suffixes[
            ranges(first_slots[unique_indices], match_counts[unique_indices])
        ]
        match_ngram_ids = row_indices(match_counts[unique_indices])

        spans = self._spans(
            positions, positions + widths[starts[unique_indices]][match_ngram_ids]
        )
        doc_ngrams = pa.table(
            {
                "passage": match_ngram_ids,
                "document": self.documents.locate(positions)[0],
            }
        )
        item_ngrams = pa.table(
            {"passage": ngram_ids, "item": self.part.items.locate(starts)[0]}
        )
        pairs = _drop_duplicates(doc_ngrams).join(
            _drop_duplicates(item_ngrams), "passage", use_threads=False
        )
        pairs = _drop_duplicates(pairs.select(["document", "item"])).sort_by("document")
        items = self._per_document(
            pairs["document"].to_numpy(),
            self.part.item_ids.take(pairs["item"].to_numpy()),
        )
        return pa.StructArray.from_arrays(
            [self.documents.counts, spans, items], ["n_words", "spans", "items"]
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        size = len(self.documents.numbers)
        is_hit = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )
            > 0
        )
        doc_indices, boundaries = self.documents.locate(
            np.flatnonzero(np.diff(is_hit, prepend=False))
        )
        spans = pa.StructArray.from_arrays(
            [boundaries[::2], boundaries[1::2]], ["start", "end"]
        )
        return self._per_document(doc_indices[::2], spans)

    def _per_document(self, doc_indices: np.ndarray, values: pa.Array) -> pa.ListArray:
        offsets = np.searchsorted(doc_indices, np.arange(len(self.documents.offsets)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class _CandidateRouter:
    """Co-locates documents with the items of a large benchmark that may share an n-gram with them.

    ``screened`` has ``n_words`` for every document. Its text is null unless it has ``keys`` that pass the Bloom filter.
    """

    def __init__(self, texts: DataFrame, items: DataFrame, ngram_size: int):
        item_ngrams = text_udf(
            lambda batch: _item_windows(batch, ngram_size), WINDOWS_SCHEMA
        )("text")
        self.items = materialize(
            items.withColumns(
                {"item": monotonically_increasing_id(), "own": item_ngrams}
            ),
            "items",
        )
        self.windows = self.items.select(
            "item", explode(array_distinct("own.keys")).alias("key")
        )
        widths = self.items.agg(
            collect_set(nullifzero(least("own.n_words", lit(ngram_size))))
        ).first()[0]
        bloom_filter_bc = broadcast_with_class(
            texts.sparkSession, BloomFilter(self.windows.select("key"))
        )

        prefilter_udf = text_udf(
            lambda batch: _candidate_windows(batch, widths, bloom_filter_bc.value),
            WINDOWS_SCHEMA,
        )
        screened = (
            texts.select("*", row_key(), prefilter_udf("text").alias("found"))
            .select("*", "found.*")
            .drop("found")
        )
        self.screened = materialize(
            screened.withColumn("text", when(F.size("keys") > 0, col("text"))),
            "screened",
        )

    def search(
        self,
        shard_fn: Callable[[_DocumentShard, pa.RecordBatch], pa.RecordBatch],
        schema: str,
        part_bytes: int,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard. Shards with over ``part_bytes`` of items are replicated across tasks."""
        candidates = self.screened.dropna(subset="text")
        [[total_bytes]] = candidates.agg(
            zeroifnull(F.sum(octet_length("text")))
        ).collect()
        candidates = candidates.withColumn(
            "shard", pmod(xxhash64(ROW_KEY), math.ceil(total_bytes / SHARD_BYTES) or 1)
        )
        key_matches = (
            candidates.select("shard", explode("keys").alias("key"))
            .distinct()
            .join(self.windows, "key")
        )
        routed_items = materialize(
            key_matches.select("shard", "item").distinct(), "routes"
        ).join(self.items.drop("own"), "item")
        part_counts = materialize(
            routed_items.groupBy("shard").agg(
                ceil(F.sum(octet_length("text")) / part_bytes).alias("parts")
            ),
            "parts",
        )

        def search_cogroup(documents: pa.Table, items: pa.Table) -> pa.Table:
            [rows] = documents.combine_chunks().to_batches()
            return pa.table(
                shard_fn(_DocumentShard(rows["text"], _BenchmarkPart(items)), rows)
            )

        routed_items = routed_items.join(part_counts, "shard").select(
            "shard", pmod(xxhash64("item"), "parts"), "item_id", "text"
        )
        routed_items = routed_items.toDF("shard", "part", "item_id", "text")
        candidates = (
            candidates.select("shard", ROW_KEY, "doc_id", "text")
            .distinct()
            .join(part_counts, "shard")
        )
        candidates = candidates.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        return (
            candidates.groupBy("shard", "part")
            .cogroup(routed_items.groupBy("shard", "part"))
            .applyInArrow(search_cogroup, schema)
        )


def _prepare_benchmark_items(
    benchmark: DataFrame, part_bytes: int
) -> tuple[DataFrame, bool]:
    """Return the deduplicated benchmark items and whether they are small enough to broadcast."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text"))
    [[total_bytes]] = items.agg(
        zeroifnull(F.sum(octet_length("item_id") + octet_length("text")))
    ).collect()
    return items.distinct(), total_bytes <= part_bytes


def _hash_windows(
    words: Words, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, start positions, hashes) for the n-grams of each width."""
    word_hashes = words.hashes()
    rolling_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[width - 1 :]
        )
        if width in widths:
            starts = words.window_starts(width)
            yield width, starts, mix64(rolling_hashes[starts]).view(np.int64)


def _item_windows(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    words = Words.of(texts, ALPHANUMERIC_BYTES, lower=True)
    widths = np.minimum(words.counts, ngram_size)
    width_by_position = widths.repeat(words.counts)
    return _window_keys_by_text(
        words,
        widths.tolist(),
        lambda width, starts, _: width_by_position[starts] == width,
    )


def _candidate_windows(
    texts: pa.Array, widths: Sequence[int], bloom_filter: BloomFilter
) -> pa.StructArray:
    return _window_keys_by_text(
        Words.of(texts, ALPHANUMERIC_BYTES, lower=True),
        widths,
        lambda _, __, keys: bloom_filter.passing(keys),
    )


def _window_keys_by_text(
    words: Words, widths: Sequence[int], selector: Callable[..., np.ndarray]
) -> pa.StructArray:
    """Return each text's word count and the hash keys of the n-grams chosen by ``selector``."""
    chunks = [np.zeros((2, 0), np.int64)]
    for width, starts, keys in _hash_windows(words, widths):
        selected = selector(width, starts, keys)
        chunks.append(np.array([starts[selected], keys[selected]]))
    starts, keys = np.hstack(chunks)
    offsets = np.searchsorted(np.sort(starts), words.offsets).astype(np.int32)
    key_lists = pa.ListArray.from_arrays(offsets, keys[starts.argsort()])
    return pa.StructArray.from_arrays([words.counts, key_lists], ["n_words", "keys"])


def _find_routed_overlaps(
    texts: DataFrame, items: DataFrame, ngram_size: int, part_bytes: int
) -> DataFrame:
    def search_shard(shard: _DocumentShard, rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            shard.overlap(ngram_size)
        ).append_column(ROW_KEY, rows[ROW_KEY])

    router = _CandidateRouter(texts, items, ngram_size)
    array_cols = ["spans", "items"]
    hits = router.search(
        search_shard, f"{OVERLAP_SCHEMA}, {ROW_KEY} string", part_bytes
    ).where(F.size("spans") > 0)
    merged_hits = hits.groupBy(ROW_KEY).agg(
        *[flatten(collect_set(name)).alias(name) for name in array_cols]
    )
    overlaps = Lookup.of(merged_hits).attach_to(
        router.screened.select("doc_id", ROW_KEY, "n_words"), [ROW_KEY]
    )
    return overlaps.withColumns({name: coalesce(name, array()) for name in array_cols})


def _covered_length(spans: Column) -> Column:
    """Return the total length of the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        count = acc["count"] + end - greatest(acc["end"], span["start"])
        return struct(count.alias("count"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("count"), zero.alias("end")), merge_span)[
        "count"
    ]


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
