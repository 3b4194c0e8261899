"""Cached token counting, so that each distinct text is tokenized only once per tokenizer version.

The cache is a directory of Parquet tables of (tokenizer digest, content digest, count). Each run joins its digests
against the cache, tokenizes the distinct cache misses, and appends them as a new table. Only completed tables are
read, so a failed run leaves the cache unchanged and concurrent runs can share it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from duecast.llm.tasks import (
    HOT_COPIES,
    broadcast_with_class,
    materialize,
    text_udf,
    select_texts,
)
from duecast.llm.tokenizer import Tokenizer
from duecast.operators.joins import Lookup, salted_join
from duecast.sources.folders import find_completed_attempts, run_once

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
MISSES_BROADCAST_BYTES = 8 << 20


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, computing any missing counts and adding them to ``cache``.

    Text is normalised before hashing and counting: null becomes the empty string (zero tokens), and then
    ``normalise`` is applied. There is no other normalisation by default, since even whitespace affects the count.
    Duplicate rows and rows with a null id are preserved; empty input returns no rows.
    """
    spark = documents.sparkSession
    contents = select_texts(documents)
    if normalise:
        contents = select_texts(contents.withColumn("text", normalise(col("text"))))
    contents = contents.withColumn("digest", unhex(sha2("text", 256)))
    digests = materialize(
        contents.select(
            "doc_id", octet_length("text").cast("bigint").alias("n_bytes"), "digest"
        ),
        "digests",
    )

    missing_digests = (
        digests.select("digest")
        .distinct()
        .join(read_cached_counts(spark, cache, tokenizer), "digest", "left_anti")
    )
    cache_misses = Lookup.of(missing_digests, MISSES_BROADCAST_BYTES)
    if not cache_misses.rows.isEmpty():
        new_counts = _encode(_get_uncached_texts(contents, cache_misses), tokenizer)
        run_once(spark, f"{cache}/counts-{uuid.uuid4().hex}", new_counts.write.parquet)
    counts = salted_join(
        digests,
        read_cached_counts(spark, cache, tokenizer),
        ["digest"],
        hot_rows=HOT_COPIES,
    )
    return counts.select("doc_id", "n_bytes", "n_tokens")


def read_cached_counts(
    spark: SparkSession, cache: str, tokenizer: Tokenizer
) -> DataFrame:
    """Return the cached (digest, n_tokens) rows for this tokenizer version."""
    table_paths = find_completed_attempts(spark, f"{cache}/counts-*").values()
    cached_counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(*table_paths)
        .where(col("tokenizer") == tokenizer.version)
    )
    # Deduplicate, since concurrent runs may have written the same digest.
    return cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _get_uncached_texts(contents: DataFrame, cache_misses: Lookup) -> DataFrame:
    """Return one text per uncached digest. Texts are shuffled at most once, after map-side deduplication."""
    texts = contents.select("digest", "text")
    if cache_misses.fits_broadcast:
        return cache_misses.attach_to(texts, ["digest"], "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(
        cache_misses.rows, "digest", "left_semi"
    )


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = broadcast_with_class(texts.sparkSession, tokenizer)
    count_udf = text_udf(
        lambda batch: broadcast_tokenizer.value.encode(batch)
        .value_lengths()
        .cast(pa.int64()),
        "bigint",
    )
    return texts.select(
        lit(tokenizer.version).alias("tokenizer"),
        "digest",
        count_udf("text").alias("n_tokens"),
    )
