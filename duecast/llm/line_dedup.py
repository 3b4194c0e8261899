"""Remove boilerplate lines that occur in many documents.

Lines are shuffled only as 128-bit hashes with a position. Documents are counted per hash using partial
aggregation, so a line that occurs in every document does not cause skew. The positions of the common lines are then
joined back to their documents, and each text is reassembled within its own row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from duecast.llm.tasks import materialize, select_texts
from duecast.operators.joins import Lookup

_DOCUMENT_KEYS = ["id_or_zero", "row_hash"]
_LINE_KEYS = ["hash_high", "hash_low"]


def remove_common_lines(
    documents: DataFrame, min_documents: int = 10, min_characters: int = 1
) -> DataFrame:
    """Remove common lines and return (doc_id, text, n_lines, n_dropped, dropped) for every row.

    ``dropped`` lists the zero-based positions of the removed lines in ascending order. Texts are split on line feeds,
    and lines are compared ignoring ASCII case and leading or trailing ASCII whitespace. If a line has at least
    ``min_characters`` after trimming and occurs in at least ``min_documents`` documents, every occurrence is removed.
    A null or empty text counts as one empty line, and a text with all its lines removed becomes empty. Duplicate
    rows count as one document and each get the same result. Rows that share only their id, or have a null id, are
    distinguished by their text.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    texts = _with_join_key(documents)
    line_hashes = materialize(_hash_lines(texts, min_characters), "lines")
    document_counts = line_hashes.groupBy(_LINE_KEYS).agg(
        count_distinct(*_DOCUMENT_KEYS).alias("documents")
    )
    common_lines = Lookup.of(
        document_counts.where(col("documents") >= min_documents).select(_LINE_KEYS)
    )
    occurrences = common_lines.attach_to(line_hashes, _LINE_KEYS, "left_semi")
    positions = Lookup.of(
        occurrences.groupBy(_DOCUMENT_KEYS).agg(
            sort_array(collect_set("position")).alias("dropped")
        )
    )

    joined = positions.attach_to(texts, _DOCUMENT_KEYS).withColumn(
        "lines", _split_lines()
    )
    dropped_positions = coalesce("dropped", array())
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    reassembled = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    return joined.select(
        "doc_id",
        when(col("dropped").isNull(), col("text")).otherwise(reassembled).alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        dropped_positions.alias("dropped"),
    )


def line_key(line: Column) -> Column:
    """Normalise a line for comparison by trimming ASCII whitespace and lowercasing ASCII letters."""
    return translate(
        btrim(line, lit(string.whitespace)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _with_join_key(documents: DataFrame) -> DataFrame:
    """Select the texts and add a non-null join key."""
    key_exprs = [coalesce("doc_id", lit(0)), xxhash64("doc_id", "text")]
    return select_texts(documents).withColumns(dict(zip(_DOCUMENT_KEYS, key_exprs)))


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(texts: DataFrame, min_characters: int) -> DataFrame:
    line_keys = texts.select(
        *_DOCUMENT_KEYS,
        posexplode_outer(transform(_split_lines(), line_key)).alias("position", "key"),
    )
    hashes = [xxhash64(lit(name), "key").alias(name) for name in _LINE_KEYS]
    return line_keys.where(length("key") >= min_characters).select(
        *_DOCUMENT_KEYS, "position", *hashes
    )
