"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import reprlib
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "digest",
    "score",
    "spans",
    "block",
    "length",
    "kept",
    "label",
    "fingerprint",
    "_salt",
]
SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sta", "ßo", "ti", "ve", "zu", "an", "or"]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents that cover edge cases.

    Includes null, empty, blank, very long and non-ASCII texts; duplicate rows; and duplicate, null, negative and huge ids.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text(9004, 60_000)),
        (9005, "again " * 30_000),
        (9006, "x" * 100_000),
        (9007, "数据 管道  🙂  É \x00 İ\x85 end<|endoftext|> it's  <|endoftext|>"),
        (9008, generate_text(9008, 40)),
        (9008, generate_text(9008, 40)),
        (9009, generate_text(1, 30)),
        (9009, generate_text(9009, 30)),
        (None, generate_text(9010, 30)),
        (None, None),
        (-7, "one"),
        (2**63 - 1, "One  two"),
    ]


def table(documents: Sequence[Document]) -> pa.Table:
    """Build an Arrow table of the documents, adding ``lang`` (null for every third id) and ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        "lang": pa.array(
            [[None, "en", "de"][(doc_id or 0) % 3] for doc_id, _ in documents],
            pa.string(),
        ),
    }
    return pa.table(
        {
            **columns,
            **{
                name: pa.array([name] * len(documents), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def frame(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    return spark.createDataFrame(table(documents))


def write_corpus(
    corpus_dir: Path,
    documents: Sequence[Document],
    benchmark: Sequence[Document] = (),
    labels: Sequence[tuple] = (),
) -> str:
    """Write a corpus with its documents split across three Parquet files. ``labels`` are (doc_id, quality, toxic)."""
    (corpus_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            table(documents[part::3]),
            corpus_dir / "documents.parquet" / f"{part}.parquet",
        )
    benchmark_table = (
        table(benchmark).select(["doc_id", "text"]).rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark_table, corpus_dir / "benchmark.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, reporting only the differences."""
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {reprlib.repr([*actual_counts - expected_counts])}; missing: {reprlib.repr([*expected_counts - actual_counts])}"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
