"""Build packed training sequences from raw documents: drop toxic, duplicate and contaminated texts, then pack the rest.

Each stage takes the previous stage's output and the corpus folder, which holds the labels and the benchmark.
Null texts are treated as empty and deduplicated to one row, as are repeated rows. Filter stages return their rows
unchanged, including any extra columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.llm import queries
from duecast.llm.decontamination import drop_contaminated
from duecast.llm.exact_dedup import drop_exact_duplicates
from duecast.llm.packing import assemble_sequences
from duecast.llm.simhash import drop_near_duplicates
from duecast.llm.toxicity import drop_toxic
from duecast.sources.folders import (
    check_job_fingerprint,
    find_completed_attempts,
    new_output_path,
    run_once,
)

SEQUENCES = "sequences"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(
        docs, queries.read_training_labels(spark, sf_dir, queries.TOXICITY_HOLDOUT)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, queries.BENCHMARK_WINDOW, queries.WORDS_PER_HIT
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and their position in the training sequences."""
    return queries.build_packing_plan(docs, with_ids=True)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the training sequences, and return the packed chunks.

    Each stage is materialized under ``output``. Rerunning with the same ``output`` resumes after the last completed
    stage.
    """
    output = output or new_output_path(spark, "corpus")
    check_job_fingerprint(spark, output, str(sf_dir))

    def materialize(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(
            run_once(
                spark, f"{output}/{name}", lambda path: compute().write.parquet(path)
            )
        )

    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(name, partial(stage, spark, docs, sf_dir))
    materialize(SEQUENCES, partial(assemble_sequences, docs))
    return docs


def read_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Read the training sequences (sequence_id, ids, offsets) written by a completed ``run``."""
    return spark.read.parquet(
        find_completed_attempts(spark, f"{output}/{SEQUENCES}")[SEQUENCES]
    )
