"""Predefined reports over a corpus folder, each running one operator with its production settings.

The folder holds ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding, label) as
``<table>.parquet``. Reports contain digests instead of texts, so they are small enough to store and compare across runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from duecast.llm.decontamination import find_contamination
from duecast.llm.exact_dedup import find_exact_duplicates
from duecast.llm.labelled import in_fold
from duecast.llm.line_dedup import remove_common_lines
from duecast.llm.list_digests import EMPTY_LIST, compute_id_list_digests
from duecast.llm.packing import pack_best_fit, tokenize_and_split
from duecast.llm.pii.candidates import KINDS as PERSONAL_KINDS
from duecast.llm.pii.detection import find_pii
from duecast.llm.prefix_trie import build_prefix_trie
from duecast.llm.quality import fit_quality_model, score_quality
from duecast.llm.secret_scan import FORMATS as SECRET_FORMATS
from duecast.llm.secret_scan import find_secrets
from duecast.llm.simhash import find_near_duplicates
from duecast.llm.spans import count_spans_of_kind, format_spans
from duecast.llm.substring_dedup import remove_repeated_passages
from duecast.llm.token_counts import count_tokens
from duecast.llm.tokenizer import Tokenizer
from duecast.llm.toxicity import DEFAULT_THRESHOLD, find_toxic
from duecast.llm.vector_codes import QuantizationSettings, compress_vectors
from duecast.operators.joins import Lookup
from duecast.sources.folders import new_scratch_path

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKEN_LIMIT = 1024
PASSAGE_WORDS = 20
BENCHMARK_WINDOW = 13
WORDS_PER_HIT = 20
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
GOOD_QUALITY = 0.7
COMMON_LINE_DOCUMENTS = 10
VECTOR_CODES = QuantizationSettings(parts=4, entries=256, rounds=4, scale=1024)
# (fold index, number of folds) of the labels held out from training to evaluate each classifier.
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, folder: str, holdout: tuple[int, int]
) -> DataFrame:
    return read_table(spark, folder, "labels").where(~in_fold(*holdout))


def build_packing_plan(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ``ids``."""
    chunks = tokenize_and_split(
        documents, Tokenizer.named(VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    if not with_ids:
        return pack_best_fit(chunks.drop("ids"), SEQUENCE_TOKENS)
    packed = pack_best_fit(chunks, SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position after best-fit bin packing into 2,048-token sequences."""
    return build_packing_plan(read_table(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report word counts and a digest per document after removing 20-word passages seen earlier in the corpus."""
    deduplicated = remove_repeated_passages(read_table(spark, folder), PASSAGE_WORDS)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, the matching items, and whether it counts as contaminated."""
    documents = read_table(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(
        documents, benchmark, BENCHMARK_WINDOW, WORDS_PER_HIT
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens. Reuse the same ``cache`` path to tokenize only new texts."""
    cache = cache or new_scratch_path(spark, "token-counts")
    counts = count_tokens(read_table(spark, folder), Tokenizer.named(VOCABULARY), cache)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and the document retained from that group."""
    duplicate_groups = find_exact_duplicates(read_table(spark, folder))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document and the guess cost, in bits, of the weakest one."""
    rule_spans = F.filter("spans", lambda span: span["kind"].isin(*SECRET_FORMATS))
    report_columns = _span_report_columns(rule_spans, SECRET_FORMATS)
    return find_secrets(read_table(spark, folder)).select(
        *report_columns, array_min("spans.bits").alias("weakest_bits")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers and phone numbers in each document."""
    rule_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(read_table(spark, folder)).select(
        *_span_report_columns(rule_spans, PERSONAL_KINDS)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report the probability that each document is of good quality."""
    documents = read_table(spark, folder)
    model = fit_quality_model(
        documents, read_training_labels(spark, folder, QUALITY_HOLDOUT)
    )
    return score_quality(documents, model).select(
        *_score_report_columns(QUALITY_HOLDOUT, GOOD_QUALITY)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report the probability that each document is toxic, and whether its language's threshold rejects it."""
    scored = find_toxic(
        read_table(spark, folder), read_training_labels(spark, folder, TOXICITY_HOLDOUT)
    )
    return scored.select(
        *_score_report_columns(TOXICITY_HOLDOUT, DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report line counts and a digest per document after removing lines that occur in ten or more documents."""
    deduplicated = remove_common_lines(read_table(spark, folder), COMMON_LINE_DOCUMENTS)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_prefix_report`` on the folder's conversations."""
    return build_prefix_report(read_table(spark, folder, "conversations"))


def build_prefix_report(
    conversations: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Report each trie node's conversation count, subtree token savings, and a digest of the conv_ids ending there."""
    trie = build_prefix_trie(conversations, members)
    nodes = trie.nodes.join(
        compute_id_list_digests(trie.endings, "node", "conv_id"), "node", "left"
    )
    count_columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    endings_digest = coalesce("sha256", lit(EMPTY_LIST)).alias("ends_sha256")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_columns, endings_digest
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each embedding's four-byte code, the quantization error per vector and per label, and a codebook digest."""
    codes, codebooks, _ = compress_vectors(
        read_table(spark, folder, "embeddings"), VECTOR_CODES, keep=["label"]
    )
    # Wrap the label in a struct to make the join null-safe.
    codes = codes.withColumn("label", struct("label"))
    label_errors = Lookup.of(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return label_errors.attach_to(codes, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _span_report_columns(rule_spans: Column, kinds: Iterable[str]) -> list[Column]:
    """Return columns for the doc_id, per-kind counts and a digest of the rule-based spans, and the full span list."""
    return [
        col("doc_id"),
        *[count_spans_of_kind(rule_spans, kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def _score_report_columns(holdout: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), in_fold(*holdout).alias("held_out"), col("score"), predicted]
