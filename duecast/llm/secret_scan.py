"""Detect credentials in text by known formats and by the guess cost of values in credential contexts.

Three formats are always reported. In addition, any value in a credential context (after a key name, or in an
authorization header, URL or command line) is scored by ``GuessCostEstimator``. Low-cost values such as prose and
placeholders are ignored; the rest are reported. The dictionary is built from the corpus's most frequent words, so
this works in any language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from duecast.llm.guess_cost import MIN_WORD, GuessCostEstimator
from duecast.llm.spans import redact
from duecast.llm.tasks import (
    SLICE_BYTES,
    broadcast_with_class,
    iter_text_slices,
    materialize,
    text_udf,
    select_texts,
)
from duecast.llm.words import ALPHANUMERIC_BYTES, Words


class SecretFormat(NamedTuple):
    pattern: re.Pattern
    secret_group: int
    min_length: int


# Credential assignments, AWS access key IDs and long hex strings.
FORMATS = {
    "assign": SecretFormat(
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        secret_group=2,
        min_length=8,
    ),
    "access": SecretFormat(re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": SecretFormat(re.compile("[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*FORMATS, "guessable", "strong"]

_SECRET_NAME_PATTERN = (
    r"pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|(?:api|access|private|auth)[ _-]?key"
    r"|kennwort|contraseña|mot de passe"
)
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.]))"""
# Contexts in which credentials appear; the last matched group captures the value.
CONTEXT_REGEXES = [
    re.compile(
        rf"""(?:{_SECRET_NAME_PATTERN})(?:[_-]?key)?["']?(?: *(?::=|=>|[:=]) *| (?:is|ist|est|es):? +){_SECRET_VALUE_PATTERN}""",
        re.I,
    ),
    re.compile(rf"--(?:{_SECRET_NAME_PATTERN}) +{_SECRET_VALUE_PATTERN}", re.I),
    re.compile(r"(?:\bbearer|authorization: *basic) +([\w+/=.~-]*[\w=])", re.I),
    re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
]
# Variables, templates, function calls and tags are references to a credential, not the credential itself.
PLACEHOLDER_REGEX = re.compile(
    r"\$[A-Z_]+|\$?\{.*|%\(?\w+[%)].*|<.*>|[\w.]+[(\[](?:.*[)\]])?"
)
# Matches every text that a format or context regex matches. It runs as an automaton, without backtracking.
PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME_PATTERN}|bearer |basic )|://|AKIA|[0-9a-f]{{32}}"
)

DICTIONARY_SIZE = 30_000
MAX_WORD_BYTES = 24
GUESSABLE_BITS, STRONG_BITS = 20, 50
MIN_VALUE_LENGTH = 6
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, bits: double>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "bits": pa.float64(),
        }
    )
)


def find_secrets(
    documents: DataFrame, dictionary: Sequence[str] | None = None
) -> DataFrame:
    """Return (doc_id, spans, redacted) for every row, including duplicates. Null text is treated as empty (no spans).

    Spans are (kind, start, end, bits), sorted by start and then by ``KINDS`` order. ``bits`` is the guess cost of a
    value in a credential context, and null for a standalone access key or hex string.
    Format spans cover the whole match; ``guessable`` and ``strong`` spans cover only the value.
    ``dictionary`` lists common words, most frequent first, and defaults to ``collect_frequent_words(documents)``.
    """
    broadcast_estimator = broadcast_with_class(
        documents.sparkSession,
        GuessCostEstimator(
            collect_frequent_words(documents) if dictionary is None else dictionary
        ),
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        prefiltered_texts = pc.if_else(
            pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
        ).to_pylist()
        return pa.array(
            [
                _spans(text, broadcast_estimator.value) if text else []
                for text in prefiltered_texts
            ],
            SPANS_ARROW_TYPE,
        )

    scanned = select_texts(documents).withColumn(
        "spans", text_udf(scan_batch, SPANS_SCHEMA)("text")
    )
    return scanned.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def collect_frequent_words(
    documents: DataFrame, max_words: int = DICTIONARY_SIZE
) -> list[str]:
    """Return up to ``max_words`` of the corpus's most frequent words, in descending order of frequency.

    Words that contain digits or occur only once are excluded. Words tied at the cutoff are all kept or all dropped.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                words, counts = (
                    Words.of(batch["text"][row_slice], ALPHANUMERIC_BYTES, lower=True)
                    .values.value_counts()
                    .flatten()
                )
                yield pa.record_batch(
                    {"word": words.cast(pa.binary()).view(pa.string()), "uses": counts}
                )

    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_words, "word string, uses bigint")
    )
    eligible_words = partial_counts.where(
        octet_length("word").between(MIN_WORD, MAX_WORD_BYTES)
        & ~col("word").rlike("[0-9]")
    )
    word_counts = materialize(
        eligible_words.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") > 1),
        "words",
    )
    # The cutoff comes from a histogram, because a plain top-k would collect k words from every partition.
    histogram = (
        word_counts.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(max_words + 1)
        .collect()
    )
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    frequency_cutoff = next(
        (
            bucket.uses
            for bucket, cumulative in zip(histogram, cumulative_counts)
            if cumulative > max_words
        ),
        0,
    )
    top_words = word_counts.where(col("uses") > frequency_cutoff).toArrow()
    return top_words.sort_by([("uses", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def _spans(
    text: str, estimator: GuessCostEstimator
) -> list[tuple[str, int, int, float | None]]:
    estimate_bits = cache(estimator.bits)
    spans = {
        (kind, *match.span(), estimate_bits(match[group]) if group else None)
        for kind, (pattern, group, min_length) in FORMATS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    }
    for match in (match for regex in CONTEXT_REGEXES for match in regex.finditer(text)):
        value = match[match.lastindex]
        if (
            len(value) >= MIN_VALUE_LENGTH
            and not PLACEHOLDER_REGEX.fullmatch(value)
            and (bits := estimate_bits(value)) >= GUESSABLE_BITS
        ):
            spans.add(
                (
                    "strong" if bits >= STRONG_BITS else "guessable",
                    *match.span(match.lastindex),
                    bits,
                )
            )
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
