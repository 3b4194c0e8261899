"""Regex generators for candidate PII spans, and validation rules that confirm some of the matches.

Patterns use possessive quantifiers and match only from the start of a run, so a very long run of digits or letters
takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from duecast.llm.rows import ROW_KEY

KINDS = ["email", "ip", "card", "phone"]
CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Return the Luhn sum of a digit string. Every second digit from the right counts as the digit sum of its double."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )


def is_card(value: Column) -> Column:
    return when(
        length(extract_digits(value)).between(13, 19),
        luhn_sum(extract_digits(value)) % 10 == 0,
    ).otherwise(False)


def is_address(value: Column) -> Column:
    return value.rlike(rf"^(?>{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}$")


def is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """Runs ``pattern`` only on texts that pass the prefilter named by ``sign``. Matches that pass ``rule`` are certain."""

    kind: str
    sign: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) |\.)"
_OBFUSCATED_LOCAL_PART = rf"{_LOCAL}++(?:{_DOT}{_LOCAL}++){{0,3}}+"
# Cheap prefilters that let most texts skip most of the patterns.
PREFILTER_PATTERNS = {
    "has_at": "@",
    "has_digit": "[0-9]",
    "has_spelled_at": rf"[ \[(](?:at|AT|@)[ \])] ?{_LABEL}{_DOT}[A-Za-z0-9]",
}
CANDIDATE_GENERATORS = [
    CandidateGenerator(
        "email",
        "has_at",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", "has_digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address
    ),
    CandidateGenerator("card", "has_digit", r"[0-9](?:[ -]?[0-9])++", is_card),
    CandidateGenerator("phone", "has_digit", r"\+[0-9][ ().0-9-]+[0-9]", is_phone),
    CandidateGenerator(
        "email",
        "has_spelled_at",
        rf"(?<!{_LOCAL}){_OBFUSCATED_LOCAL_PART}{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"\d(?<!\d\d)\d{3}([ ._-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})\b",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"[+(]?[0-9](?<![0-9]{2})(?:[ ()./-]{0,2}[0-9]){6,14}+(?![0-9])",
    ),
]


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return (row_key, kind, start, end, value, before, after, certain) for every match in (row_key, text) rows.

    ``certain`` is the result of the generator's rule, or null if it has none. A match's offset is the cumulative
    length of the preceding matches and the gaps between them, and its context is taken from the adjacent gaps.
    """
    flagged = texts.withColumns(
        {
            flag: col("text").rlike(pattern)
            for flag, pattern in PREFILTER_PATTERNS.items()
        }
    )
    scans = array_compact(
        array(
            *[
                _scan(index, generator)
                for index, generator in enumerate(CANDIDATE_GENERATORS)
            ]
        )
    )
    matches_with_gaps = arrays_zip(
        "values", "gaps", F.slice("gaps", 2, size("values")).alias("next")
    )
    matches = (
        flagged.select(ROW_KEY, inline(scans))
        .select(
            ROW_KEY,
            "generator",
            posexplode(matches_with_gaps).alias("place", "stretch"),
        )
        .select(
            ROW_KEY,
            "generator",
            "place",
            col("stretch.values").alias("value"),
            length("stretch.gaps").alias("gap"),
            right("stretch.gaps", lit(CONTEXT_BEFORE)).alias("before"),
            left("stretch.next", lit(CONTEXT_AFTER)).alias("after"),
        )
        .where(col("value").isNotNull())
        .distinct()
    )
    cumulative_window = (
        Window.partitionBy(ROW_KEY, "generator")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window).cast("int")
    )
    rule_results = [
        when(col("generator") == i, g.rule(col("value")))
        for i, g in enumerate(CANDIDATE_GENERATORS)
        if g.rule
    ]
    return spans.select(
        ROW_KEY,
        lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            col("generator")
        ].alias("kind"),
        (col("end") - length("value")).alias("start"),
        "end",
        "value",
        "before",
        "after",
        coalesce(*rule_results).alias("certain"),
    )


def _scan(index: int, generator: CandidateGenerator) -> Column:
    values = regexp_extract_all("text", lit(generator.pattern), 0).alias("values")
    gaps = split("text", generator.pattern).alias("gaps")
    return when(
        col(generator.sign), struct(lit(index).alias("generator"), values, gaps)
    )
