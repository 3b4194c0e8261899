"""Column expressions for arrays of (kind, start, end) spans. Offsets are in code points and ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    concat,
    concat_ws,
    greatest,
    lit,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``. Overlapping spans are merged and use the first span's kind."""
    sorted_spans = array_sort(
        transform(spans, lambda span: struct(span["start"], span["end"], span["kind"]))
    )

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def append_span(acc: Column, span: Column) -> Column:
            segment = concat(
                slice_text(acc["end"], span["start"]), lit("["), span["kind"], lit("]")
            )
            redacted = when(
                span["start"] >= acc["end"], concat(acc["text"], segment)
            ).otherwise(acc["text"])
            return struct(
                redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
            )

        initial = struct(lit("").alias("text"), lit(0).alias("end"))
        return aggregate(
            sorted_spans,
            initial,
            append_span,
            lambda acc: concat(acc.text, substr(text, acc.end + 1)),
        )

    # Slice a character array, because slicing a UTF-8 string rescans it from the start each time.
    return when(size(spans) > 0, _let(split(text, ""), replace_spans)).otherwise(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
