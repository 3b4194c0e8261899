"""PII detection: select candidate spans that a rule confirms or that the boosted-tree classifier scores highly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    floor,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from duecast.functions.aggregates import row_count
from duecast.functions.hashing import uniform
from duecast.llm.pii.boosting import BoostingSettings, fit_boosted_classifier
from duecast.llm.pii.candidates import KINDS, generate_candidates
from duecast.llm.pii.examples import generate_annotated_examples
from duecast.llm.pii.features import feature_bitmask
from duecast.llm.rows import ROW_KEY, row_key
from duecast.llm.spans import redact
from duecast.llm.tasks import materialize, select_texts
from duecast.operators.joins import Lookup

CALIBRATION_FRACTION = 0.3
TARGET_PRECISION = 0.98
THRESHOLD_STEPS = 100
# Never redact a span that is more likely a false positive than not, regardless of its kind's precision.
MIN_THRESHOLD = 0.5


def find_pii(
    documents: DataFrame,
    annotated: DataFrame | None = None,
    precision: float = TARGET_PRECISION,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return (doc_id, spans, redacted) for every row, including duplicates. Null text is treated as empty (no spans).

    Spans are (kind, start, end, certain, score), sorted by ``KINDS`` order and then by start. Rule-based decisions
    take precedence. Any other span is selected if its score meets its kind's threshold and no selected span contains it.

    The classifier is trained on ``annotated`` (doc_id, text, spans) rows, synthetic by default, plus weak labels from
    applying the rules to the documents. Thresholds are calibrated to ``precision`` on held-out annotated rows.
    """
    annotated = (
        materialize(generate_annotated_examples(documents.sparkSession), "examples")
        if annotated is None
        else annotated
    )
    candidates = materialize(_featurize_candidates(documents), "candidates")
    labelled = materialize(_label_candidates(annotated), "labelled-candidates")

    is_calibration = uniform(ROW_KEY, "calibration") < CALIBRATION_FRACTION
    training = labelled.where(~is_calibration).select(
        "features", "label", lit(1.0).alias("weight")
    )
    score = fit_boosted_classifier(
        training.unionByName(_build_weak_labels(candidates)), settings
    )
    thresholds = calibrate_thresholds(
        labelled.where(is_calibration).withColumn("score", score), precision
    )

    threshold = coalesce(
        *[
            when(col("kind") == kind, thresholds.get(kind, float("inf")))
            for kind in KINDS
        ]
    )
    selected = candidates.withColumn("score", score).where(
        coalesce("certain", col("score") >= threshold)
    )
    texts = Lookup.of(_collect_spans_by_row(selected)).attach_to(
        select_texts(documents).select("*", row_key()), [ROW_KEY]
    )
    spans = coalesce("spans", array())
    return texts.select(
        "doc_id", spans.alias("spans"), redact(col("text"), spans).alias("redacted")
    )


def calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return each kind's lowest threshold, if any, that achieves ``precision`` on the (kind, score, label) rows."""
    score_bucket = floor(col("score") * THRESHOLD_STEPS).alias("level")
    histogram = (
        scored.groupBy("kind", score_bucket)
        .agg(count_if("label").alias("right"), row_count().alias("all"))
        .collect()
    )
    thresholds = {}
    for kind in KINDS:
        for step in range(round(MIN_THRESHOLD * THRESHOLD_STEPS), THRESHOLD_STEPS):
            buckets = [
                row for row in histogram if row.kind == kind and row.level >= step
            ]
            if buckets and sum(row.right for row in buckets) >= precision * sum(
                row.all for row in buckets
            ):
                thresholds[kind] = step / THRESHOLD_STEPS
                break
    return thresholds


def _featurize_candidates(documents: DataFrame) -> DataFrame:
    candidates = generate_candidates(select_texts(documents).select(row_key(), "text"))
    return candidates.select(
        ROW_KEY, "kind", "start", "end", "certain", feature_bitmask().alias("features")
    )


def _label_candidates(annotated: DataFrame) -> DataFrame:
    """Label each candidate as positive if it exactly matches one of its text's annotated spans."""

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    with_annotations = _featurize_candidates(annotated).join(
        annotated.select(row_key(), "spans").distinct(), ROW_KEY
    )
    return with_annotations.select(
        ROW_KEY,
        "kind",
        "features",
        exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
    )


def _build_weak_labels(candidates: DataFrame) -> DataFrame:
    """Convert rule-based decisions to weak labels, weighted by log count so a large corpus cannot dominate training."""
    grouped = candidates.where(col("certain").isNotNull()).groupBy(
        "features", col("certain").alias("label")
    )
    return grouped.agg(log1p(row_count()).alias("weight"))


def _collect_spans_by_row(selected: DataFrame) -> DataFrame:
    selected = selected.fillna({"certain": False})
    span_window = Window.partitionBy(ROW_KEY).orderBy(
        "start", desc("end"), desc("certain"), desc("score"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_keep = col("certain") | (col("end") > zeroifnull(max_previous_end))
    retained = selected.withColumn("stays", should_keep).where("stays")
    span = struct("kind", "start", "end", "certain", "score").alias("span")
    sorted_spans = array_sort(
        collect_list(struct(array_position(lit(KINDS), col("kind")), span))
    )
    return retained.groupBy(ROW_KEY).agg(sorted_spans["span"].alias("spans"))
