"""Toxicity scoring with a convolutional network, and document filtering with per-language thresholds.

The score depends only on the text. It is less reliable for languages with few labels, so the rejection threshold
is calibrated per language, on all labelled documents held out from training.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
)

from duecast.functions.aggregates import row_count
from duecast.functions.hashing import uniform
from duecast.llm.labelled import SampleBounds, aggregate_labels, collect_labelled_sample
from duecast.llm.rows import ROW_KEY, drop_rows, row_key
from duecast.llm.tasks import broadcast_with_class, materialize, text_or_empty, text_udf
from duecast.llm.text_cnn import CnnSettings, TextCnn
from duecast.operators.joins import Lookup

SAMPLE_BOUNDS = SampleBounds(documents=20_000, text_bytes=48 << 20)
CALIBRATION_FRACTION = 0.15
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Regularises thresholds towards the default: a shift of 0.25 must avoid more than one misclassification.
THRESHOLD_SHIFT_PENALTY = 4


def find_toxic(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    settings: CnnSettings = CnnSettings(),
) -> DataFrame:
    """Train on ``labels.toxic`` (1 is toxic) and return (doc_id, score, threshold, rejected, row_key) for every row.

    The language is read from ``lang``. Null text is scored as the empty string, and duplicate rows get the same
    score. Rows whose language is missing or has no labels use the default threshold. If there is no labelled
    training text, every score is 0 and nothing is rejected.
    """
    is_calibration = uniform("doc_id", "calibration") < CALIBRATION_FRACTION
    score = _fit_and_score(documents, labels.where(~is_calibration), bounds, settings)
    lang = col("lang") if "lang" in documents.columns else lit(None).cast("string")
    scores = materialize(
        documents.select("doc_id", row_key(), lang.alias("lang"), score.alias("score")),
        "toxicity",
    )
    thresholds = Lookup.of(calibrate_thresholds(scores, labels.where(is_calibration)))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return thresholds.attach_to(scores, ["lang"]).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
        ROW_KEY,
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows that ``find_toxic`` rejects, preserving all input columns."""
    return drop_rows(documents, find_toxic(documents, labels).where("rejected"))


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (lang, threshold) minimising the penalised error on ``labels``, using per-language score histograms."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("level")
    labelled_scores = scores.join(aggregate_labels(labels, "toxic"), "doc_id")
    histogram = labelled_scores.groupBy("lang", score_bin, "label").agg(
        row_count().alias("documents")
    )
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (col("level") >= col("step")) != col("label")
    error_counts = candidates.groupBy("lang", "step").agg(
        F.sum(col("documents") * is_misclassified.cast("int")).alias("mistakes")
    )
    threshold = col("step") / THRESHOLD_STEPS
    cost = col("mistakes") + THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return error_counts.groupBy("lang").agg(
        min_by(threshold, struct(cost, "step")).alias("threshold")
    )


def _fit_model(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds, settings: CnnSettings
) -> TextCnn | None:
    sample = collect_labelled_sample(
        documents, aggregate_labels(labels, "toxic"), bounds
    ).thinned()
    return (
        TextCnn.fit(sample.texts, sample.labels, settings)
        if len(sample.labels)
        else None
    )


def _fit_and_score(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds, settings: CnnSettings
) -> Column:
    if (model := _fit_model(documents, labels, bounds, settings)) is None:
        return lit(0.0)
    # Release the training sample's memory, which Arrow would otherwise retain until the application exits.
    pa.default_memory_pool().release_unused()
    broadcast_model = broadcast_with_class(documents.sparkSession, model)
    return text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
    )(text_or_empty())
