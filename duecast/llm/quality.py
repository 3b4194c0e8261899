"""Document quality scoring with supervised subword embeddings.

The model is fitted on a bounded sample of labelled documents. It has a fixed size, so it is broadcast and each
text is scored in full without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.llm.labelled import SampleBounds, aggregate_labels, collect_labelled_sample
from duecast.llm.subword_model import SubwordModel, SubwordSettings
from duecast.llm.tasks import broadcast_with_class, text_udf, select_texts

SAMPLE_BOUNDS = SampleBounds(documents=8_000, text_bytes=16 << 20)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Fit a model that predicts ``labels.quality`` (1 is good) from text alone. With no labelled text, it scores 0.5."""
    sample = collect_labelled_sample(
        documents, aggregate_labels(labels, "quality"), bounds
    )
    return SubwordModel.fit(sample.texts, sample.labels.astype(int), 2, settings)


def score_quality(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates. Score is P(good); null text is treated as empty."""
    broadcast_model = broadcast_with_class(documents.sparkSession, model)
    score_udf = text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)[:, 1]),
        "double",
    )
    return select_texts(documents).select("doc_id", score_udf("text").alias("score"))
