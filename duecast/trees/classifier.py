"""Classifiers for labels of any type: classes are encoded as indices for training and decoded in predictions."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit

from duecast.functions import ColumnOrName, as_column
from duecast.functions.arrays import array_argmax
from duecast.operators.sampling import with_class_weights
from duecast.sources.models import ModelStore
from duecast.trees import objectives
from duecast.trees.boosting import Learner, EvaluationResult, fit_boosted_models
from duecast.trees.dataset import TrainingSet, holdout_part
from duecast.trees.model import Model
from duecast.trees.scoring import predictions
from duecast.trees.settings import TreeSettings

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Classifier:
    """A model named after its label column, together with the label's classes in ascending order."""

    model: Model
    classes: tuple[Hashable, ...]
    history: Sequence[EvaluationResult] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add per-class ``probabilities`` and the most probable class as ``predicted_<label>``."""
        scored_df = df.withColumn("probabilities", predictions(df, self.model))
        if self.model.num_class == 1:
            positive_prob = col("probabilities")[0]
            scored_df = scored_df.withColumn(
                "probabilities", array(1 - positive_prob, positive_prob)
            )
        predicted_class = lit(list(self.classes))[array_argmax("probabilities")]
        return scored_df.withColumn(f"predicted_{self.model.name}", predicted_class)

    def save(self, spark: SparkSession, folder: str) -> None:
        ModelStore(spark, folder).save([self.model], self.history)
        classes_df = spark.range(1, numPartitions=1).select(
            lit(list(self.classes)).alias("classes")
        )
        classes_df.write.parquet(f"{folder}/classes.parquet")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, label: str) -> Classifier:
        [model] = ModelStore(spark, folder).load(label)
        return cls(
            model,
            tuple(spark.read.parquet(f"{folder}/classes.parquet").first().classes),
        )


def fit_classifier(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: TreeSettings,
    *,
    held_out: ColumnOrName | None = None,
    weight: ColumnOrName | None = None,
    class_weights: Mapping[Hashable, float] | Literal["balanced"] | None = None,
    one_versus_all: bool = False,
    max_classes: int = MAX_CLASSES,
) -> Classifier:
    """Fit a classifier, using binary log loss for two classes and a multiclass objective otherwise.

    Each row's effective weight is its ``weight`` multiplied by its class weight.
    """
    classes = [
        row[0]
        for row in df.select(label)
        .dropna()
        .distinct()
        .orderBy(label)
        .take(max_classes + 1)
    ]
    if not 2 <= len(classes) <= max_classes:
        raise ValueError(f"{label} must have 2 to {max_classes} classes")
    multiclass_objective = objectives.OneVsAll if one_versus_all else objectives.Softmax
    objective = (
        objectives.BinaryLogLoss()
        if len(classes) == 2
        else multiclass_objective(len(classes))
    )

    held_out = lit(False) if held_out is None else as_column(held_out)
    weight = lit(1.0) if weight is None else as_column(weight)
    if class_weights is not None:
        explicit_weights = None if class_weights == "balanced" else class_weights
        df, weight = with_class_weights(
            df, label, explicit_weights, df.where(~held_out)
        ), weight * col("class_weight")

    class_index = array_position(lit(classes), col(label)) - 1
    dataset_options = {
        "part": holdout_part(held_out),
        "binning": settings.binning,
        "outputs": objective.outputs,
    }
    with TrainingSet(
        df, features, class_index, weight=weight, **dataset_options
    ) as dataset:
        [result] = fit_boosted_models(dataset, [Learner(label, objective, settings)])
    return Classifier(result.model, tuple(classes), result.history)
