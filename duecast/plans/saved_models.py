"""Plans for inspecting and truncating saved models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from duecast.jobs.select import top_features
from duecast.session import run_concurrently
from duecast.sources.folders import new_output_path
from duecast.sources.models import ModelStore
from duecast.trees import inspection


def model_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all saved trees into a single table of nodes."""
    model_store = ModelStore(spark, folder)
    return inspection.node_table(model_store.models, model_store.trees)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the split count and gain per model and feature. Only features used in a split are ranked."""
    model_store = ModelStore(spark, folder)
    importance = inspection.importance(model_store.models, model_store.trees)
    return importance.withColumn(
        "split_rank", when(col("splits") > 0, col("feature_rank"))
    ).drop("feature_rank")


def top_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features chosen by the saved selector model for imputation and for final training."""
    return top_features(ModelStore(spark, folder))


def split_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of split thresholds per model and feature."""
    model_store = ModelStore(spark, folder)
    return inspection.threshold_histogram(model_store.models, model_store.trees)


def trim_saved_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save three versions of every model and return summary statistics of the reloaded copies.

    The versions are the full model, the model truncated at its best iteration, and the model minus its last iteration.
    """
    output, model_store = output or new_output_path(spark, "trimmed"), ModelStore(
        spark, folder
    )
    last_iterations = model_store.trees.groupBy("model_name").agg(
        F.max("iteration").alias("last")
    )
    last_iteration = col("last")
    best_iteration = col("best_iteration")
    cutoffs = {
        "full": last_iteration,
        "best": coalesce(best_iteration, last_iteration),
        "rollback": last_iteration - 1,
    }

    def trim_models(version: str) -> DataFrame:
        models = model_store.models.join(
            last_iterations, "model_name", "left"
        ).withColumn("cut", cutoffs[version])
        trees = model_store.trees.join(models, "model_name").where(
            col("iteration") <= col("cut")
        )
        models = models.withColumn(
            "best_iteration", when(best_iteration <= col("cut"), best_iteration)
        )
        trimmed_store = ModelStore(spark, f"{output}/{version}").write(models, trees)
        model_stats = inspection.model_shapes(trimmed_store.models, trimmed_store.trees)
        return model_stats.select(
            "model_name", lit(version).alias("version"), *model_stats.columns[1:]
        )

    return reduce(DataFrame.union, run_concurrently(spark, trim_models, cutoffs))
