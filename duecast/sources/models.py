"""Model persistence: a model metadata table and a tree table stored in the same directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from duecast.session import run_concurrently
from duecast.sources.schemas import TABLE_SCHEMAS, create_small_dataframe
from duecast.trees.model import Model, Tree, nodes_from_json, nodes_to_json

# Loaded models are sent to every scoring task, where this much stored JSON takes up about 500 MB.
MAX_MODEL_BYTES = 1 << 30
TREES_PER_FILE = 5_000

HISTORY_SCHEMA = "model_name string, iteration int, dataset string, metric string, metric_value double"


class ModelStore:
    """Reads and writes the models in a directory. Models trained here and externally share the same format."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def models(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS["saved_models"]).parquet(
            self._path("saved_models")
        )

    @property
    def trees(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS["saved_trees"]).parquet(
            self._path("saved_trees")
        )

    @property
    def history(self) -> DataFrame:
        """The metrics recorded during training."""
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self._path("history"))

    def load(self, *names: str, max_bytes: int = MAX_MODEL_BYTES) -> list[Model]:
        """Load models for scoring, after checking that they are small enough to be sent to tasks."""
        name_filter = col("model_name").isin(*names)
        trees_df = self.trees.where(name_filter)
        queries = [
            self.models.where(name_filter),
            trees_df.agg(zeroifnull(F.sum(octet_length("tree_structure")))),
        ]
        model_rows, [[stored_bytes]] = run_concurrently(
            self.spark, lambda query: query.collect(), queries
        )
        metadata_by_model = {row.model_name: row for row in model_rows}
        if missing := [name for name in names if name not in metadata_by_model]:
            raise KeyError(f"{self.folder} has no model named {', '.join(missing)}")
        if stored_bytes > max_bytes:
            raise ValueError(
                f"{stored_bytes} bytes of trees are too many to load; trim the models or raise max_bytes"
            )

        trees_by_model: dict[str, list[Tree]] = {name: [] for name in names}
        for row in sorted(
            trees_df.collect(), key=lambda row: (row.iteration, row.class_id)
        ):
            nodes = nodes_from_json(row.tree_structure)
            trees_by_model[row.model_name].append(
                Tree(row.iteration, row.class_id, row.shrinkage, nodes)
            )
        return [
            _build_model(metadata_by_model[name], trees_by_model[name])
            for name in names
        ]

    def save(
        self,
        models: Sequence[Model],
        history: Sequence[Sequence] | DataFrame | None = None,
    ) -> ModelStore:
        """Save models and optional training history (``HISTORY_SCHEMA``). The directory must not contain models yet."""
        model_rows = [
            (m.name, m.objective, m.num_class, m.best_iteration, list(m.feature_names))
            for m in models
        ]
        model_tree_pairs = [
            (model.name, tree) for model in models for tree in model.trees
        ]
        tree_rows = [
            (
                tree_id,
                name,
                tree.iteration,
                tree.class_id,
                tree.shrinkage,
                nodes_to_json(tree.nodes),
            )
            for tree_id, (name, tree) in enumerate(model_tree_pairs)
        ]
        if history is not None and not isinstance(history, DataFrame):
            history = create_small_dataframe(
                self.spark, history, HISTORY_SCHEMA
            ).coalesce(1)
        return self.write(
            create_small_dataframe(
                self.spark, model_rows, TABLE_SCHEMAS["saved_models"]
            ).coalesce(1),
            create_small_dataframe(
                self.spark, tree_rows, TABLE_SCHEMAS["saved_trees"]
            ).coalesce(len(tree_rows) // TREES_PER_FILE + 1),
            history,
        )

    def write(
        self,
        models_df: DataFrame,
        trees_df: DataFrame,
        history_df: DataFrame | None = None,
    ) -> ModelStore:
        """Like ``save``, but for models that are already DataFrames."""
        tables = {
            "saved_models": models_df.select(TABLE_SCHEMAS["saved_models"].names),
            "saved_trees": trees_df.select(TABLE_SCHEMAS["saved_trees"].names),
            **({} if history_df is None else {"history": history_df}),
        }
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(self._path(name)),
            tables,
        )
        return self

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


def _build_model(metadata: Row, trees: Sequence[Tree]) -> Model:
    features = tuple(metadata.feature_names)
    return Model(
        metadata.model_name,
        metadata.objective,
        metadata.num_class,
        features,
        tuple(trees),
        metadata.best_iteration,
    )
