"""Per-node row counts for a tree model."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    posexplode_outer,
    sort_array,
)

from duecast.operators.encoding import CategoryEncoder
from duecast.sources.schemas import create_small_dataframe
from duecast.trees.model import Model, Tree, unpack_codes
from duecast.trees.scoring import leaf_indexes

_NODE_SCHEMA = (
    "iteration int, node int, path array<int>, leaf int, leaf_value double, "
    "feature string, threshold double, codes array<int>, missing_left boolean"
)
_NODE_KEY_COLUMNS = ["iteration", "node"]


def count_rows_per_node(
    df: DataFrame,
    model: Model,
    encoder: CategoryEncoder,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return each node of a single-output model with its split or leaf value and row counts.

    Each entry in ``conditions`` adds a column counting the matching rows of ``df`` that reach the node.
    The root is node 1, and node n has children 2n and 2n + 1. Categorical splits list their ``left_values``.
    """
    node_records = [
        node for tree in model.used_trees for node in _iter_node_records(tree, model)
    ]
    nodes_df = create_small_dataframe(df.sparkSession, node_records, _NODE_SCHEMA)
    row_leaves_df = df.select(
        "*", posexplode_outer(leaf_indexes(df, model)).alias("tree", "leaf")
    )
    leaf_counts_df = row_leaves_df.groupBy(
        (col("tree") + 1).alias("iteration"), "leaf"
    ).agg(*[count_if(condition).alias(name) for name, condition in conditions.items()])
    path_counts_df = leaf_counts_df.join(nodes_df, ["iteration", "leaf"]).withColumn(
        "node", explode("path")
    )
    node_counts_df = path_counts_df.groupBy(*_NODE_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in conditions]
    )

    codes_df = nodes_df.select(
        *_NODE_KEY_COLUMNS,
        col("feature").alias("field"),
        explode("codes").alias("code"),
    )
    decoded_df = codes_df.join(encoder.codes.rows, ["field", "code"])
    left_values_df = decoded_df.groupBy(*_NODE_KEY_COLUMNS).agg(
        sort_array(collect_list("value")).alias("left_values")
    )
    report_df = (
        nodes_df.join(left_values_df, _NODE_KEY_COLUMNS, "left")
        .join(node_counts_df, _NODE_KEY_COLUMNS, "left")
        .fillna(0, list(conditions))
    )
    return report_df.select(
        *_NODE_KEY_COLUMNS,
        "feature",
        "threshold",
        "left_values",
        "missing_left",
        "leaf_value",
        *conditions,
    )


def _iter_node_records(tree: Tree, model: Model) -> Iterator[tuple]:
    paths = {0: [1]}
    for position, node in enumerate(tree.nodes.tolist()):
        (
            index,
            value,
            _,
            feature,
            threshold,
            default_left,
            _,
            left_child,
            packed_codes,
        ) = node
        path = paths.pop(position)
        if left_child:
            paths |= {
                left_child + side: [*path, 2 * path[-1] + side] for side in (0, 1)
            }
            split_condition = (
                (None, unpack_codes(packed_codes))
                if packed_codes
                else (threshold, None)
            )
            yield tree.iteration, path[-1], path, None, None, model.feature_names[
                feature
            ], *split_condition, default_left
        else:
            yield tree.iteration, path[-1], path, index, value
