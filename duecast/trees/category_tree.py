"""A regression tree for high-cardinality categorical features, which may have a distinct value per row.

Label sums are keyed by (node, category, value) and ranked in range slices, and each split's value set is stored in a
table that rows are joined to. Neither the driver nor any single task holds all values of a category; only one row per
split is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from duecast.functions import ColumnOrName, as_column
from duecast.operators.joins import Lookup
from duecast.operators.running import with_running_totals, slice_if_large
from duecast.sources.folders import checkpoint_frame
from duecast.sources.schemas import create_small_dataframe
from duecast.trees.splits import TIE_TOLERANCE

ROOT_NODE_ID = 1
_NODES_SCHEMA = "node int, rows bigint, mean double, category string, cut double"
_MEMBERS_SCHEMA = "node int, value string"


@dataclass(frozen=True)
class CategoryTree:
    """A binary tree in which node n routes rows whose value is in its member set to node 2n, and the rest to 2n + 1.

    Attributes:
        nodes: Each node's training row count (``rows``) and ``mean`` label. Split nodes also have a ``category`` and
            a ``cut``, which is the highest mean label among the member values.
        members: The (node, value) pairs routed to the left child. Values are compared as strings, and null is treated
            as a regular value.
    """

    nodes: DataFrame
    members: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categories: Sequence[str],
        label: ColumnOrName,
        max_depth: int = 3,
        min_rows: int = 20,
    ) -> CategoryTree:
        """Fit a tree whose splits minimize squared error while leaving at least ``min_rows`` on each side.

        The optimal value set is a prefix of the values sorted by mean label (Fisher 1958), so only prefixes are
        evaluated. Ties are broken by category order, then by the lower threshold. Rows with a null label are ignored.
        """
        label = as_column(label).cast("double")
        spark = df.sparkSession
        values = array(*[col(name).cast("string") for name in categories]).alias(
            "values"
        )
        grouped_df = (
            df.where(label.isNotNull())
            .groupBy(values)
            .agg(*_sum_aggregates(lit(1), label))
        )
        grouped_df = checkpoint_frame(grouped_df).withColumn("node", lit(ROOT_NODE_ID))
        num_rows, label_sum = grouped_df.agg(*_sum_aggregates("rows", "total")).first()
        nodes = {ROOT_NODE_ID: (num_rows or 0, num_rows and label_sum / num_rows)}
        member_dfs = [create_small_dataframe(spark, [], _MEMBERS_SCHEMA)]
        for _ in range(max_depth if categories else 0):
            exploded_df = grouped_df.select(
                "*", posexplode("values").alias("category", "value")
            )
            sums_df = exploded_df.groupBy("node", "category", "value").agg(
                *_sum_aggregates("rows", "total")
            )
            sums_df = checkpoint_frame(
                sums_df.withColumn("mean", col("total") / col("rows"))
            )
            if not (splits := _find_best_splits(sums_df, min_rows)):
                break
            for split in splits:
                nodes[split.node] += categories[split.category], split.mean
                right_rows = split.rows_total - split.rows_running
                nodes[2 * split.node] = (
                    split.rows_running,
                    split.total_running / split.rows_running,
                )
                nodes[2 * split.node + 1] = (
                    right_rows,
                    (split.total_total - split.total_running) / right_rows,
                )
            splits_df = create_small_dataframe(
                spark,
                [split[:3] for split in splits],
                "node int, category int, cut double",
            )
            member_dfs.append(
                sums_df.join(splits_df, ["node", "category"])
                .where("mean <= cut")
                .select("node", "value")
            )
            split_columns = {
                split.node: col("values")[split.category] for split in splits
            }
            grouped_df = _route_to_children(
                grouped_df.where(col("node").isin(*split_columns)),
                split_columns,
                member_dfs[-1],
                "node",
            )
        nodes_df = create_small_dataframe(
            spark, [(node, *fields) for node, fields in nodes.items()], _NODES_SCHEMA
        )
        return cls(nodes_df.coalesce(1), reduce(DataFrame.union, member_dfs))

    def save(self, folder: str) -> None:
        self.members.write.parquet(f"{folder}/members.parquet")
        self.nodes.write.parquet(f"{folder}/nodes.parquet")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryTree:
        nodes_df = spark.read.schema(_NODES_SCHEMA).parquet(f"{folder}/nodes.parquet")
        return cls(
            nodes_df,
            spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{folder}/members.parquet"),
        )

    def place(self, df: DataFrame, output_col: str = "leaf") -> DataFrame:
        """Add each row's leaf ID as ``output_col``, plus the leaf's ``<output_col>_rows`` and ``<output_col>_mean``."""
        splits = dict(
            self.nodes.dropna(subset="category").select("node", "category").collect()
        )
        df = df.withColumn(output_col, lit(ROOT_NODE_ID))
        for level in sorted({node.bit_length() for node in splits}):
            split_columns = {
                node: col(splits[node]).cast("string")
                for node in splits
                if node.bit_length() == level
            }
            df = _route_to_children(
                df,
                split_columns,
                self.members.where(col("node").isin(*split_columns)),
                output_col,
            )
        leaves_df = self.nodes.select("node", "rows", "mean").toDF(
            output_col, f"{output_col}_rows", f"{output_col}_mean"
        )
        return Lookup.of(leaves_df).attach_to(df, [output_col])


def _sum_aggregates(count_col: ColumnOrName, total_col: ColumnOrName) -> list[Column]:
    return [F.sum(count_col).alias("rows"), F.sum(total_col).alias("total")]


def _find_best_splits(sums_df: DataFrame, min_rows: int) -> list[Row]:
    """Return the best split of each splittable node as (node, category, mean), with its running and total sums."""
    keys = ["node", "category", "mean"]
    # Group by mean, because a threshold cannot separate values with the same mean.
    sums_by_mean = Lookup.of(
        sums_df.groupBy(keys).agg(*_sum_aggregates("rows", "total"))
    )
    candidates_df = with_running_totals(
        slice_if_large(sums_by_mean, keys), keys[:2], ["mean"], ["rows", "total"]
    )
    left_rows = col("rows_running")
    left_total = col("total_running")
    right_rows = col("rows_total") - left_rows
    right_total = col("total_total") - left_total
    score = left_total * left_total / left_rows + right_total * right_total / right_rows
    candidates_df = checkpoint_frame(
        candidates_df.where(
            least(left_rows, right_rows) >= max(min_rows, 1)
        ).withColumn("score", score)
    )
    with_min_score_df = candidates_df.join(
        candidates_df.groupBy("node").agg(
            (F.max("score") * (1 - TIE_TOLERANCE)).alias("enough")
        ),
        "node",
    )
    first_split = F.min(
        struct(*keys, "rows_running", "rows_total", "total_running", "total_total")
    ).alias("cut")
    return (
        with_min_score_df.where(col("score") >= col("enough"))
        .groupBy("node")
        .agg(first_split)
        .select("cut.*")
        .collect()
    )


def _route_to_children(
    df: DataFrame,
    split_columns: Mapping[int, Column],
    members_df: DataFrame,
    node_col: str,
) -> DataFrame:
    """Route rows of the nodes in ``split_columns`` to their child nodes. The struct join key makes the join null-safe."""
    node = col(node_col)
    value = coalesce(
        *[when(node == node_id, column) for node_id, column in split_columns.items()]
    )
    lookup = Lookup.of(
        members_df.select(
            struct("node", "value").alias("_member"), lit(0).alias("_side")
        )
    )
    keyed_df = df.withColumn(
        "_member", struct(node.alias("node"), value.alias("value"))
    )
    child = when(
        node.isin(*split_columns), 2 * node + coalesce("_side", lit(1))
    ).otherwise(node)
    return (
        lookup.attach_to(keyed_df, ["_member"])
        .withColumn(node_col, child)
        .drop("_member", "_side")
    )
