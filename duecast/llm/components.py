"""Distributed connected components, computed without collecting the graph to the driver.

Two steps alternate until the graph is a star forest (based on Kiveris et al., 2014). Contraction co-locates each
node's edges to smaller nodes and replaces every component within a batch with a star rooted at its smallest node.
Pointer jumping then redirects each edge from its smaller endpoint to that endpoint's parent, halving path lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from duecast.llm.tasks import materialize
from duecast.operators.joins import salted_join

EDGES_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is the root: the smallest node in its component.

    ``edges`` has the same two columns and is treated as undirected; duplicates, self-loops and nulls are ignored.
    """
    edge_cols = ["node", "parent"]
    edges = (
        edges.where(col("node") != col("parent"))
        .select(greatest(*edge_cols), least(*edge_cols))
        .toDF(*edge_cols)
    )
    while True:
        partitioned_df = (
            edges.distinct().repartition("node").sortWithinPartitions("node")
        )
        edges = materialize(
            partitioned_df.mapInArrow(_contract_partition, EDGES_SCHEMA), "links"
        )
        if _is_star_forest(edges):
            return edges
        grandparents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        edges = (
            salted_join(edges, grandparents, ["parent"])
            .select("node", coalesce("grandparent", "parent"))
            .toDF(*edge_cols)
        )


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component, sorted by node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "parent": nodes[parent[children]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to stars, carrying over the last edge because its node may continue in the next batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        endpoints = (
            np.concatenate([chunk[column].to_numpy() for chunk in [*carryover, batch]])
            for column in ("node", "parent")
        )
        contracted = contract_to_stars(*endpoints)
        yield contracted[:-1]
        carryover = [contracted[-1:]]
    yield from carryover


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    is_non_leaf_child = (F.min("side") == 0) & (count("side") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )
