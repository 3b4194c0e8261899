"""The fitted tree ensemble and the nested JSON serialization of its trees."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby

import numpy as np

LEAF = -1
# Threshold of a split that only separates non-missing from missing values.
MAX_THRESHOLD = np.finfo(float).max

# Parents precede their children, and a right child directly follows its ``left`` sibling. Categorical splits use a
# trailing ``members`` field instead of a threshold: a bitset of the category codes that go left.
_NODE_FIELDS = [
    ("index", "i4"),
    ("value", "f8"),
    ("count", "i8"),
    ("feature", "i4"),
    ("threshold", "f8"),
    ("default_left", "?"),
    ("gain", "f8"),
    ("left", "i4"),
]
NO_SPLIT = (LEAF, 0.0, False, 0.0, 0, b"")
# Up to this many nodes, evaluating every split on every row is faster than traversing the tree for each row.
SMALL_TREE = 511

# Keys of the serialized JSON, in node field order.
_LEAF_KEYS = ("leaf_index", "leaf_value", "leaf_count")
_SPLIT_KEYS = (
    "split_index",
    "internal_value",
    "internal_count",
    "split_feature",
    "threshold",
    "default_left",
    "split_gain",
)


def to_node_array(records: Sequence[tuple]) -> np.ndarray:
    """Convert node records to a structured array sized for the longest ``members`` bitset."""
    return np.array(
        records, _get_node_dtype(max(len(record[-1]) for record in records) or 1)
    )


@lru_cache
def _get_node_dtype(member_bytes: int) -> np.dtype:
    """Return the node dtype, cached so that it is serialized once per job rather than once per tree."""
    return np.dtype([*_NODE_FIELDS, ("members", f"S{member_bytes}")])


def nodes_from_json(text: str) -> np.ndarray:
    queue, nodes = [json.loads(text)], []
    for node in queue:
        if "left_child" in node:
            bitset = b""
            if node["decision_type"] == "==":
                bitset, node["threshold"] = (
                    pack_codes([int(code) for code in node["threshold"].split("||")]),
                    0.0,
                )
            elif node["decision_type"] != "<=":
                raise ValueError(f"unsupported decision type {node['decision_type']!r}")
            nodes.append((*[node[key] for key in _SPLIT_KEYS], len(queue), bitset))
            queue += [node["left_child"], node["right_child"]]
        else:
            nodes.append((*[node.get(key, 0) for key in _LEAF_KEYS], *NO_SPLIT))
    return to_node_array(nodes)


def nodes_to_json(nodes: np.ndarray) -> str:
    subtrees: dict[int, dict] = {}
    for position, (*fields, left, bitset) in reversed(list(enumerate(nodes.tolist()))):
        if left:
            children = {
                "decision_type": "<=",
                "left_child": subtrees[left],
                "right_child": subtrees[left + 1],
            }
            subtrees[position] = dict(zip(_SPLIT_KEYS, fields)) | children
            if bitset:
                subtrees[position] |= {
                    "decision_type": "==",
                    "threshold": "||".join(map(str, unpack_codes(bitset))),
                }
        else:
            subtrees[position] = dict(zip(_LEAF_KEYS, fields))
    return json.dumps(subtrees[0], separators=(",", ":"), allow_nan=False)


def pack_codes(codes: Sequence[int]) -> bytes:
    return np.packbits(np.bincount(codes)).tobytes()


def unpack_codes(bitset: bytes) -> list[int]:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitset, np.uint8))).tolist()


def goes_right(
    values: np.ndarray, threshold: float, default_left: bool, bitset: bytes
) -> np.ndarray:
    """Return a mask of the values that go right. Accepts doubles (NaN is missing) or bin indexes (0 is missing)."""
    if bitset:
        codes = values - 1 if values.dtype.kind == "u" else values
        return np.where(
            _is_missing(values), not default_left, ~np.isin(codes, unpack_codes(bitset))
        )
    if values.dtype.kind == "u":
        # Subtracting 1 wraps the missing bin around to the maximum unsigned value.
        return values > int(threshold) if default_left else values - 1 >= int(threshold)
    return values > threshold if default_left else ~(values <= threshold)


def find_leaf_positions(nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the position in ``nodes`` of each row's leaf, given a features x rows matrix."""
    if len(nodes) == 1:
        return np.zeros(columns.shape[1], np.uint8)
    if (
        len(nodes) > SMALL_TREE
        and isinstance(columns, np.ndarray)
        and (nodes["members"] == b"").all()
    ):
        return _descend(nodes, columns)
    # Subtracting these unsigned positions may wrap around, but adding the difference back cancels that out.
    leaves = dict(
        enumerate(np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes))))
    )
    for position, (*_, feature, threshold, default_left, _, left, bitset) in reversed(
        list(enumerate(nodes.tolist()))
    ):
        if left:
            left_leaves = leaves.pop(left)
            right_leaves = leaves.pop(left + 1)
            is_right = goes_right(columns[feature], threshold, default_left, bitset)
            leaves[position] = left_leaves + is_right.view(np.uint8) * (
                right_leaves - left_leaves
            )
    return leaves[0]


def lookup_leaf_values(
    nodes: np.ndarray, columns: np.ndarray, node_values: np.ndarray
) -> np.ndarray:
    """Return the entry of ``node_values`` for each row's leaf.

    With at most eight splits, the outcomes are packed into one byte and resolved by table lookup, without traversal.
    """
    records = nodes.tolist()
    splits = [node for node in records if node[-2]]
    if len(splits) > 8:
        return node_values.take(find_leaf_positions(nodes, columns))
    outcomes = np.zeros(columns.shape[1], np.uint8)
    for *_, feature, threshold, default_left, _, _, bitset in reversed(splits):
        outcomes += outcomes
        outcomes += goes_right(columns[feature], threshold, default_left, bitset).view(
            np.uint8
        )
    return node_values.take(
        _build_leaf_lookup_table(tuple(node[-2] for node in records))
    ).take(outcomes, mode="wrap")


@lru_cache(maxsize=4_096)
def _build_leaf_lookup_table(lefts: tuple[int, ...]) -> np.ndarray:
    """Map each outcome bitmask to a leaf position for this tree shape. Bit n is set if split n goes right."""
    splits = np.flatnonzero(lefts).tolist()
    outcomes = np.arange(1 << len(splits))
    table = np.zeros_like(outcomes)
    for bit, position in enumerate(splits):
        table = np.where(
            table == position, lefts[position] + (outcomes >> bit & 1), table
        )
    return table


def _descend(nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Traverse the tree one level at a time for all rows, so that the cost scales with depth."""
    lefts, features, thresholds, default_left = (
        nodes[key] for key in ("left", "feature", "threshold", "default_left")
    )
    positions = np.zeros(columns.shape[1], np.int32)
    active_rows = np.arange(columns.shape[1])
    while len(active_rows):
        current = positions[active_rows]
        values = columns[features[current], active_rows]
        positions[active_rows] = current = lefts[current] + np.where(
            _is_missing(values), ~default_left[current], values > thresholds[current]
        )
        active_rows = active_rows[lefts[current] > 0]
    return positions


def _is_missing(values: np.ndarray) -> np.ndarray:
    return values == 0 if values.dtype.kind == "u" else np.isnan(values)


@dataclass(frozen=True, eq=False)
class Tree:
    iteration: int
    class_id: int
    shrinkage: float
    nodes: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return lookup_leaf_values(self.nodes, columns, self.nodes["value"])

    def with_values(self, values: np.ndarray) -> Tree:
        nodes = self.nodes.copy()
        nodes["value"] = values
        return replace(self, nodes=nodes)


@dataclass(frozen=True, eq=False)
class Model:
    """A tree ensemble ordered by iteration and class. A class's raw score is the sum of its trees' predictions."""

    name: str
    objective: str
    num_class: int
    feature_names: tuple[str, ...]
    trees: tuple[Tree, ...]
    best_iteration: int | None = None

    @property
    def last_iteration(self) -> int:
        return self.trees[-1].iteration if self.trees else 0

    @property
    def used_trees(self) -> list[Tree]:
        """The trees used for prediction: those up to ``best_iteration`` if it is set, otherwise all."""
        return [
            tree
            for tree in self.trees
            if tree.iteration <= (self.best_iteration or self.last_iteration)
        ]

    def through(self, last: int, first: int = 1) -> Model:
        """Slice the model to iterations ``first`` through ``last``, renumbering from 1 and clearing ``best_iteration``."""
        selected = [tree for tree in self.trees if first <= tree.iteration <= last]
        renumbered = tuple(
            replace(tree, iteration=tree.iteration - first + 1) for tree in selected
        )
        return replace(self, trees=renumbered, best_iteration=None)

    def widened(self, feature_names: Sequence[str]) -> Model:
        """Return an equivalent model reindexed to a superset of its features. The new features are ignored."""
        index_by_name = {name: position for position, name in enumerate(feature_names)}
        new_indexes = np.array(
            [*[index_by_name[name] for name in self.feature_names], LEAF]
        )
        trees = []
        for tree in self.trees:
            trees.append(replace(tree, nodes=tree.nodes.copy()))
            trees[-1].nodes["feature"] = new_indexes[tree.nodes["feature"]]
        return replace(self, feature_names=tuple(feature_names), trees=tuple(trees))

    def thresholds(self) -> list[list[float]]:
        """Return each feature's distinct thresholds in ``used_trees``, excluding categorical and missing-only splits."""
        nodes = np.concatenate([tree.nodes for tree in self.used_trees])
        nodes = nodes[(nodes["threshold"] < MAX_THRESHOLD) & (nodes["members"] == b"")]
        return [
            np.unique(nodes["threshold"][nodes["feature"] == i]).tolist()
            for i in range(len(self.feature_names))
        ]

    def iterations(self) -> Iterator[list[Tree]]:
        """Yield the trees of each stored iteration, including those after ``best_iteration``."""
        return (
            list(trees)
            for _, trees in groupby(self.trees, key=lambda tree: tree.iteration)
        )

    def raw_scores(self, columns: np.ndarray) -> np.ndarray:
        """Return classes x rows raw scores for a features x rows matrix in ``feature_names`` order."""
        scores = np.zeros((self.num_class, columns.shape[1]))
        for tree in self.used_trees:
            scores[tree.class_id] += tree.predict(columns)
        return scores

    def staged_scores(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the raw scores after each stored iteration. The same array is updated in place between yields."""
        scores = np.zeros((self.num_class, columns.shape[1]))
        for trees in self.iterations():
            for tree in trees:
                scores[tree.class_id] += tree.predict(columns)
            yield scores
