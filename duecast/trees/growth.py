"""Growing many trees at once. Histograms stay on the executors; only each leaf's best split comes back."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from duecast.trees.batches import Batch, PartialSumsFn, sum_arrays_by_key
from duecast.trees.binning import Bins
from duecast.trees.dataset import PartitionedRows
from duecast.trees.model import NO_SPLIT, to_node_array
from duecast.trees.settings import TreeSettings
from duecast.trees.splits import (
    NO_PARENT,
    TIE_TOLERANCE,
    BinSearch,
    SplitResult,
    IndicatorSplitSearch,
    TreeLevel,
    SplitSearch,
)

# Searches are dealt to teams of tasks: to as many as there are idle cores and work for, and to enough that a task's
# histograms, at 24 bytes a cell, stay within memory.
MIN_CELLS_PER_TEAM = 20_000
MAX_CELLS_PER_TEAM = 8_000_000
# Sparse indicators are searched in pages, so that no task needs a cell for each of them.
PAGE_INDICATORS = 1 << 16

# For a batch, yields each wanted tree's name with the bins, gradients and hessians of the rows it is fitted on.
TreeInputsFn = Callable[
    [Batch, Container[str]], Iterable[tuple[str, np.ndarray, np.ndarray, np.ndarray]]
]


@dataclass(eq=False)
class _Node:
    value: float
    rows: float
    limits: tuple[float, float]
    depth: int
    split: tuple[int, int, bool] | None = None
    members: bytes = b""
    gain: float = 0.0
    children: Sequence[_Node] = ()
    is_open: bool = True


class TreeGrower:
    """Grows one tree best first.

    Every leaf that may still make it into the tree is examined in the same pass, so a tree takes about as
    many passes as it has levels. ``searches`` are what the next pass should do; a complete tree has none.
    """

    def __init__(
        self, bins: Bins, settings: TreeSettings, random: np.random.Generator
    ) -> None:
        self._searchers = [
            *_make_bin_searchers(bins, settings, random),
            *_make_indicator_searchers(bins, settings, random),
        ]
        self._settings, self._examined = settings, []
        self._directions = {
            bins.names.index(name): sign for name, sign in settings.directions.items()
        }
        self._root = _Node(
            0.0,
            0,
            (-settings.max_step, settings.max_step),
            0,
            is_open=bool(self._searchers),
        )
        self._plan()

    def receive(self, results: Sequence[Sequence[tuple]]) -> None:
        """Take the findings of each of ``searches``, which has none without rows, and plan the next ones."""
        for node in self._examined:
            node.is_open = False
        for node, *rivals in zip(self._examined, *results):
            findings = list(map(SplitResult._make, rivals))
            enough = max(found.gain for found in findings) * (1 - TIE_TOLERANCE)
            self._branch(
                node,
                next(
                    (found for found in findings if found.gain >= enough), findings[0]
                ),
            )
        self._plan()

    def complete(self, batches: Sequence[tuple]) -> np.ndarray:
        """Make all passes here and now, over the bins, gradients and hessians of all rows. Returns ``nodes``."""
        histograms = [None] * len(self.searches)
        while self.searches:
            sums = [
                sum(search.histograms(*batch) for batch in batches)
                for search in self.searches
            ]
            results, histograms = zip(
                *[
                    search.finish(*own)
                    for search, *own in zip(self.searches, sums, histograms)
                ]
            )
            self.receive(results)
        return self.nodes

    def _branch(self, node: _Node, found: SplitResult) -> None:
        settings, depth = self._settings, node.depth + 1
        node.value, node.rows = found.values[0], found.rows[0]
        if found.gain > 0:
            node.gain, node.members = found.gain, found.members
            node.split = found.feature, found.bin, found.default_left
            limits = _compute_child_bounds(
                node.limits, found.values[1:], self._directions.get(found.feature, 0)
            )
            node.children = [
                _Node(*child, depth)
                for child in zip(found.values[1:], found.rows[1:], limits)
            ]
            for child in node.children:
                child.is_open = (
                    depth < (settings.max_depth or math.inf)
                    and child.rows >= 2 * settings.min_leaf_rows
                )

    def _plan(self) -> None:
        """Lay out ``nodes``, the tree so far with bin numbers as thresholds, and choose the leaves to examine."""
        split_index = {node: index for index, node in enumerate(self._chosen())}
        tree = [self._root, *[child for node in split_index for child in node.children]]
        leaf_indexes, records = count(), []
        for node in tree:
            if (index := split_index.get(node)) is None:
                records.append((next(leaf_indexes), node.value, node.rows, *NO_SPLIT))
            else:
                records.append(
                    (
                        index,
                        node.value,
                        node.rows,
                        *node.split,
                        node.gain,
                        2 * index + 1,
                        node.members,
                    )
                )
        self.nodes = to_node_array(records)
        # The split that uses up the last leaf leaves no room for its children to be split.
        leaves = [
            node for node in tree[: 2 * self._settings.max_leaves - 3] if node.is_open
        ]
        level = self._level(tree, leaves)
        self.searches: list[SplitSearch] = [
            searcher(level) for searcher in self._searchers if leaves
        ]
        self._examined = leaves

    def _level(self, tree: Sequence[_Node], leaves: Sequence[_Node]) -> TreeLevel:
        ways = {leaf: (leaf, NO_PARENT) for leaf in leaves}
        for number, parent in enumerate(self._examined):
            by_size = sorted(parent.children, key=lambda child: child.rows)
            if by_size and by_size[1] in ways:
                ways[by_size[1]] = by_size[0], number
        summed = {
            node: number
            for number, node in enumerate(
                dict.fromkeys(node for node, _ in ways.values())
            )
        }
        positions = {node: position for position, node in enumerate(tree)}
        return TreeLevel(
            self.nodes,
            summed=[positions[node] for node in summed],
            sources=np.array([summed[node] for node, _ in ways.values()]),
            parents=np.array([parent for _, parent in ways.values()]),
            limits=np.array([leaf.limits for leaf in leaves]),
            is_last=all(leaf.depth + 1 == self._settings.max_depth for leaf in leaves),
        )

    def _chosen(self) -> list[_Node]:
        """The splits that best-first growth makes, in order, as far as gains are known."""
        order, chosen = count(), []
        heap = [(-self._root.gain, next(order), self._root)]
        while heap and heap[0][2].split and len(chosen) < self._settings.max_leaves - 1:
            chosen.append(heapq.heappop(heap)[2])
            for child in chosen[-1].children:
                heapq.heappush(heap, (-child.gain, next(order), child))
        return chosen


class Growth:
    """The jobs that grow some trees from the same rows: one per level, whose histograms are kept for the next.

    Rows that fit one partition need no merging, so there the tasks share out the trees and each finishes its own.
    """

    def __init__(self, rows: PartitionedRows, inputs: TreeInputsFn) -> None:
        self._rows, self._inputs = rows, inputs
        self._histograms: DataFrame | None = None

    def complete(self, growers: Mapping[str, TreeGrower]) -> None:
        while any(grower.searches for grower in growers.values()):
            self.advance(growers)

    def advance(
        self, growers: Mapping[str, TreeGrower], also: Sequence[PartialSumsFn] = ()
    ) -> dict[str, np.ndarray]:
        """Run one job for all trees. ``also`` rides along, and its sums are returned."""
        growing = {name: grower for name, grower in growers.items() if grower.searches}
        if not (growing or also):
            return {}
        return (self._grow_level if self._rows.partitions > 1 else self._grow_whole)(
            growing, also
        )

    def _grow_level(
        self, growers: Mapping[str, TreeGrower], also: Sequence[PartialSumsFn]
    ) -> dict[str, np.ndarray]:
        keys = {
            name: [f"{name}/{at}" for at in range(len(grower.searches))]
            for name, grower in growers.items()
        }
        searches = {
            key: search
            for name in keys
            for key, search in zip(keys[name], growers[name].searches)
        }
        teams = _assign_keys_to_groups(
            {key: search.cells for key, search in searches.items()}, self._rows
        )
        inputs = self._inputs

        def summands(batch: Batch) -> Iterable[tuple[str, np.ndarray]]:
            own = teams[batch.team]
            for name, *fitted in inputs(
                batch, {name for name in keys if own.intersection(keys[name])}
            ):
                yield from (
                    (key, searches[key].histograms(*fitted))
                    for key in keys[name]
                    if key in own
                )
            for more in also[batch.team :: len(teams)]:
                yield from more(batch)

        def finish(
            key: str, sums: np.ndarray, earlier: np.ndarray | None
        ) -> tuple[object, np.ndarray | None]:
            return (
                searches[key].finish(sums, earlier) if key in searches else (sums, None)
            )

        keep = not all(search.level.is_last for search in searches.values())
        options = len(teams), self._histograms, keep, len(searches)
        results, self._histograms = self._rows.sum_and_finish(
            summands, finish, *options
        )
        for name, grower in growers.items():
            grower.receive([results.pop(key, []) for key in keys[name]])
        return results

    def _grow_whole(
        self, growers: Mapping[str, TreeGrower], also: Sequence[PartialSumsFn]
    ) -> dict[str, np.ndarray]:
        cells = {
            name: sum(search.cells for search in grower.searches)
            for name, grower in growers.items()
        }
        teams = _assign_keys_to_groups(cells, self._rows)
        inputs = self._inputs

        def grow(batches: Sequence[Batch]) -> dict[str, np.ndarray]:
            team, fitted = batches[0].team, defaultdict(list)
            for name, *own in (
                each for batch in batches for each in inputs(batch, teams[team])
            ):
                fitted[name].append(own)
            sums = sum_arrays_by_key(
                pair
                for batch in batches
                for more in also[team :: len(teams)]
                for pair in more(batch)
            )
            return sums | {
                name: growers[name].complete(own) for name, own in fitted.items()
            }

        results = self._rows.in_one_task(grow, len(teams))
        for name, grower in growers.items():
            grower.nodes, grower.searches = results.pop(name, grower.nodes), []
        return results


def resolve_bin_thresholds(nodes: np.ndarray, bins: Bins) -> np.ndarray:
    """Turn a grown tree's bin numbers into the values they stand for."""
    nodes, splits = nodes.copy(), np.flatnonzero(nodes["left"])
    cuts = zip(
        nodes["feature"][splits].tolist(),
        nodes["threshold"][splits].astype(int).tolist(),
    )
    nodes["threshold"][splits] = [
        bins.upper_bound(feature, number) for feature, number in cuts
    ]
    return nodes


def _make_bin_searchers(
    bins: Bins, settings: TreeSettings, random: np.random.Generator
) -> list[Callable[[TreeLevel], SplitSearch]]:
    sizes = bins.sizes
    usable = np.flatnonzero(sizes > 2)
    wanted = max(round(len(usable) * settings.feature_share), min(len(usable), 1))
    features = np.sort(random.permutation(usable)[:wanted])
    names = [bins.names[feature] for feature in features.tolist()]
    layout = {
        "width": int(sizes[features].sum()),
        "features": features,
        "bounds": np.concatenate([[0], np.cumsum(sizes[features])]),
        "directions": np.array([settings.directions.get(name, 0) for name in names]),
        "gain_factors": np.array(
            [settings.gain_factors.get(name, 1.0) for name in names]
        ),
        "categorical": [
            position for position, name in enumerate(names) if name in bins.categorical
        ],
    }
    return [partial(BinSearch, settings, **layout)] if names else []


def _make_indicator_searchers(
    bins: Bins, settings: TreeSettings, random: np.random.Generator
) -> Iterable[Callable[[TreeLevel], SplitSearch]]:
    stream = int(random.integers(1 << 62)) if bins.indicators else None
    for first in range(0, bins.indicators, PAGE_INDICATORS):
        width = min(PAGE_INDICATORS, bins.indicators - first) + 1
        feature = len(bins.names) + first
        yield partial(
            IndicatorSplitSearch,
            settings,
            width=width,
            first=first,
            first_feature=feature,
            stream=stream,
        )


def _assign_keys_to_groups(
    cells: Mapping[str, int], rows: PartitionedRows
) -> list[set[str]]:
    """Each team's keys. Neighbours stay together, because the trees of one model share their gradients."""
    total = sum(cells.values())
    idle_cores = (
        rows.frame.sparkSession.sparkContext.defaultParallelism // rows.partitions
    )
    wanted = max(
        min(idle_cores, total // MIN_CELLS_PER_TEAM),
        math.ceil(total / MAX_CELLS_PER_TEAM),
    )
    teams, dealt = {0: set()}, 0
    for key, own in cells.items():
        teams.setdefault(dealt * wanted // total, set()).add(key)
        dealt += own
    return list(teams.values())


def _compute_child_bounds(
    limits: tuple[float, float], values: Sequence[float], direction: int
) -> list[tuple[float, float]]:
    """Below a split on a monotone feature, each side stays on its own side of the midpoint."""
    if not direction:
        return [limits, limits]
    middle = sum(values) / 2
    return [(limits[0], middle), (middle, limits[1])][:: 1 if direction > 0 else -1]
