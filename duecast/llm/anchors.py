"""The anchors hierarchy (Moore 2000): a ball tree built middle-out for exact nearest-centroid search.

The points are partitioned among about sqrt(n) anchors. The anchors are merged pairwise to form the upper tree, and
each is partitioned recursively to form the lower tree. Points have integer coordinates and the nearest centroid is
computed exactly; approximate floating-point distances are only used to prune centroids that are clearly further away.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
# Relative distance margin required to prune a centroid, chosen to be far above any rounding error.
TOLERANCE = 1e-9
NO_CHILD = -1


class _BallNode(NamedTuple):
    members: np.ndarray
    children: tuple[_BallNode, ...] = ()


@dataclass(frozen=True, eq=False)
class BallTree:
    """An array-backed ball tree with node 0 as the root.

    Node i covers ``counts[i]`` points starting at ``starts[i]``, whose sum is ``sums[i]``. Its centre is their mean,
    and all of them lie within ``radii[i]`` of it. ``order`` holds each point's original index.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_SIZE) -> BallTree:
        """Build a tree over the rows of a non-empty matrix."""
        float_points = points.astype(np.float64)
        order = np.empty(len(points), np.int32)
        queue = [(_build_subtree(float_points, np.arange(len(points)), leaf_points), 0)]
        records = []
        for (members, children), start in queue:
            total = points[members].sum(axis=0)
            radius = _distances(float_points[members], total / len(members)).max()
            records.append(
                (
                    start,
                    len(members),
                    total,
                    radius,
                    len(queue) if children else NO_CHILD,
                )
            )
            if children:
                queue += [
                    (children[0], start),
                    (children[1], start + len(children[0].members)),
                ]
            else:
                order[start : start + len(members)] = members
        min_dtype = np.min_scalar_type(-1 - int(np.abs(points).max()))
        return cls(
            points[order].astype(min_dtype), order, *map(np.array, zip(*records))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        buffer = io.BytesIO(data)
        return cls(*[np.load(buffer) for _ in fields(cls)])

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for field in fields(self):
            np.save(buffer, getattr(self, field.name))
        return buffer.getvalue()

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centroid.

        Nodes with a single candidate centroid use their cached statistics, so their points are not scanned.
        """
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        labels = np.full(len(self.points), -1)
        for node, candidates in self.settle(centroids):
            if len(candidates) == 1:
                counts[candidates] += self.counts[node]
                sums[candidates] += self.sums[node]
            else:
                labels[self._span(node)] = self._nearest_in(node, centroids, candidates)
        is_scanned = labels >= 0
        np.add.at(sums, labels[is_scanned], self.points[is_scanned].astype(np.int64))
        return counts + np.bincount(labels[is_scanned], minlength=len(centroids)), sums

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and squared distance, in input order."""
        labels = np.empty(len(self.points), np.int64)
        for node, candidates in self.settle(centroids):
            has_one_candidate = len(candidates) == 1
            labels[self._span(node)] = (
                candidates
                if has_one_candidate
                else self._nearest_in(node, centroids, candidates)
            )
        sq_distances = np.square(self.points - centroids[labels]).sum(axis=1)
        inverse_order = np.argsort(self.order)
        return labels[inverse_order], sq_distances[inverse_order]

    def settle(self, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (node, candidate centroids) pairs that cover every point exactly once.

        Traversal stops at a leaf or when one candidate remains. Each node inherits its parent's candidates and prunes
        those whose distance to its centre exceeds the minimum by more than its diameter, since they cannot be the
        nearest centroid for any of its points.
        """
        float_centroids = centroids.astype(np.float64)
        stack = [(0, np.sort(np.unique(centroids, axis=0, return_index=True)[1]))]
        centres = self.sums / self.counts[:, None]
        abs_tolerance = TOLERANCE * (1 + np.abs(float_centroids).max())
        while stack:
            node, candidates = stack.pop()
            distances = _distances(float_centroids[candidates], centres[node])
            candidates = candidates[
                distances
                <= (distances.min() + 2 * self.radii[node]) * (1 + TOLERANCE)
                + abs_tolerance
            ]
            if len(candidates) == 1 or (child := self.first_child[node]) == NO_CHILD:
                yield node, candidates
            else:
                stack += [(child, candidates), (child + 1, candidates)]

    def _span(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.counts[node])

    def _nearest_in(
        self, node: int, centroids: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        points = self.points[self._span(node)]
        vectors = centroids[candidates]
        max_abs = max(int(np.abs(points).max()), int(np.abs(vectors).max()))
        # float64 is much faster than int64, and exact as long as all sums stay below 2**53.
        dtype = np.float64 if 3 * points.shape[1] * max_abs**2 < 2**53 else np.int64
        points = points.astype(dtype)
        vectors = vectors.astype(dtype)
        return candidates[
            (np.einsum("ij,ij->i", vectors, vectors) - 2 * points @ vectors.T).argmin(
                axis=1
            )
        ]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    deltas = points - centre
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _build_subtree(
    points: np.ndarray, members: np.ndarray, leaf_points: int
) -> _BallNode:
    if len(members) <= leaf_points:
        return _BallNode(members)
    max_anchors = max(min(math.isqrt(len(members)), 2 * len(members) // leaf_points), 2)
    anchors = [
        members[indices]
        for indices in _partition_by_anchors(points[members], max_anchors)
    ]
    if len(anchors) == 1:
        return _BallNode(members)
    return _merge_nodes(
        points, [_build_subtree(points, indices, leaf_points) for indices in anchors]
    )


def _partition_by_anchors(points: np.ndarray, max_anchors: int) -> list[np.ndarray]:
    """Return the point indices of each anchor, choosing pivots by farthest-first traversal.

    Each new pivot is the point furthest from its current pivot, and points closer to the new pivot are reassigned.
    """
    pivots = [0]
    labels = np.zeros(len(points), np.int64)
    distances = _distances(points, points[0])
    while len(pivots) < max_anchors and distances[pivot := int(distances.argmax())] > 0:
        # Triangle inequality: skip points whose distance to their pivot is at most half that pivot's to the new one.
        candidates = np.flatnonzero(
            2 * distances > _distances(points[pivots], points[pivot])[labels]
        )
        new_distances = _distances(points[candidates], points[pivot])
        is_closer = new_distances < distances[candidates]
        labels[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(pivots),
            new_distances[is_closer],
        )
        pivots.append(pivot)
    return np.split(
        np.argsort(labels, kind="stable"), np.cumsum(np.bincount(labels))[:-1]
    )


def _merge_nodes(points: np.ndarray, nodes: list[_BallNode]) -> _BallNode:
    """Repeatedly merge the pair of nodes with the smallest enclosing ball and return the root."""
    centres = np.array([points[node.members].mean(axis=0) for node in nodes])
    radii = np.array(
        [
            _distances(points[node.members], centre).max()
            for node, centre in zip(nodes, centres)
        ]
    )

    def compute_merged_radii(index: int) -> np.ndarray:
        spanning_radii = (
            _distances(centres, centres[index]) + radii + radii[index]
        ) / 2
        merged_radii = np.maximum(spanning_radii, np.maximum(radii, radii[index]))
        merged_radii[index] = np.inf
        return merged_radii

    costs = np.array([compute_merged_radii(index) for index in range(len(nodes))])
    for _ in nodes[1:]:
        target, source = divmod(int(costs.argmin()), len(nodes))
        pair = nodes[target], nodes[source]
        nodes[target] = _BallNode(np.concatenate([node.members for node in pair]), pair)
        centres[target] = np.average(
            centres[[target, source]],
            axis=0,
            weights=[len(node.members) for node in pair],
        )
        radii[target], radii[source] = costs[target, source], np.inf
        costs[source] = costs[:, source] = np.inf
        costs[target] = costs[:, target] = compute_merged_radii(target)
    return nodes[target]
