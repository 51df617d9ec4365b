"""A cover tree (Beygelzimer et al. 2006) over one block of vectors, for inner product range search.

Vectors are augmented with an extra coordinate so that all have the same norm (Bachrach et al. 2014). They then lie on a
sphere, where each node covers a spherical cap, and the angle between a query and the cap bounds the query's inner
product with every vector in that node.
"""

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from platecast.llm.buffers import counts_to_offsets, counts_to_run_positions
from platecast.llm.products import MAX_SCORE, MIN_SCORE

# Factor by which the covering radius shrinks at each level (Izbicki and Shelton 2015).
RADIUS_BASE = 1.3
LEAF_ROWS = 128

# Angle and cosine bounds are widened by this tolerance so that floating-point error cannot prune a valid result.
_TOLERANCE = 1e-6
_CENTRES_PER_STEP = 128
_ROWS_PER_VISIT = 512


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Node ``i`` holds the vectors ``order[starts[i]:stops[i]]``; the first is its centre.

    Its children are the nodes from ``children[i]`` up to ``children[i + 1]``, and the first child shares its centre.
    ``radii`` holds each node's radius on the unit sphere. The child centres cover the node within the next level's
    radius, a power of :data:`RADIUS_BASE`, and are separated by more than that radius. ``length`` is the maximum vector
    norm.
    """

    order: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    length: float

    @classmethod
    def of(cls, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> "CoverTree":
        """Build the tree breadth-first until each leaf holds at most ``leaf_rows`` vectors, or only identical ones."""
        norms = np.linalg.norm(vectors, axis=1)
        max_norm = max(norms.max(), 1.0)
        points = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        )
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        children = []
        radii = []
        for start, stop in nodes:
            node_points = points[order[start:stop]]
            radii.append(np.linalg.norm(node_points - node_points[0], axis=1).max())
            children.append(len(nodes))
            if len(node_points) > leaf_rows and radii[-1] > _TOLERANCE:
                parents = _assign_to_centres(node_points, next_radius(radii[-1]))
                is_centre = parents == np.arange(len(node_points))
                order[start:stop] = order[start:stop][np.lexsort([~is_centre, parents])]
                nodes.extend(
                    itertools.pairwise(
                        start
                        + counts_to_offsets(np.bincount(parents)[parents[is_centre]])
                    )
                )
        return cls(
            order,
            *np.array(nodes).T,
            np.append(children, len(nodes)),
            np.array(radii),
            max_norm
        )

    def descend(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse best-first, yielding the query indices and candidate vector indices to verify per batch of leaves.

        Each query has a row of score ranges, from ``min_scores`` to ``max_scores``. A node is pruned for a query if its
        inner product bounds fall outside all of those ranges. The caller may raise ``min_scores`` in place between
        batches to prune more nodes.
        """
        norms = np.linalg.norm(queries, axis=1)
        directions = queries / np.maximum(norms, 1)[:, None]
        sizes = self.stops - self.starts
        heap, tie_breaker = [], itertools.count()

        def enqueue(nodes: np.ndarray, query_ids: np.ndarray) -> None:
            min_cosines, max_cosines = self._cosines(
                directions[query_ids], vectors, nodes
            )
            scale = norms[query_ids, None] * self.length
            lower, upper = (
                np.clip(scale * cosine, MIN_SCORE, MAX_SCORE)[:, None]
                for cosine in (min_cosines, max_cosines)
            )
            overlaps = (lower <= max_scores[query_ids, :, None]) & (
                upper >= min_scores[query_ids, :, None]
            )
            query_mask = overlaps.any(axis=(1, 2))
            node_mask = overlaps.any(axis=(0, 1))
            if node_mask.any():
                priority = max_cosines[query_mask].max(axis=1).mean()
                bounds = np.where(overlaps, upper, -np.inf).max(axis=2)
                heapq.heappush(
                    heap,
                    (
                        -priority,
                        next(tie_breaker),
                        nodes[node_mask],
                        query_ids[query_mask],
                        bounds[query_mask],
                    ),
                )

        enqueue(np.array([0]), np.arange(len(queries)))
        while heap:
            *_, nodes, query_ids, bounds = heapq.heappop(heap)
            query_ids = query_ids[(bounds >= min_scores[query_ids]).any(axis=1)]
            if not len(query_ids):
                continue
            if self.children[nodes[0]] < self.children[nodes[0] + 1]:
                for group in self._child_groups(nodes[0]):
                    enqueue(group, query_ids)
            else:
                rows = self.order[
                    np.repeat(self.starts[nodes], sizes[nodes])
                    + counts_to_run_positions(sizes[nodes])
                ]
                yield from (
                    (query_ids, batch)
                    for batch in np.array_split(
                        rows, max(len(rows) // _ROWS_PER_VISIT, 1)
                    )
                )

    def _cosines(
        self, directions: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine between each query and any point in each node's cap."""
        centres = vectors[self.order[self.starts[nodes]]] / self.length
        angles = np.arccos(np.clip(directions @ centres.T, -1, 1))
        cap_angles = 2 * np.arcsin(np.minimum(self.radii[nodes] / 2, 1)) + _TOLERANCE
        return (
            np.cos(np.minimum(angles + cap_angles, np.pi)) - _TOLERANCE,
            np.cos(np.maximum(angles - cap_angles, 0)) + _TOLERANCE,
        )

    def _child_groups(self, node: int) -> list[np.ndarray]:
        """Group a node's children: internal nodes individually, leaves in batches of about ``_ROWS_PER_VISIT`` rows."""
        children = np.arange(*self.children[node : node + 2])
        is_leaf = self.children[children] == self.children[children + 1]
        leaves = children[is_leaf]
        batch_ids = (
            np.cumsum(self.stops[leaves] - self.starts[leaves]) // _ROWS_PER_VISIT
        )
        return [
            *filter(len, np.split(leaves, np.flatnonzero(np.diff(batch_ids)) + 1)),
            *children[~is_leaf, None],
        ]


def next_radius(radius: float) -> float:
    """Return the covering radius of the first level at which a node of the given radius splits."""
    return RADIUS_BASE ** (np.ceil(np.log(radius) / np.log(RADIUS_BASE) - 0.01) - 1)


def _assign_to_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each unit vector to a covering centre, greedily picking centres over ``radius`` apart from index 0 on."""
    min_cosine = 1 - radius**2 / 2
    parents = np.zeros(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_CENTRES_PER_STEP]
        is_separated = points[candidates] @ points[candidates].T < min_cosine
        is_selected = np.ones(len(candidates), bool)
        for i in range(len(candidates)):
            if is_selected[i]:
                is_selected[i + 1 :] &= is_separated[i, i + 1 :]
        centres = candidates[is_selected]
        non_centres = np.setdiff1d(uncovered, centres, assume_unique=True)
        cosines = points[non_centres] @ points[centres].T
        parents[centres], parents[non_centres] = (
            centres,
            centres[cosines.argmax(axis=1)],
        )
        uncovered = non_centres[cosines.max(axis=1) < min_cosine]
    return parents
