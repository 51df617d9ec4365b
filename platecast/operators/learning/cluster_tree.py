"""Top-down hierarchical clustering of sparse rows using binary 2-means splits.

MLlib's bisecting k-means exposes only its leaves, whereas this implementation also returns the path to each leaf. All
leaves at the same depth are split in the same passes, and the rows are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from platecast.operators.batches import SparseRows, fold_sparse
from platecast.operators.learning.convergence import iterate_with_limit

# Points within this squared distance of each other are treated as identical.
_SAME_POINT_TOLERANCE = 1e-12
_MAX_REFINEMENTS = 20
_CONVERGENCE_FRACTION = 0.05

# A split routes each row ``x`` with ``x @ normal > threshold`` to the child whose path ends in "1".
TreeSplits = dict[str, tuple[np.ndarray, float]]


@dataclass(frozen=True)
class ClusterTree:
    """The split at each internal node and the size and mean of each leaf, keyed by a path of ``0`` and ``1``."""

    cuts: TreeSplits
    sizes: dict[str, int]
    means: dict[str, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, width: int, min_leaves: int) -> "ClusterTree":
        """Split leaves level by level until there are at least ``min_leaves`` or no leaf has two distinct rows."""
        tree, _ = cls._measure(df, width, {}, {})
        while len(tree.sizes) < min_leaves:
            splits = tree._first_cuts(df)
            if not splits:
                break
            tree, _ = cls._measure(df, width, tree.cuts | splits, {})
            for _ in iterate_with_limit("the splitting of clusters", _MAX_REFINEMENTS):
                bisectors = {
                    path: _bisecting_hyperplane(
                        tree.means[f"{path}0"], tree.means[f"{path}1"]
                    )
                    for path in splits
                }
                refined, reassigned_counts = cls._measure(
                    df, width, tree.cuts | bisectors, tree.cuts
                )
                if all(
                    reassigned_counts[path] <= _CONVERGENCE_FRACTION * size
                    for path, size in refined.sizes.items()
                ):
                    break
                tree = refined
        return tree

    def placement(self) -> Column:
        """Return a struct column with each row's leaf ``path``, ``leaf_size`` and ``distance`` from the leaf mean."""
        paths = _get_leaf_paths(self.cuts)

        @arrow_udf("path string, leaf_size bigint, distance double")
        def assign_cluster(indices: pa.Array, values: pa.Array) -> pa.Array:
            leaves, sq_distances = self._locate(SparseRows.of(indices, values))
            sizes = np.array([self.sizes[path] for path in paths])
            columns = [
                pa.array(paths).take(leaves),
                sizes[leaves],
                np.sqrt(sq_distances * (sq_distances > _SAME_POINT_TOLERANCE)),
            ]
            return pa.StructArray.from_arrays(
                columns, ["path", "leaf_size", "distance"]
            )

        return assign_cluster("indices", "values")

    @classmethod
    def _measure(
        cls, df: DataFrame, width: int, splits: TreeSplits, previous_splits: TreeSplits
    ) -> tuple["ClusterTree", dict[str, int]]:
        """Build the tree for ``splits`` and count, per leaf, the rows that ``previous_splits`` assigned elsewhere."""
        paths = _get_leaf_paths(splits)

        def compute_leaf_stats(batch: SparseRows) -> tuple[np.ndarray, ...]:
            leaves = _assign_leaves(batch, splits)
            totals = np.bincount(
                leaves[batch.row_numbers] * width + batch.indices,
                batch.values,
                len(paths) * width,
            )
            reassigned = leaves != _assign_leaves(batch, previous_splits)
            return (
                np.bincount(leaves, minlength=len(paths)),
                totals,
                np.bincount(leaves, reassigned, len(paths)),
            )

        sizes, totals, reassigned_counts = fold_sparse(df, compute_leaf_stats) or (
            np.zeros(1, int),
            np.zeros(width),
            np.zeros(1),
        )
        means = totals.reshape(len(paths), width) / np.maximum(sizes, 1)[:, None]
        return cls(
            splits, dict(zip(paths, sizes.tolist())), dict(zip(paths, means))
        ), dict(zip(paths, reassigned_counts))

    def _locate(self, batch: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's leaf index and its squared distance from that leaf's mean."""
        leaves = _assign_leaves(batch, self.cuts)
        means = np.array(list(self.means.values()))
        dot_products = np.bincount(
            batch.row_numbers,
            batch.values * means[leaves[batch.row_numbers], batch.indices],
            len(batch),
        )
        return leaves, np.maximum(
            batch.squared_lengths() - 2 * dot_products + (means**2).sum(axis=1)[leaves],
            0,
        )

    def _first_cuts(self, df: DataFrame) -> TreeSplits:
        """Initialize a hyperplane near the mean of each splittable leaf, with its normal towards the farthest row."""
        paths = _get_leaf_paths(self.cuts)

        def find_farthest_rows(batch: SparseRows) -> dict[str, tuple]:
            leaves, sq_distances = self._locate(batch)
            farthest_rows = {}
            for leaf in np.unique(leaves):
                row = np.where(leaves == leaf, sq_distances, -1).argmax()
                entries = slice(batch.offsets[row], batch.offsets[row + 1])
                farthest_rows[paths[leaf]] = (
                    sq_distances[row],
                    batch.indices[entries].tolist(),
                    batch.values[entries].tolist(),
                )
            return farthest_rows

        def merge_farthest_rows(left: dict, right: dict) -> dict:
            return {
                path: max(left.get(path, ()), right.get(path, ()))
                for path in left | right
            }

        splits = {}
        for path, (sq_distance, indices, values) in (
            fold_sparse(df, find_farthest_rows, merge=merge_farthest_rows) or {}
        ).items():
            if sq_distance > _SAME_POINT_TOLERANCE:
                normal = -self.means[path]
                normal[indices] += values
                # Shift slightly towards the farthest row so that rounding cannot leave the near side empty.
                splits[path] = (normal, self.means[path] @ normal + sq_distance / 100)
        return splits


def _bisecting_hyperplane(
    left_mean: np.ndarray, right_mean: np.ndarray
) -> tuple[np.ndarray, float]:
    return (
        right_mean - left_mean,
        (right_mean - left_mean) @ (left_mean + right_mean) / 2,
    )


def _get_leaf_paths(splits: TreeSplits) -> list[str]:
    return sorted(
        {path + side for path in splits for side in "01"} - splits.keys()
    ) or [""]


def _assign_leaves(batch: SparseRows, splits: TreeSplits) -> np.ndarray:
    """Return the index of each row's leaf in the sorted leaf paths."""
    if not splits:
        return np.zeros(len(batch), int)
    normals, thresholds = zip(*splits.values())
    is_above = dict(
        zip(splits, (batch @ np.column_stack(normals) > np.array(thresholds)).T)
    )
    path_conditions = [
        [is_above[path[:depth]] == (side == "1") for depth, side in enumerate(path)]
        for path in _get_leaf_paths(splits)
    ]
    return np.argmax(
        [np.all(conditions, axis=0) for conditions in path_conditions], axis=0
    )
