"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

# The L2 penalty on leaf values, and the minimum hessian sum required in a child node.
_L2_PENALTY = 1.0
_MIN_HESSIAN = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per array row: node ``n`` has children ``2n`` and ``2n + 1``.

    A sample goes to the right child if its value for the node's feature (``features``) exceeds the node's threshold
    (``thresholds``). A node with no positive-gain split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Traversal is vectorised over samples and trees, by level."""
        num_trees, num_leaves = self.leaves.shape
        tree_ids = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_leaves].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 60,
    depth: int = 4,
    bins: int = 128,
    learning_rate: float = 0.15
) -> BoostedTrees:
    """Minimise logistic loss by Newton boosting with histogram-based splits. A model fit on no samples predicts 0.5.

    Each tree uses a seeded random subsample of half the features, so that no score depends on a single feature.
    """
    num_leaves = 1 << depth
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (trees, num_leaves)
    model = BoostedTrees(
        prior, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    if not len(samples):
        return model

    edges = np.array([_compute_bin_edges(column, bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), prior)
    sample_ids = np.arange(len(samples))
    for tree in range(trees):
        probs = _sigmoid(margins)
        feature_subset = np.random.default_rng(tree).permutation(len(edges))[::2]
        residuals, hessians, nodes = (
            labels - probs,
            probs * (1 - probs),
            np.ones(len(samples), np.intp),
        )
        for level_start in (1 << level for level in range(depth)):
            bin_ids = (nodes - level_start) * bins + binned[feature_subset]
            gains = _compute_split_gains(
                *(
                    _cumulative_histograms(bin_ids, weights, level_start, bins)
                    for weights in (residuals, hessians)
                )
            )
            features = feature_subset[gains.argmax(axis=1) // bins]
            split_bins = gains.argmax(axis=1) % bins
            model.features[tree, level_start : 2 * level_start] = features
            model.thresholds[tree, level_start : 2 * level_start] = np.where(
                gains.max(axis=1) > 0, edges[features, split_bins], np.inf
            )
            nodes = 2 * nodes + (
                samples[sample_ids, model.features[tree, nodes]]
                > model.thresholds[tree, nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes - num_leaves, weights, num_leaves)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        )
        margins += model.leaves[tree, nodes - num_leaves]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Compute the upper bin edges, each at the midpoint between two observed values.

    Half are quantile-based and half are equal-width, so that a gap between two clusters always gets an edge.
    """
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.linspace(0, 1, bins // 2))
    cut_points = np.append(
        quantiles, np.linspace(values[0], values[-2], bins - len(quantiles))
    )
    lower_indices = np.searchsorted(values, np.sort(cut_points), "right") - 1
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _cumulative_histograms(
    bin_ids: np.ndarray, weights: np.ndarray, num_nodes: int, bins: int
) -> np.ndarray:
    """Return the cumulative sum of weights over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(feature_bins, weights, num_nodes * bins).reshape(num_nodes, bins)
        for feature_bins in bin_ids
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _compute_split_gains(
    cum_residuals: np.ndarray, cum_hessians: np.ndarray
) -> np.ndarray:
    """Compute the loss reduction of every candidate split of every feature, per node."""
    total_residual = cum_residuals[..., -1:]
    total_hessian = cum_hessians[..., -1:]
    left = cum_residuals**2 / (cum_hessians + _L2_PENALTY)
    right = (total_residual - cum_residuals) ** 2 / (
        total_hessian - cum_hessians + _L2_PENALTY
    )
    is_valid = np.minimum(cum_hessians, total_hessian - cum_hessians) >= _MIN_HESSIAN
    return np.where(
        is_valid, left + right - total_residual**2 / (total_hessian + _L2_PENALTY), 0
    ).reshape(len(cum_residuals), -1)
