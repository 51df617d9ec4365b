"""Exact inner products of integer-valued vectors, and a running top-k accumulator for search.

Components are stored as doubles, so even the largest floats remain exact integers. A product that overflows a long is
clamped to the nearest bound, so it can still be ranked; it raises an error only if it is returned.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, transform, when

from platecast.llm.buffers import counts_to_run_positions

MAX_SCORE = 2**63 - 1
MIN_SCORE = -MAX_SCORE

_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def quantise_vector(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double. Null and non-finite components are unchanged."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(
            F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, floor(scaled).cast("double")
        ).otherwise(scaled)

    return transform(vector, quantise_component)


def checked_score(name: str) -> Column:
    """Return the named score column, raising an error on any score that overflowed a long."""
    in_range = (col(name) > MIN_SCORE) & (col(name) < MAX_SCORE)
    return (
        when(in_range, col(name))
        .otherwise(raise_error("a score does not fit 64 bits"))
        .alias(name)
    )


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of the rows of ``left`` and ``right``, two double matrices or batches of them."""
    products = left @ right.swapaxes(-1, -2)
    left_l1_norm = np.abs(left).sum(axis=-1)
    right_max_norm = np.abs(right).max(axis=-1, initial=0)
    if (
        left_l1_norm.max(initial=0) * right_max_norm.max(initial=0)
        < _INTEGRAL_DOUBLE_THRESHOLD
    ):
        return products.astype(np.int64)
    maybe_inexact = (
        left_l1_norm[..., :, None] * right_max_norm[..., None, :]
        >= _INTEGRAL_DOUBLE_THRESHOLD
    )
    exact_products = np.where(maybe_inexact, 0, products).astype(np.int64)
    for *batch_index, row, column in np.argwhere(maybe_inexact):
        product = sum(
            int(a) * int(b)
            for a, b in zip(left[*batch_index, row], right[*batch_index, column])
        )
        exact_products[*batch_index, row, column] = min(
            max(product, MIN_SCORE), MAX_SCORE
        )
    return exact_products


def downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Downcast to the smallest integer type that fits, or return the input unchanged if it needs over 32 bits."""
    max_abs = np.abs(vectors).max(initial=0)
    return (
        vectors.astype(np.min_scalar_type(-int(max_abs) - 1))
        if max_abs < 2**31
        else vectors
    )


class TopKAccumulator:
    """Track the top ``k`` candidates per query, ranked by descending score with ties broken by the lower id.

    ``to_beat`` is each query's minimum qualifying score. It starts at the given value and rises once the query has
    ``k`` candidates.
    """

    def __init__(self, to_beat: np.ndarray, k: int):
        self.to_beat = to_beat.copy()
        self._last_ids = np.full(len(to_beat), MAX_SCORE)
        self._k = k
        self._entries = np.zeros((2, len(to_beat), k), np.int64)
        self._held = np.zeros((len(to_beat), k), bool)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge each candidate into the top ``k`` of its query."""
        thresholds = self.to_beat[query_indices]
        qualifies = (scores > thresholds) | (scores == thresholds) & (
            ids <= self._last_ids[query_indices]
        )
        updated_queries = np.unique(query_indices[qualifies])
        rows, ranks = np.nonzero(self._held[updated_queries])
        candidates = np.hstack(
            [
                self._entries[:, updated_queries[rows], ranks],
                [scores[qualifies], ids[qualifies]],
            ]
        )
        query_indices = np.append(updated_queries[rows], query_indices[qualifies])

        order = np.lexsort([candidates[1], -candidates[0], query_indices])
        ranks = counts_to_run_positions(np.bincount(query_indices))
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        (
            self._entries[:, query_indices[order], ranks],
            self._held[query_indices[order], ranks],
        ) = (candidates[:, order], True)
        full_queries = updated_queries[self._held[updated_queries, -1]]
        self.to_beat[full_queries], self._last_ids[full_queries] = self._entries[
            :, full_queries, -1
        ]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of every retained candidate."""
        return np.nonzero(self._held)[0], *self._entries[:, self._held]
