"""Sufficient statistics for linear methods (means and cross-products), computed in a single pass."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from platecast.operators.batches import dense, fold, map_dense

# Eigenvalues below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, column means, scatter matrix and column ranges of a matrix or a stack of matrices."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_block(cls, rows: np.ndarray, repeats: np.ndarray | None = None) -> "Moments":
        """Compute moments over the second-to-last axis, using ``repeats`` as optional frequency weights.

        The mean of a constant column is set to its exact value, so its scatter is exactly zero.
        """
        low, high = rows.min(axis=-2), rows.max(axis=-2)
        mean = np.where(low == high, low, np.average(rows, axis=-2, weights=repeats))
        centred = rows - mean[..., None, :]
        if repeats is not None:
            centred *= np.sqrt(repeats)[:, None]
        n = rows.shape[-2] if repeats is None else int(repeats.sum())
        return cls(n, mean, centred.swapaxes(-1, -2) @ centred, low, high)

    @classmethod
    def of_zeros(cls, num_features: int) -> "Moments":
        """Return placeholder moments for an empty table. Any model fitted on them outputs zeros."""
        return cls.of_block(np.zeros((1, num_features)))

    @classmethod
    def of(
        cls, df: DataFrame, column: Column | str, repeats: str | None = None
    ) -> "Moments | None":
        """From an ``array<double>`` column, each row as often as the column ``repeats`` says; ``None`` without rows."""

        def summarise_batch(batch: pa.RecordBatch) -> "Moments":
            return cls.of_block(
                dense(batch.column(0)), batch.column(1).to_numpy() if repeats else None
            )

        columns = {"row": column, "repeats": repeats} if repeats else {"row": column}
        return fold(
            df.select(*columns.values()).toDF(*columns), summarise_batch, operator.add
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments about their combined mean (Chan, Golub and LeVeque 1979).

        This stays numerically stable when the values are large and their variance is small.
        """
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + delta[..., :, None] * delta[..., None, :] * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * (other.n / n), scatter, low, high)

    def __getitem__(self, columns: Sequence[int]) -> "Moments":
        indices = np.asarray(columns, dtype=int)
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            self.n, self.mean[indices], scatter, self.low[indices], self.high[indices]
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / self.n

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diagonal(self.covariance, axis1=-2, axis2=-1))

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix (uncentred cross-products)."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)


@dataclass(frozen=True)
class Affine:
    """The affine transform ``x @ weights + offset``: a fitted projection, scaler or set of linear models."""

    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def about(cls, centre: np.ndarray, weights: np.ndarray) -> "Affine":
        """Build the transform ``(x - centre) @ weights``."""
        return cls(weights, -centre @ weights)

    @classmethod
    def side_by_side(cls, transforms: Sequence["Affine"]) -> "Affine":
        """Combine several transforms into one that concatenates their outputs in order."""
        return cls(
            np.hstack([t.weights for t in transforms]),
            np.concatenate([t.offset for t in transforms]),
        )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights + self.offset

    def then(self, matrix: np.ndarray) -> "Affine":
        """Return a transform that applies this one and then multiplies by ``matrix``."""
        return Affine(self.weights @ matrix, self.offset @ matrix)

    def column(self, features: Column | str) -> Column:
        """Apply the transform to an array column."""
        return map_dense(self, features)


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values``, with 0 wherever the input is 0."""
    return np.divide(
        1.0, values, out=np.zeros(np.shape(values)), where=np.asarray(values) != 0
    )


def top_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and their unit eigenvectors as columns, zero-padded beyond the rank."""
    values, vectors = np.linalg.eigh(symmetric_matrix)
    rank = min(k, int((values > RANK_TOLERANCE * values.max(initial=0)).sum()))
    padding = (0, k - rank)
    return np.pad(values[::-1][:rank], padding), np.pad(
        normalize_signs(vectors[:, ::-1][:, :rank]), ((0, 0), padding)
    )


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip column signs so that the largest-magnitude entry of each column is positive."""
    if not vectors.size:
        return vectors
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )


def whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    """Return ``W`` such that ``W' S W = I``, with ``rank(S)`` columns. The rank estimate is scale-invariant."""
    scale = safe_reciprocal(np.sqrt(np.maximum(np.diag(scatter), 0)))
    values, vectors = top_eigenpairs(scatter * np.outer(scale, scale), len(scatter))
    return scale[:, None] * vectors[:, values > 0] / np.sqrt(values[values > 0])
