"""Linear models solved from :class:`Moments`, so that any number of fits needs only one pass over the data."""

from collections.abc import Sequence

import numpy as np

from platecast.operators.learning.convergence import iterate_with_limit
from platecast.operators.learning.moments import (
    RANK_TOLERANCE,
    Affine,
    Moments,
    safe_reciprocal,
    whitening_matrix,
)

_MAX_SWEEPS = 20_000


def least_squares(
    moments: Moments,
    features: Sequence[int],
    targets: Sequence[int],
    ridge: float = 0.0,
) -> Affine:
    """Minimise the squared errors plus ``ridge`` times the squared coefficients. The intercept is not penalised.

    Returns the minimum-norm solution if the features are rank-deficient.
    """
    scatter = moments.scatter[np.ix_(features, features)]
    cross_products = moments.scatter[np.ix_(features, targets)]
    if ridge:
        weights = np.linalg.solve(
            scatter + ridge * np.eye(len(features)), cross_products
        )
    else:
        whitener = whitening_matrix(scatter)
        weights = whitener @ (whitener.T @ cross_products)
        if whitener.shape[1] < len(features):
            row_space = np.linalg.qr(scatter @ whitener)[0]
            weights = row_space @ (row_space.T @ weights)
    return _with_intercept(moments, features, targets, weights)


def fit_elastic_net(
    moments: Moments,
    features: Sequence[int],
    targets: Sequence[int],
    l1: float,
    l2: float,
) -> Affine:
    """Fit an elastic net by minimising ``MSE / 2 + l1 * sum(|w|) + l2 / 2 * sum(w**2)``."""
    covariance = moments.covariance
    hessian = covariance[np.ix_(features, features)] + l2 * np.eye(len(features))
    cross_cov = covariance[np.ix_(targets, features)]
    weights = solve_l1_quadratic(
        np.broadcast_to(hessian, (len(targets), *hessian.shape)),
        cross_cov,
        np.full(cross_cov.shape, l1),
    )
    return _with_intercept(moments, features, targets, weights.T)


def solve_l1_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise ``w'Hw / 2 - linear_term'w + l1'|w|`` for a batch of small problems using coordinate descent."""
    weights = np.zeros(linear_term.shape)
    diagonal = np.diagonal(hessian, axis1=1, axis2=2)
    inverse_diagonal = safe_reciprocal(diagonal)
    for _ in iterate_with_limit("coordinate descent", _MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in range(linear_term.shape[1]):
            rho = (
                linear_term[:, j]
                - (hessian[:, j] * weights).sum(axis=1)
                + diagonal[:, j] * weights[:, j]
            )
            weights[:, j] = (
                rho - np.clip(rho, -l1[:, j], l1[:, j])
            ) * inverse_diagonal[:, j]
        if np.allclose(weights, prev_weights, rtol=1e-12, atol=1e-13):
            break
    return weights


def mean_squared_errors(moments: Moments, model: Affine) -> np.ndarray:
    """Return each target's mean squared error. ``moments`` must cover the features followed by the targets."""
    contrasts = np.vstack([model.weights, -np.eye(len(model.offset))])
    return (
        np.diag(contrasts.T @ moments.covariance @ contrasts)
        + (moments.mean @ contrasts + model.offset) ** 2
    )


def residual_sum_of_squares(
    moments: Moments, features: Sequence[int], target: int
) -> tuple[float, int]:
    """Return the residual sum of squares and the rank of a least-squares fit with an intercept."""
    whitener = whitening_matrix(moments.scatter[np.ix_(features, features)])
    tss = moments.scatter[target, target]
    effects = whitener.T @ moments.scatter[list(features), target]
    rss = float(tss - effects @ effects)
    return (rss if rss > RANK_TOLERANCE * tss else 0.0), whitener.shape[1] + 1


def posterior_mode(
    moments: Moments, weight_scale: float, noise_scale: float
) -> tuple[np.ndarray, float] | None:
    """Return the MAP coefficients (intercept first) and noise standard deviation of a Bayesian linear regression.

    The last column is regressed on the others. Coefficients have a zero-mean normal prior and the noise a half-normal
    prior. Each has a closed-form optimum given the other, so they are updated alternately. Returns ``None`` for a
    perfect fit, which has no finite mode.
    """
    n, target = moments.n, len(moments.mean) - 1
    features = range(target)
    rss, _ = residual_sum_of_squares(moments, features, target)
    if rss == 0:
        return None
    sums = n * moments.mean
    gram = np.block([[np.array([[n]]), sums[None]], [sums[:, None], moments.gram]])
    for _ in iterate_with_limit("the search for the posterior mode", _MAX_SWEEPS):
        variance = 2 * rss / (n + np.sqrt(float(n) ** 2 + 4 * rss / noise_scale**2))
        weights = np.linalg.solve(
            gram[:-1, :-1] + variance / weight_scale**2 * np.eye(target + 1),
            gram[:-1, -1],
        )
        contrast = np.append(weights[1:], -1)
        prev_rss = rss
        rss = (
            contrast @ moments.scatter @ contrast
            + n * (weights[0] + contrast @ moments.mean) ** 2
        )
        if abs(rss - prev_rss) <= 1e-14 * rss:
            break
    return weights, float(np.sqrt(variance))


def _with_intercept(
    moments: Moments,
    features: Sequence[int],
    targets: Sequence[int],
    weights: np.ndarray,
) -> Affine:
    return Affine(
        weights, moments.mean[list(targets)] - moments.mean[list(features)] @ weights
    )
