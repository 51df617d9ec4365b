"""Iteration limits that warn when a fit does not converge."""

import warnings
from collections.abc import Iterator


class ConvergenceWarning(RuntimeWarning):
    """A fit hit its iteration limit and returned its best result so far. A warnings filter can make this an error."""


def iterate_with_limit(fit_name: str, max_iter: int) -> Iterator[int]:
    """Yield iteration indices for a loop that breaks on convergence. Emit :class:`ConvergenceWarning` if exhausted."""
    yield from range(max_iter)
    warnings.warn(
        f"{fit_name} did not converge in {max_iter} steps",
        ConvergenceWarning,
        stacklevel=2,
    )
