"""Regression tables, analysis of variance and correlations."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from platecast.functions.arrays import to_double_array
from platecast.functions.distributions import f_tail, t_critical
from platecast.operators.bounded import collect_distinct_levels, create_small_table
from platecast.operators.learning.estimators import TargetModel
from platecast.operators.learning.linear import least_squares, residual_sum_of_squares
from platecast.operators.learning.moments import Moments, whitening_matrix

_MAX_POISSON_STEPS = 50


@dataclass(frozen=True)
class Terms:
    """The non-intercept terms of a linear model: numeric columns, their interactions, and categorical columns."""

    numbers: Sequence[str]
    products: Sequence[tuple[str, ...]] = ()
    categories: Sequence[str] = ()

    @classmethod
    def crossed(cls, numeric_cols: Sequence[str]) -> "Terms":
        """Build the main effects and all interactions of the numeric columns, in ascending order of degree."""
        degrees = range(2, len(numeric_cols) + 1)
        return cls(
            numeric_cols,
            [
                term
                for degree in degrees
                for term in itertools.combinations(numeric_cols, degree)
            ],
        )

    def columns(self, df: DataFrame) -> dict[str, dict[str, Column]]:
        """Return each term's named design columns. Categorical terms are dummy-coded against their lowest level."""
        design = {name: {name: col(name)} for name in self.numbers}
        for factors in self.products:
            design[":".join(factors)] = {
                ":".join(factors): math.prod(
                    col(name).cast("double") for name in factors
                )
            }
        for name, levels in collect_distinct_levels(df, self.categories).items():
            design[name] = {
                f"{name}={_label(level)}": col(name) == level for level in levels[1:]
            }
        return design

    def design(self, df: DataFrame) -> dict[str, Column]:
        """Return the named design columns of all terms as a flat mapping."""
        return {
            name: column
            for columns in self.columns(df).values()
            for name, column in columns.items()
        }


def coefficient_table(
    df: DataFrame, terms: Terms, targets: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Fit OLS per target and return the estimates, classical standard errors and Student t confidence intervals.

    All statistics are null if the terms are collinear or no residual degrees of freedom remain.
    """
    design = terms.design(df)
    moments = Moments.of(df, to_double_array([*design.values(), *targets]))
    rows = [
        (target, term, *stats)
        for target_index, target in enumerate(targets, start=len(design))
        for term, stats in zip(
            ["intercept", *design],
            coefficients(moments, len(design), target_index, confidence),
        )
    ]
    schema = "target string, term string, estimate double, std_error double, ci_low double, ci_high double"
    return create_small_table(df.sparkSession, rows, schema)


def coefficients(
    moments: Moments | None, n_features: int, target: int, confidence: float = 0.95
) -> list[list[float | None]]:
    """Return the estimate, standard error and confidence bounds for the intercept and the first ``n_features`` columns.

    All values are ``None`` if the model cannot be estimated.
    """
    if not _is_solvable(moments, n_features):
        return [[None] * 4] * (n_features + 1)
    features = range(n_features)
    whitener = whitening_matrix(moments[features].scatter)
    model = least_squares(moments, features, [target])
    rss, rank = residual_sum_of_squares(moments, features, target)
    unscaled_var = np.append(
        1 / moments.n + ((moments[features].mean @ whitener) ** 2).sum(),
        (whitener**2).sum(axis=1),
    )
    estimate = np.append(model.offset, model.weights)
    std_error = np.sqrt(unscaled_var * rss / (moments.n - rank))
    margin = t_critical(confidence, moments.n - rank) * std_error
    return np.column_stack(
        [estimate, std_error, estimate - margin, estimate + margin]
    ).tolist()


def joint_f_test(
    moments: Moments | None, n_features: int, target: int, n_free: int
) -> tuple[float | None, float | None]:
    """Return the F statistic and p-value for the hypothesis that all but the first ``n_free`` coefficients are zero.

    The intercept counts as the first coefficient.
    """
    rss = (
        residual_sum_of_squares(moments, range(n_features), target)[0]
        if _is_solvable(moments, n_features)
        else 0
    )
    if not rss:
        return None, None
    null_rss = (
        residual_sum_of_squares(moments, range(n_free - 1), target)[0]
        if n_free
        else float(moments.gram[target, target])
    )
    n_tested = n_features + 1 - n_free
    residual_dof = moments.n - n_features - 1
    f_value = max(null_rss - rss, 0.0) / n_tested / (rss / residual_dof)
    return f_value, f_tail(f_value, n_tested, residual_dof)


def type2_anova_table(
    df: DataFrame, terms: Terms, target: str, joint_terms: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Compute a Type II ANOVA table, testing each term's columns together after all terms that do not contain it.

    Each group in ``joint_terms`` is also tested jointly and labelled with its term names joined by ``+``.
    """
    design = terms.columns(df)
    column_terms = [term for term, columns in design.items() for _ in columns]
    moments = Moments.of(
        df,
        to_double_array(
            [
                *(column for columns in design.values() for column in columns.values()),
                target,
            ]
        ),
    )

    def fit_without(*excluded_terms: str) -> tuple[float, int]:
        features = [
            i for i, term in enumerate(column_terms) if term not in excluded_terms
        ]
        return (
            residual_sum_of_squares(moments, features, len(column_terms))
            if moments
            else (0.0, 0)
        )

    rss, rank = fit_without()
    residual_dof = (moments.n if moments else 0) - rank
    rows = []
    for tested in [*([term] for term in design), *joint_terms]:
        factor_sets = [set(term.split(":")) for term in tested]
        higher_order = {
            ":".join(term)
            for term in terms.products
            for factors in factor_sets
            if factors < set(term)
        } - set(tested)
        baseline_rss, baseline_rank = fit_without(*higher_order)
        reduced_rss, reduced_rank = fit_without(*tested, *higher_order)
        dof = baseline_rank - reduced_rank
        sum_sq = max(reduced_rss - baseline_rss, 0.0) if dof else 0.0
        f_value = (
            sum_sq / dof / (rss / residual_dof)
            if dof and residual_dof and rss
            else None
        )
        rows.append(
            (
                "+".join(tested),
                sum_sq,
                dof,
                f_value,
                None if f_value is None else f_tail(f_value, dof, residual_dof),
            )
        )
    rows.append(("residual", rss, residual_dof, None, None))
    return create_small_table(
        df.sparkSession,
        rows,
        "term string, sum_sq double, df bigint, f_value double, p_value double",
    )


def fit_poisson_regression(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a log-linear Poisson model without an intercept and return the estimates, standard errors and deviance.

    The statistics are null if the likelihood has no unique finite maximum. ``df`` is scanned several times.
    """
    moments = Moments.of(df, to_double_array([*features, target]))
    n_features = len(features)
    stats = [(None, None, None)] * n_features
    if (
        moments
        and moments.high[n_features] > 0
        and whitening_matrix(moments[range(n_features)].gram).shape[1] == n_features
    ):
        poisson = GeneralizedLinearRegression(
            family="poisson", fitIntercept=False, tol=1e-9, maxIter=_MAX_POISSON_STEPS
        )
        model = TargetModel.fit(
            poisson,
            df.select(target, to_double_array(features).alias("features")),
            target,
        ).model
        summary = model.summary
        if summary.numIterations < _MAX_POISSON_STEPS:
            estimates = model.coefficients.toArray().tolist()
            stats = zip(
                estimates,
                summary.coefficientStandardErrors,
                itertools.repeat(summary.deviance),
            )
    rows = [
        (term, moments.n if moments else 0, *term_stats)
        for term, term_stats in zip(features, stats)
    ]
    schema = "term string, n bigint, estimate double, std_error double, deviance double"
    return create_small_table(df.sparkSession, rows, schema)


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, or null where either column is constant. Inputs must not contain nulls."""
    names = sorted(columns)
    moments = Moments.of(df, to_double_array(names))

    def correlation(a: int, b: int) -> float | None:
        scale = moments.deviation[a] * moments.deviation[b] if moments else 0
        return (
            float(np.clip(moments.covariance[a, b] / scale, -1, 1)) if scale else None
        )

    pairs = itertools.combinations(range(len(names)), 2)
    rows = [
        (names[a], names[b], moments.n if moments else 0, correlation(a, b))
        for a, b in pairs
    ]
    return create_small_table(
        df.sparkSession,
        rows,
        "variable_a string, variable_b string, n bigint, correlation double",
    )


def _is_solvable(moments: Moments | None, n_features: int) -> bool:
    return (
        moments is not None
        and whitening_matrix(moments[range(n_features)].scatter).shape[1]
        == n_features
        < moments.n - 1
    )


def _label(level: object) -> str:
    return str(int(level) if isinstance(level, float) and level.is_integer() else level)
