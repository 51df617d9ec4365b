"""Ordinary least squares from an R-style formula such as ``score ~ stars * city + checkins``."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import RFormula
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    nullifzero,
    struct,
)
from pyspark.sql.types import NumericType

from platecast.functions.arrays import array_literal
from platecast.functions.distributions import t_critical
from platecast.operators.bounded import (
    MAX_LEVELS,
    collect_distinct_levels,
    create_small_table,
)
from platecast.operators.learning.gram import dense_gram, gram_table
from platecast.operators.learning.moments import RANK_TOLERANCE

INTERCEPT = "intercept"

# A column is collinear if the preceding columns leave less than this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-9
_RESULT_SCHEMA = "target string, term string, n bigint, estimate double, std_error double, ci_low double, ci_high double"


@dataclass(frozen=True)
class Formula:
    """The ``targets`` and ``terms`` of a model. A term is a product of variables; the empty term is the intercept."""

    targets: Sequence[str]
    terms: Sequence[tuple[str, ...]]

    @classmethod
    def of(cls, formula: str, df: DataFrame) -> "Formula":
        """Parse MLlib ``RFormula`` syntax against the columns of ``df``. The left side may be a sum of targets."""
        lhs, tilde, rhs = formula.partition("~")
        if not (lhs.strip() and tilde):
            raise ValueError(
                f"a formula has the form 'targets ~ terms', unlike {formula!r}"
            )
        targets = [name for term in _resolve_terms(lhs, df) for name in term]
        return cls(targets, _resolve_terms(rhs, df.drop(*targets)))

    @property
    def variables(self) -> list[str]:
        """The distinct columns referenced by the terms."""
        return list(dict.fromkeys(itertools.chain(*self.terms)))

    def design(
        self, levels: Mapping[str, Sequence[str]], centres: Mapping[str, float]
    ) -> tuple[list[str], list[Column]]:
        """Return the design matrix column names and one sparse entry (``index`` and ``value``) per term.

        A categorical variable drops its first (reference) level when the rest of its term is also in the model, which
        makes that level redundant. Rows with a dropped level get a null index. Numeric main effects are centred.
        """
        names = []
        entries = []
        model_terms = set(map(frozenset, self.terms))
        for term in self.terms:
            index, value, labels = lit(0), lit(1.0), []
            for name in term:
                if name in levels:
                    coded_levels = levels[name][
                        frozenset(term) - {name} in model_terms :
                    ]
                    level_index = (
                        nullifzero(
                            array_position(
                                array_literal(coded_levels, "string"), col(name)
                            )
                        )
                        - 1
                    )
                    index = index * len(coded_levels) + level_index
                    labels.append([f"{name}={level}" for level in coded_levels])
                else:
                    value *= col(name) - (
                        centres.get(name, 0.0) if len(term) == 1 else 0.0
                    )
                    labels.append([name])
            if len(term) == 1 and term[0] in levels:
                # The indicators of a categorical variable sum to one, so they act as an implicit intercept.
                model_terms.add(frozenset())
            if len(names) + math.prod(map(len, labels)) > MAX_LEVELS:
                raise ValueError(f"the formula has more than {MAX_LEVELS} coefficients")
            entries.append(_sparse_entry(index + len(names), value))
            names += [
                ":".join(parts) or INTERCEPT for parts in itertools.product(*labels)
            ]
        return names, entries


def fit_formula(df: DataFrame, formula: str, confidence: float = 0.95) -> DataFrame:
    """Fit OLS and return the ``estimate``, classical ``std_error`` and Student t interval per ``target`` and ``term``.

    The formula may use ``+``, ``-``, ``:``, ``*``, ``^``, ``.`` and parentheses. Non-numeric columns are categorical,
    with levels in code-point order. The fit uses the ``n`` rows that have no null or NaN in any formula column. A term
    that is collinear with earlier terms is dropped from the fit and reported as null. All terms are null if no residual
    degrees of freedom remain.

    ``df`` is scanned three times, so materialize it if it is expensive to compute. Rows stay sparse, so the cost per
    row does not depend on the cardinality of the categorical columns.
    """
    spec = Formula.of(formula, df)
    categorical = [
        name
        for name in spec.variables
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric = [
        name for name in (*spec.variables, *spec.targets) if name not in categorical
    ]
    casts = [
        *(col(name).cast("string") for name in categorical),
        *(col(name).cast("double") for name in numeric),
    ]
    complete_df = df.select(*casts).dropna()

    # Centring only affects the intercept, and avoids losing precision when large values are squared.
    n, *means = complete_df.agg(count("*"), *map(avg, numeric)).first()
    centres = dict(zip(numeric, means)) if n and () in spec.terms else {}
    names, entries = spec.design(
        collect_distinct_levels(complete_df, categorical), centres
    )
    for target_index, target in enumerate(spec.targets, start=len(names)):
        entries.append(
            _sparse_entry(lit(target_index), col(target) - centres.get(target, 0.0))
        )
    entries_df = complete_df.select(
        F.filter(array(*entries), lambda entry: entry["index"].isNotNull()).alias(
            "entries"
        )
    )
    sparse_df = entries_df.selectExpr(
        "entries.index as indices", "entries.value as values"
    )
    gram = dense_gram(gram_table(sparse_df), len(names) + len(spec.targets))

    offsets = np.array([centres.get(name, 0.0) for name in (*names, *spec.targets)])
    stats = _solve_coefficients(gram, len(names), n, offsets, confidence)
    rows = [
        (target, term, n, *stats.get((term_index, target_index), [None] * 4))
        for target_index, target in enumerate(spec.targets)
        for term_index, term in enumerate(names)
    ]
    return create_small_table(df.sparkSession, rows, _RESULT_SCHEMA)


def _resolve_terms(expression: str, df: DataFrame) -> list[tuple[str, ...]]:
    """Expand one side of a formula into its terms.

    On an all-numeric schema, ``RFormula`` creates one feature per term and names it after the term's variables.
    """
    numeric_df = df.sparkSession.range(0).selectExpr(
        *(f"0d as `{name}`" for name in df.columns)
    )
    model = RFormula(
        formula=f"~ {expression}", featuresCol="_terms", labelCol="_label"
    ).fit(numeric_df)
    features = (
        model.transform(numeric_df)
        .schema["_terms"]
        .metadata["ml_attr"]["attrs"]
        .get("numeric", [])
    )
    intercept = [()] if "hasIntercept=true" in str(model) else []
    return [*intercept, *(tuple(feature["name"].split(":")) for feature in features)]


def _sparse_entry(index: Column, value: Column) -> Column:
    return struct(index.cast("int").alias("index"), value.alias("value"))


def _solve_coefficients(
    gram: np.ndarray, n_features: int, n: int, offsets: np.ndarray, confidence: float
) -> dict[tuple[int, int], list[float]]:
    """Return the estimate, standard error and confidence bounds, keyed by design column index and target index.

    ``gram`` is the Gram matrix of ``n_features`` design columns followed by the targets. The Cholesky factor is built
    one column at a time so that columns collinear with earlier ones can be detected and skipped.
    """
    cholesky = np.zeros((n_features, len(gram)))
    active = []
    for column in range(n_features):
        remainder = (
            gram[column, column:]
            - cholesky[:column, column] @ cholesky[:column, column:]
        )
        if remainder[0] > _COLLINEARITY_TOLERANCE * gram[column, column]:
            cholesky[column, column:] = remainder / math.sqrt(remainder[0])
            active.append(column)
    dof = n - len(active)
    if not active or dof <= 0:
        return {}

    inverse = np.linalg.inv(cholesky[np.ix_(active, active)])
    effects = cholesky[active, n_features:]
    tss = np.diag(gram)[n_features:]
    inverse[0] -= offsets[active] @ inverse
    estimates = inverse @ effects
    estimates[0] += offsets[n_features:]
    rss = tss - (effects**2).sum(axis=0)
    variances = np.where(rss > RANK_TOLERANCE * tss, rss, 0) / dof
    std_errors = np.sqrt(np.outer((inverse**2).sum(axis=1), variances))
    margin = t_critical(confidence, dof) * std_errors
    stats = np.stack(
        [estimates, std_errors, estimates - margin, estimates + margin], axis=-1
    ).tolist()
    return {
        (column, i): values
        for column, by_target in zip(active, stats)
        for i, values in enumerate(by_target)
    }
