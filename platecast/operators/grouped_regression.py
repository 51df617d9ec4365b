"""Per-group linear regression on two predictors, computed in a single aggregation."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from platecast.operators.reshape import explode_by_label

# The predictors are u and v, and the target is y.
_CROSS_PRODUCTS = ("uu", "uv", "vv", "uy", "vy", "yy")


def fit_ols_by_group(
    df: DataFrame,
    group_col: str,
    predictors: tuple[str, str],
    targets: Mapping[object, str],
    weight_col: str,
) -> DataFrame:
    """Fit least squares with an intercept for each group and labelled target. Predictors and targets must be integers.

    Returns ``target``, ``n``, ``intercept``, ``slope_1``, ``slope_2`` and ``r2``. Sums are accumulated as exact
    decimals, so a group with collinear predictors is detected without a tolerance; its fit is null.
    ``r2`` is also null for a constant target.
    """
    by_target = explode_by_label("target", list(targets), y=list(targets.values()))
    points = df.select(group_col, weight_col, *predictors, by_target).toDF(
        group_col, "weight", "u", "v", "target", "y"
    )

    def weighted_sum(factors: str) -> Column:
        """Return the weighted sum of the product of ``factors``, e.g. ``sum(weight * u * y)`` for ``"uy"``."""
        product = math.prod(map(col, factors), start=lit(1).cast("long"))
        return F.sum(col("weight").cast("decimal(18, 0)") * product).alias(
            factors or "n"
        )

    sums = points.groupBy(group_col, "target").agg(
        *map(weighted_sum, ("", "u", "v", "y", *_CROSS_PRODUCTS))
    )
    centred = sums.withColumns(
        {ab: col("n") * col(ab) - col(ab[0]) * col(ab[1]) for ab in _CROSS_PRODUCTS}
    )
    determinant = _determinant_2x2("uu", "vv", "uv", "uv")
    fitted = centred.withColumns(
        {
            "slope_1": try_divide(
                _determinant_2x2("uy", "vv", "vy", "uv"), determinant
            ),
            "slope_2": try_divide(
                _determinant_2x2("vy", "uu", "uy", "uv"), determinant
            ),
        }
    )

    def dot_with_slopes(first_col: str, second_col: str) -> Column:
        return col("slope_1") * col(first_col) + col("slope_2") * col(second_col)

    return fitted.select(
        group_col,
        "target",
        col("n").cast("long"),
        ((col("y") - dot_with_slopes("u", "v")) / col("n")).alias("intercept"),
        "slope_1",
        "slope_2",
        try_divide(dot_with_slopes("uy", "vy"), col("yy")).alias("r2"),
    )


def _determinant_2x2(a: str, b: str, c: str, d: str) -> Column:
    """Compute ``a * b - c * d`` exactly up to 38 digits, otherwise in doubles, treating cancellation noise as zero."""
    exact = try_subtract(try_multiply(a, b), try_multiply(c, d)).cast("double")
    left = col(a).cast("double") * col(b)
    right = col(c).cast("double") * col(d)
    return coalesce(
        exact,
        when(F.abs(left - right) > 1e-14 * F.abs(left), left - right).otherwise(0.0),
    )
