"""Evaluation metrics as aggregate expressions, so any number of models can be scored in one ``groupBy``."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from platecast.functions.arrays import array_sum
from platecast.functions.numbers import as_count, total, weighted_sum
from platecast.operators.bounded import collect_at_most, create_small_table

# Weights of minor, major and severe violations in the error metric used to rank submissions.
ERROR_WEIGHTS = (1, 2, 5)
MAX_TRIALS = 1 << 16

MeanAggregator = Callable[[Column], Column]


def frequency_weighted_mean(frequency_col: str) -> MeanAggregator:
    """Return a mean aggregator that weights each row by its count in ``frequency_col``."""
    return lambda value: F.sum(value * col(frequency_col)) / F.sum(frequency_col)


def accuracy(predicted: str, actual: str, mean: MeanAggregator = avg) -> Column:
    """Return the fraction of predictions that match the label after clipping at 0 and rounding half to even."""
    return mean((as_count(col(predicted)) == col(actual)).cast("int"))


def mean_squared_error(predicted: Column | str, actual: str) -> Column:
    """Return the mean squared error of the raw predictions."""
    error = (col(predicted) if isinstance(predicted, str) else predicted).cast(
        "double"
    ) - col(actual)
    return avg(error * error)


def r_squared(predicted: str, actual: str) -> Column:
    """Return R-squared, ``1 - MSE / variance(actual)``, or null if ``actual`` is constant."""
    return when(
        F.min(actual) < F.max(actual),
        1 - mean_squared_error(predicted, actual) / var_pop(actual),
    )


def weighted_rmsle(
    predicted: Sequence[Column],
    actual: Sequence[Column],
    weights: Sequence[float] | None = None,
    mean: MeanAggregator = avg,
) -> Column:
    """Return the root mean squared log error of the weighted totals. Weights apply before the log and default to 1."""
    weights = [1] * len(actual) if weights is None else weights
    error = log1p(weighted_sum(predicted, weights)) - log1p(
        weighted_sum(actual, weights)
    )
    return sqrt(mean(error * error))


def count_error(
    predicted: Sequence[str],
    actual: Sequence[str],
    weights: Sequence[float] = ERROR_WEIGHTS,
    mean: MeanAggregator = avg,
) -> Column:
    """Return :func:`weighted_rmsle` after converting predictions to counts, as they would appear in a submission."""
    return weighted_rmsle(
        [as_count(col(name)) for name in predicted],
        list(map(col, actual)),
        weights,
        mean,
    )


def build_metric_columns(
    predicted: Sequence[str],
    actual: Sequence[str],
    metric_names: Sequence[str],
    weights: Sequence[float] = ERROR_WEIGHTS,
) -> list[Column]:
    """Build an aggregate column for each named metric.

    Supports ``n``, ``mean_accuracy`` and ``wrmsle``, plus ``accuracy_k``, ``mse_k`` and ``r2_k`` for the k-th target.
    """
    pairs = list(zip(predicted, actual, strict=True))
    builders = {
        "n": partial(count, "*"),
        "mean_accuracy": lambda: total(accuracy(*pair) for pair in pairs) / len(pairs),
        "wrmsle": partial(count_error, predicted, actual, weights),
    }
    for name, metric in {
        "accuracy": accuracy,
        "mse": mean_squared_error,
        "r2": r_squared,
    }.items():
        builders.update(
            {
                f"{name}_{index}": partial(metric, *pair)
                for index, pair in enumerate(pairs, start=1)
            }
        )
    return [builders[name]().alias(name) for name in metric_names]


def evaluate_models(
    predictions: DataFrame,
    model_ddl: str,
    model_names: Sequence,
    metrics: Iterable[Column],
) -> DataFrame:
    """Compute ``metrics`` for each named model. ``n`` is 0 for a model with no predictions.

    ``model_ddl`` declares the column that identifies the model, as ``"name type"``.
    """
    models = create_small_table(
        predictions.sparkSession, [(name,) for name in model_names], model_ddl
    )
    return models.join(
        predictions.groupBy(*models.columns).agg(*metrics), models.columns, "left"
    ).fillna(0, "n")


def rank_results(results: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position`` column to a table with one row per model or parameter setting."""
    ranked = collect_at_most(results.orderBy(*order_by), MAX_TRIALS, "results to rank")
    rows = [(*row, position) for position, row in enumerate(ranked, start=1)]
    return create_small_table(
        results.sparkSession, rows, f"{results.schema.toDDL()}, position int"
    )


def log_loss(predicted: Column, actual: Column, eps: float = 1e-15) -> Column:
    """Return the mean cross-entropy of normalised, clipped class score arrays against true probability arrays."""
    score_sum = greatest(array_sum(predicted), lit(eps))

    def class_loss(score: Column, true_prob: Column) -> Column:
        return -true_prob * log(
            least(greatest(score / score_sum, lit(eps)), lit(1 - eps))
        )

    return avg(array_sum(zip_with(predicted, actual, class_loss)))
