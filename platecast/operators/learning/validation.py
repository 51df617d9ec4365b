"""Cross-validation of classifiers, fitting the folds of any number of trials concurrently."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import fmean, pstdev
from typing import NamedTuple, TypeVar

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from platecast.operators.bounded import collect_distinct_levels
from platecast.operators.learning.estimators import TargetModel
from platecast.operators.parallel import parallel_map

Name = TypeVar("Name")


class Trial(NamedTuple):
    """An estimator with its target column and fold index column."""

    estimator: Estimator
    target: str
    fold: str = "fold"


@dataclass(frozen=True)
class Matches:
    """The number of test rows and the number predicted correctly."""

    n: int
    n_correct: int

    @classmethod
    def count(cls, model: TargetModel, test_df: DataFrame, target: str) -> "Matches":
        """Count the model's correct predictions on a test set with a ``features`` column."""
        predictions = model.predict(test_df, "_predicted")
        return cls(
            *predictions.selectExpr(
                "count(*)", f"count_if(_predicted = `{target}`)"
            ).collect()[0]
        )

    @property
    def accuracy(self) -> float | None:
        """The fraction of correct predictions, or ``None`` if there are no test rows."""
        return self.n_correct / self.n if self.n else None


def cross_validate(
    df: DataFrame, trials: Mapping[Name, Trial], num_folds: int
) -> dict[Name, list[Matches]]:
    """Return each trial's per-fold match counts, testing on each fold with a model trained on the others."""
    classes = collect_distinct_levels(
        df, sorted({trial.target for trial in trials.values()})
    )

    def evaluate_fold(task: tuple[Trial, int]) -> Matches:
        (estimator, target, fold_col), fold = task
        model = TargetModel.fit(
            estimator,
            df.where(f"`{fold_col}` != {fold}"),
            target,
            classes=classes[target],
        )
        return Matches.count(model, df.where(f"`{fold_col}` = {fold}"), target)

    results = iter(
        parallel_map(
            df.sparkSession,
            evaluate_fold,
            itertools.product(trials.values(), range(num_folds)),
        )
    )
    return {name: list(itertools.islice(results, num_folds)) for name in trials}


def accuracy_mean_and_std(fold_results: list[Matches]) -> tuple[float, float]:
    """Return the unweighted mean and population standard deviation of accuracy across non-empty folds."""
    accuracies = [fold.accuracy for fold in fold_results if fold.n]
    return fmean(accuracies), pstdev(accuracies)
