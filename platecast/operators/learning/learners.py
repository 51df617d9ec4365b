"""Interchangeable learners that predict multiple targets from a single ``features`` array column.

A learner takes a training DataFrame and target columns and returns a predictor, which adds ``predicted_1``,
``predicted_2`` and so on to any DataFrame with the same features.
"""

import operator
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platecast.operators.batches import dense, fold, map_dense
from platecast.operators.bounded import collect_distinct_levels
from platecast.operators.learning.classifiers import Loss, class_signs, fit_classifiers
from platecast.operators.learning.estimators import (
    TargetModel,
    is_classifier,
    add_predictions,
)
from platecast.operators.learning.linear import least_squares
from platecast.operators.learning.moments import Moments
from platecast.operators.parallel import parallel_map
from platecast.operators.splits import SEED

Predictor = Callable[[DataFrame], DataFrame]
Learner = Callable[[DataFrame, Sequence[str]], Predictor]
FeatureMap = Callable[[np.ndarray], np.ndarray]


def prediction_columns(targets: Sequence[str]) -> list[str]:
    """Return the names of the columns that a predictor adds."""
    return [f"predicted_{i}" for i in range(1, len(targets) + 1)]


def per_target_learner(estimator: Estimator) -> Learner:
    """Create a learner that fits an MLlib classifier or regressor once per target."""

    def fit(train_df: DataFrame, targets: Sequence[str]) -> Predictor:
        classes = (
            collect_distinct_levels(train_df, targets)
            if is_classifier(estimator)
            else {}
        )
        models = parallel_map(
            train_df.sparkSession,
            lambda name: TargetModel.fit(
                estimator, train_df, name, classes=classes.get(name)
            ),
            targets,
        )
        return lambda df: add_predictions(
            dict(zip(prediction_columns(targets), models)), df
        )

    return fit


def least_squares_learner(
    classify: bool = False, ridge: float = 0.0, feature_map: FeatureMap = np.asarray
) -> Learner:
    """Create a learner that fits least squares on ``feature_map(features)`` in a single pass.

    With ``classify``, each class is fitted one-vs-rest with labels 1 and -1.
    """

    def fit(train_df: DataFrame, targets: Sequence[str]) -> Predictor:
        classes = collect_distinct_levels(train_df, targets) if classify else None
        n_outputs = sum(map(len, classes.values())) if classify else len(targets)

        def compute_batch_moments(batch: pa.RecordBatch) -> Moments:
            labels = (
                class_signs(classes)(batch)
                if classify
                else np.column_stack([batch[name] for name in targets])
            )
            return Moments.of_block(
                np.hstack([feature_map(dense(batch["features"])), labels])
            )

        moments = fold(
            train_df.select("features", *targets), compute_batch_moments, operator.add
        )
        n_features = len(moments.mean) - n_outputs
        model = least_squares(
            moments, range(n_features), range(n_features, n_features + n_outputs), ridge
        )
        return _make_predictor(
            lambda features: model(feature_map(features)), targets, classes
        )

    return fit


def one_vs_rest_learner(loss: Loss, l2: float = 1.0) -> Learner:
    """Create a learner that fits one linear classifier per class, sharing data passes across classes and targets."""

    def fit(train_df: DataFrame, targets: Sequence[str]) -> Predictor:
        classes = collect_distinct_levels(train_df, targets)
        n_features = len(train_df.first().features)
        zero_l1 = np.zeros((sum(map(len, classes.values())), n_features))
        model = fit_classifiers(
            train_df.select("features", *targets),
            class_signs(classes),
            loss,
            zero_l1,
            l2,
        )
        return _make_predictor(model, targets, classes)

    return fit


def gaussian_kernel_features(
    n_features: int, n_components: int = 300, seed: int = SEED
) -> FeatureMap:
    """Create random Fourier features for the RBF kernel ``exp(-distance**2 / n_features)`` (Rahimi and Recht 2007)."""
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, np.sqrt(2 / n_features), (n_features, n_components))
    phases = rng.uniform(0, 2 * np.pi, n_components)
    return lambda features: np.sqrt(2 / n_components) * np.cos(
        features @ frequencies + phases
    )


def argmax_classes(
    scores: np.ndarray, classes: Mapping[str, Sequence[int]]
) -> np.ndarray:
    """Return each target's highest-scoring class. The last axis of ``scores`` concatenates all targets' classes."""
    blocks = np.split(
        scores, np.cumsum([len(values) for values in classes.values()])[:-1], axis=-1
    )
    predictions = [
        np.asarray(values, float)[block.argmax(axis=-1)]
        for values, block in zip(classes.values(), blocks)
    ]
    return np.stack(predictions, axis=-1)


def _make_predictor(
    score_fn: FeatureMap,
    targets: Sequence[str],
    classes: Mapping[str, Sequence[int]] | None,
) -> Predictor:
    predict = (
        score_fn
        if classes is None
        else lambda features: argmax_classes(score_fn(features), classes)
    )
    output_cols = {
        name: col("_predictions")[i]
        for i, name in enumerate(prediction_columns(targets))
    }
    return lambda df: (
        df.withColumn("_predictions", map_dense(predict, "features"))
        .withColumns(output_cols)
        .drop("_predictions")
    )
