"""Test bootstrap sampling and per-word feature importance in the full-vocabulary random forest."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from platecast.operators.batches import poisson
from tests.support import job


@pytest.fixture
def labelled(table):
    """Return a factory for DataFrames with a feature vector, a label and a sample weight."""
    schema = "x array<double>, label double, n double"
    return lambda *rows: table(schema, *rows).withColumn(
        "features", array_to_vector("x")
    )


def get_per_tree_probabilities(model: PipelineModel, df) -> list[tuple]:
    """Return each tree's class probabilities for the first row."""
    feature_stage, *trees, _ = model.stages
    scored_row = PipelineModel([feature_stage, *trees]).transform(df).first()
    return [tuple(scored_row[tree.getProbabilityCol()]) for tree in trees]


def gini(*weights: float) -> float:
    return 1 - sum((weight / sum(weights)) ** 2 for weight in weights)


@pytest.mark.parametrize("mean", [0.01, 1, 7.5, 63.9, 64, 900])
def test_samples_follow_poisson_distribution_and_are_deterministic_per_key(mean):
    keys = np.arange(-100_000, 100_000)
    means = np.full(200_000, float(mean))
    counts = poisson(keys, means, seed=1)
    observed_pmf = np.bincount(counts.astype(int)) / len(keys)
    expected_pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(len(observed_pmf))
    ]
    assert np.cumsum(observed_pmf) == pytest.approx(np.cumsum(expected_pmf), abs=0.005)
    assert (poisson(keys[::-7], means[::-7], seed=1) == counts[::-7]).all()
    assert not poisson(keys, 0 * means, seed=1).any()
