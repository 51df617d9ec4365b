"""Tests for fitting pooled documents on daily score aggregates instead of one row per inspection."""

import numpy as np
import pytest

from platecast.operators.learning.linear import least_squares
from platecast.operators.learning.moments import Moments
from platecast.plans.models import pooled_text


def test_fit_on_daily_aggregates_matches_fit_on_individual_inspections(table):
    term_weights = [[1.0, 0.0], [0.6, 0.8], [0.0, 0.0]]
    scores = [[[1, 0, 2], [5, 2, 2], [3, 1, 8]], [[2, 2, 0]], [[0, 1, 1], [4, 1, 3]]]
    daily_rows = [
        (
            [0, 1],
            row,
            len(day_scores),
            [
                *np.mean(day_scores, axis=0).tolist(),
                *np.var(day_scores, axis=0).tolist(),
            ],
        )
        for row, day_scores in zip(term_weights, scores)
    ]
    documents = table(
        "indices array<int>, values array<double>, labelled long, outcomes array<double>",
        *daily_rows
    )
    inspections = np.array(
        [
            [*row, *targets]
            for row, day_scores in zip(term_weights, scores)
            for targets in day_scores
        ]
    )
    expected = least_squares(
        Moments.of_block(inspections), range(2), range(2, 5), pooled_text.RIDGE_PENALTY
    )
    actual = pooled_text._fit_level_regressions(documents, 2)
    assert actual.weights == pytest.approx(expected.weights)
    assert actual.offset == pytest.approx(expected.offset)
