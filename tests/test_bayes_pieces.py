"""Tests that Naive Bayes reads one row of term counts per text and scores only the requested parts."""

import math

import pytest

from platecast.operators.learning.naive_bayes import NaiveBayes


def test_term_count_arrays_are_summed_per_part(table):
    count_rows = [
        (0, "a", [0, 1], [2, 1]),
        (1, "a", [0], [1]),
        (2, "b", [1], [4]),
        (3, "c", [], []),
    ]
    counts_df = table(
        "piece int, part string, terms array<int>, counts array<int>", *count_rows
    )
    train_parts_df = table(
        "key int, part string, score int", (0, "a", 0), (1, "b", 1), (1, "c", 1)
    )
    labels_df = table("score int", (0,), (1,))
    model = NaiveBayes.fit(
        labels_df,
        train_parts_df,
        counts_df,
        table("term int", (0,), (1,)),
        {1: "score"},
    )
    test_parts_df = table("key int, part string", (7, "a"), (8, "c"))
    predictions = sorted(
        model.predict(
            table("key int, level int", (7, 1), (8, 1)), test_parts_df, counts_df, "key"
        ).collect()
    )
    assert [row.predicted for row in predictions] == [0, 0]
    expected_log_scores = [math.log(0.5 * (4 / 6) ** 3 * 2 / 6), math.log(0.5)]
    assert [row.log_score for row in predictions] == pytest.approx(expected_log_scores)
