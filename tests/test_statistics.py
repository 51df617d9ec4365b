"""Test regression tables and feature selection against NumPy reference results."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from platecast.operators.learning import inference
from platecast.plans.reports import exploration
from tests.support import job


@job(exploration.poisson_regression)
def test_poisson_regression_maximizes_likelihood(run, expected):
    features_pdf = expected.features()
    coefficients_pdf = run.by("term")
    design = features_pdf[coefficients_pdf.index].to_numpy()
    counts = features_pdf.score_lvl_1.to_numpy()
    means = np.exp(design @ coefficients_pdf.estimate)
    covariance = np.linalg.inv(design.T * means @ design)
    assert coefficients_pdf.std_error.to_numpy() == pytest.approx(
        np.sqrt(np.diag(covariance)), rel=1e-5
    )
    assert (
        np.abs(
            covariance @ design.T @ (counts - means) / coefficients_pdf.std_error
        ).max()
        < 1e-5
    )
    assert coefficients_pdf.deviance.to_numpy() == pytest.approx(
        2 * (counts * np.log(np.maximum(counts, 1) / means) - counts + means).sum()
    )


def test_unidentifiable_models_return_nulls(table):
    df = table(
        "a int, twice int, flag int, y int, none int",
        *[(n, 2 * n, n % 2, n % 2 * n, 0) for n in range(12)]
    )
    assert (
        inference.coefficient_table(df, inference.Terms(["a", "twice"]), ["y"])
        .dropna()
        .count()
        == 0
    )
    assert (
        inference.fit_poisson_regression(df, ["a", "twice"], "y").dropna().count() == 0
    )
    assert inference.fit_poisson_regression(df, ["a"], "none").dropna().count() == 0
    assert (
        inference.fit_poisson_regression(
            df.selectExpr("a", "1 - flag as off", "y"), ["a", "off"], "y"
        )
        .dropna()
        .count()
        == 0
    )
    single_term_row, _, joint_row, _ = inference.type2_anova_table(
        df, inference.Terms(["a", "twice"]), "y", [["a", "twice"]]
    ).collect()
    assert single_term_row == ("a", 0.0, 0, None, None) and (
        joint_row.term,
        joint_row.df,
    ) == ("a+twice", 1)
    assert inference.correlation_table(df, ["none", "a"]).collect() == [
        ("a", "none", 12, None)
    ]


@job(exploration.exploration_report, description="first look")
def test_exploration_report(run, expected):
    report_pdf = run.by("report")
    assert len(report_pdf) == 5
    for name in report_pdf.index.drop("regression_table"):
        assert (report_pdf.n_rows[name], list(report_pdf.column_names[name])) == (
            len(expected[name]),
            sorted(expected[name]),
        )
        assert run.workspace.load(name).schema[0].metadata == {"comment": "first look"}


@job(exploration.exploration_report, data="sf0.001", features=["latitude"])
def test_exploration_report_regresses_on_selected_features(run):
    assert {row.term for row in run.workspace.load("regression_table").collect()} == {
        "intercept",
        "latitude",
    }
