"""Test dimensionality reductions and the final matrix against NumPy reference results."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from platecast.operators.learning.deep_factors import fit_full_depth_factors
from platecast.plans.features import reductions
from platecast.sources.storage import materialize
from tests.support import X, job, top_singular_vectors, least_squares, add_intercept


def ratings(expected) -> np.ndarray:
    return np.stack(
        expected["recency_pivot"]
        .query("n_ratings > 0")
        .sort_values("inspection_id")
        .median_filled
    )


def explained_variance_vs_pca(scores: np.ndarray, matrix: np.ndarray) -> float:
    centred = matrix - matrix.mean(axis=0)
    return ((scores @ least_squares(scores, centred)) ** 2).sum() / (
        (centred @ top_singular_vectors(centred)) ** 2
    ).sum()


@job(reductions.pivot_principal_components)
def test_principal_components(run, expected):
    matrix = ratings(expected)
    centred = matrix - matrix.mean(axis=0)
    pca_scores = centred @ top_singular_vectors(centred)
    expected_scores = np.hstack(
        [
            matrix @ top_singular_vectors(matrix),
            pca_scores,
            pca_scores / pca_scores.std(axis=0),
        ]
    )
    assert run.by("inspection_id").to_numpy() == pytest.approx(
        expected_scores, abs=1e-8
    )


@job(reductions.pivot_factor_scores)
def test_factor_scores(run, expected):
    matrix = ratings(expected)
    scores = run.by("inspection_id").to_numpy()
    assert add_intercept(matrix) @ least_squares(
        add_intercept(matrix), scores
    ) == pytest.approx(scores, abs=1e-8)
    assert (
        scores.mean(axis=0) == pytest.approx(0, abs=1e-9)
        and scores.var(axis=0).max() <= 1.01
    )
    assert explained_variance_vs_pca(scores, matrix) >= 0.92


def test_full_depth_fit_iterations_do_not_shuffle_or_materialize(spark):
    cells_df = spark.range(40).selectExpr(
        "id", "if(id < 4, 90, 6) as n_evidence", "1 as n_anchors"
    )
    cells_df = cells_df.selectExpr(
        "*", "explode(sequence(0, n_evidence - 1)) as recency_rank"
    )
    ranked_df = materialize(cells_df.selectExpr("*", "pmod(hash(*), 5) + id % 3 as x"))
    sc = spark.sparkContext

    def count_jobs_by_num_stages(steps: int) -> Counter:
        sc.setJobGroup(f"{steps} steps", "a fit that cannot converge")
        with pytest.raises(RuntimeError, match="did not converge"):
            fit_full_depth_factors(
                ranked_df, ["id"], "x", tolerance=-np.inf, max_steps=steps
            )
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        return Counter(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(f"{steps} steps")
        )

    # Each of the three extra iterations adds two single-stage jobs: one scans the head ranks, one the tail ranks.
    assert count_jobs_by_num_stages(5) - count_jobs_by_num_stages(2) == {1: 6}


@job(reductions.pivot_independent_components)
def test_independent_components(run, expected):
    def compute_contrast(degrees: float) -> float:
        cos = np.cos(np.radians(degrees))
        sin = np.sin(np.radians(degrees))
        return np.abs(
            np.log(np.cosh(sources @ [[cos, sin], [-sin, cos]])).mean(axis=0) - 0.3746
        ).sum()

    sources = run.by("inspection_id").to_numpy()
    centred = ratings(expected) - ratings(expected).mean(axis=0)
    assert np.cov(sources.T, ddof=0) == pytest.approx(np.eye(2), abs=1e-9)
    assert explained_variance_vs_pca(sources, centred) == pytest.approx(1)
    assert max(map(compute_contrast, range(90))) <= compute_contrast(0) + 1e-12


@job(reductions.pivot_sparse_codes)
def test_sparse_codes(run, expected):
    matrix = ratings(expected)
    result_pdf = run.by("inspection_id")
    codes = result_pdf[["code_1", "code_2"]].to_numpy()
    reconstructed = np.stack(result_pdf.rebuilt)
    atoms = least_squares(codes, reconstructed)
    assert (
        codes @ atoms == pytest.approx(reconstructed)
        and np.linalg.norm(atoms, axis=1).max() <= 1 + 1e-9
    )
    assert result_pdf.loss.to_numpy() == pytest.approx(
        ((matrix - reconstructed) ** 2).sum(axis=1) / 2 + np.abs(codes).sum(axis=1)
    )
    neg_gradients = (matrix - reconstructed) @ atoms.T
    assert np.abs(neg_gradients).max() <= 1 + 1e-7 and neg_gradients[
        codes != 0
    ] == pytest.approx(np.sign(codes[codes != 0]))
    baseline_codes = np.maximum(np.abs(matrix @ top_singular_vectors(matrix, 1)) - 1, 0)
    assert result_pdf.loss.sum() <= ((matrix**2).sum() - (baseline_codes**2).sum()) / 2


@job(reductions.discriminant_projection)
def test_discriminant_projection(run, expected):
    features_pdf = expected.features()
    centred = features_pdf[X] - features_pdf[X].mean()
    between_class = (
        centred.groupby(features_pdf.score_lvl_3).transform("mean").to_numpy()
    )
    within_class = centred.to_numpy() - between_class
    eigenvalues, eigenvectors = np.linalg.eig(
        np.linalg.solve(within_class.T @ within_class, between_class.T @ between_class)
    )
    directions = eigenvectors.real[:, np.argsort(-eigenvalues.real)[:2]]
    expected_scores = (
        centred.to_numpy() @ directions / (within_class @ directions).std(axis=0)
    )
    expected_scores *= np.sign(features_pdf.score_lvl_3.to_numpy() @ expected_scores)
    assert run.by("inspection_id")[["ld_1", "ld_2"]].to_numpy() == pytest.approx(
        expected_scores, abs=1e-7
    )
