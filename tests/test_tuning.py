"""Test cross-validation of feature stages against NumPy and MLlib's own hyperparameter search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from platecast.operators.learning import metrics
from platecast.plans.models import stage_search
from platecast.plans.models.conventions import PREDICTION_COLUMNS
from platecast.sources.storage import materialize
from platecast.sources.tables import Tables
from tests.support import (
    Y,
    job,
    top_singular_vectors,
    least_squares,
    weighted_log_error,
    add_intercept,
)


def rated(expected) -> tuple[pd.DataFrame, np.ndarray]:
    pivot = expected["lookback_frame"].pivot(
        index="inspection_id", columns="recency_rank", values="stars"
    )
    pivot = (
        pivot.replace(0, np.nan)
        .dropna(how="all")
        .reindex(columns=range(max(pivot.shape[1], 99)))
    )
    gaps = expected["inspection_gaps"].query("split == 'train'")
    inspections = expected["inspections"].merge(expected["holdout_split"]).merge(gaps)
    return (
        inspections.set_index("inspection_id").loc[pivot.index],
        pivot.T.fillna(pivot.median(axis=1)).T.to_numpy(),
    )


@job(stage_search.feature_stage_search)
def test_each_fold_refits_bin_edges_components_and_models(run, expected):
    rows, ratings = rated(expected)
    cv_results = run.by("estimator", "width", "depth", "fold")
    assert len(cv_results) == 54
    for (width, depth, fold), result in cv_results.loc["least_squares"].iterrows():
        is_train = (rows.fold3 != fold).to_numpy()
        bin_edges = np.arange(
            rows.gap_days[is_train].min() - 1, rows.gap_days[is_train].max(), width
        )
        bin_codes = pd.cut(rows.gap_days, bin_edges).cat.codes
        centred = ratings[:, :depth] - ratings[is_train, :depth].mean(axis=0)
        design = add_intercept(
            np.column_stack(
                [bin_codes, centred @ top_singular_vectors(centred[is_train])]
            )
        )
        predicted = design[~is_train] @ least_squares(
            design[is_train], rows[Y][is_train]
        )
        actual = rows[Y][~is_train]
        assert (result.n, result.n_bins) == (len(actual), bin_codes[is_train].nunique())
        assert result.mse_1 == pytest.approx(
            ((predicted[:, 0] - actual.score_lvl_1) ** 2).mean()
        )
        assert result.wrmsle == pytest.approx(weighted_log_error(predicted, actual))
    assert cv_results.cv_wrmsle.to_numpy() == pytest.approx(
        cv_results.groupby(level=[0, 1, 2]).wrmsle.transform("mean")
    )
    assert (
        cv_results.best.sum() == 3
        and (cv_results.cv_wrmsle[cv_results.best] == cv_results.cv_wrmsle.min()).all()
    )


@job(stage_search.feature_stage_search, data="sf0.1")
def test_all_candidates_beat_zero_baseline_and_best_model_reloads(run, expected, spark):
    cv_results = run.table.to_pandas()
    inspections = expected["inspections"]
    assert (
        cv_results.wrmsle
        < 0.6 * weighted_log_error(np.zeros((len(inspections), 3)), inspections[Y])
    ).all()
    best_model = PipelineModel.load(run.workspace.path("best_model"))
    best = cv_results[cv_results.best].iloc[0]
    assert (len(best_model.stages[0]["axes"][0]), best_model.stages[1]["bins"][2]) == (
        best.depth,
        best.width,
    )
    predictions_df = best_model.transform(
        stage_search.rated_inspections(Tables(spark, expected.folder), 99)
    )
    (error,) = predictions_df.agg(metrics.count_error(PREDICTION_COLUMNS, Y)).first()
    assert error == pytest.approx(best.cv_wrmsle, rel=0.05)
