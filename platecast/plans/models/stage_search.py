"""Jointly tune the feature pipeline stages and the estimator."""

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession

from platecast.operators.bounded import create_small_table
from platecast.operators.learning import metrics
from platecast.operators.learning.estimators import forest
from platecast.operators.learning.stages import (
    FixedWidthBins,
    LeastSquares,
    PivotComponents,
)
from platecast.operators.learning.tuning import FoldResult, StageSearch
from platecast.operators.splits import fold_index, with_stratified_index
from platecast.operators.temporal import with_gap_days
from platecast.plans.history.lookback import rating_histories
from platecast.plans.models.conventions import PREDICTION_COLUMNS
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMNS, Tables

_NUM_FOLDS = 3
_RESULT_SCHEMA = (
    "estimator string, width int, depth int, fold int, n bigint, n_bins int, "
    "mse_1 double, wrmsle double, cv_wrmsle double, best boolean"
)


def feature_stage_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    estimators: Mapping[str, Estimator] | None = None,
    widths: Sequence[int] = (14, 30, 90),
    depths: Sequence[int] = (3, 10, 99),
) -> DataFrame:
    """Cross-validate every combination of estimator, inspection gap bin width and rating pivot depth.

    The features are the binned gap and two principal components of the latest ratings. Bin edges, components and
    per-level models are fitted on the training folds only. The ``best`` candidate has the lowest mean weighted RMSLE,
    with ties going to the first. It is refitted on all :func:`rated_inspections` and written as ``best_model``, which
    can be loaded, including its feature stages, with ``PipelineModel.load``.
    """
    tables = Tables(spark, data_dir)
    inspections_df = materialize(
        rated_inspections(tables, max(depths)).hint("rebalance")
    )
    pca = PivotComponents(inputCol="ratings", outputCol="components")
    binner = FixedWidthBins(inputCol="gap_days", outputCol="gap_bin", margin=1)
    search = StageSearch(
        [
            pca,
            binner,
            VectorAssembler(inputCols=["gap_bin", "components"], outputCol="features"),
        ],
        ParamGridBuilder()
        .addGrid(binner.width, widths)
        .addGrid(pca.depth, depths)
        .build(),
        estimators
        or {"least_squares": LeastSquares(), "forest_regressor": forest("variance")},
        SCORE_COLUMNS,
    )
    cv_results = search.cross_validate(
        inspections_df,
        metrics.build_metric_columns(
            PREDICTION_COLUMNS, SCORE_COLUMNS, ["mse_1", "wrmsle"]
        ),
        _NUM_FOLDS,
    )
    errors = {
        candidate: _mean_error(fold_results)
        for candidate, fold_results in cv_results.items()
    }
    best = min(
        errors,
        key=lambda candidate: (errors[candidate] is None, errors[candidate] or 0),
    )
    if not inspections_df.isEmpty():
        best_model = search.pipeline(best[0], search.grid[best[1]]).fit(inspections_df)
        tables.workspace("stage_search", out_dir).write("best_model", best_model.save)

    results = []
    for (name, grid_index), fold_results in cv_results.items():
        params = (
            search.grid[grid_index][binner.width],
            search.grid[grid_index][pca.depth],
        )
        for fold, (n, feature_model, fold_metrics) in enumerate(fold_results):
            scores = fold_metrics or (None, None)
            n_bins = feature_model.stages[search.stages.index(binner)]["numCodes"]
            results.append(
                (
                    name,
                    *params,
                    fold,
                    n,
                    n_bins,
                    *scores,
                    errors[name, grid_index],
                    (name, grid_index) == best,
                )
            )
    return create_small_table(spark, results, _RESULT_SCHEMA)


def rated_inspections(tables: Tables, depth: int) -> DataFrame:
    """Return inspections that have lookback ratings, with ``fold``, ``gap_days`` and the latest imputed ``ratings``."""
    stratified_df = with_stratified_index(
        with_gap_days(tables["inspections"]), [SCORE_COLUMNS[0]]
    )
    folds_df = stratified_df.select(
        "inspection_id", fold_index(_NUM_FOLDS).alias("fold"), "gap_days"
    )
    return (
        rating_histories(tables, depth)
        .select("inspection_id", *SCORE_COLUMNS, "ratings")
        .join(folds_df, "inspection_id")
    )


def _mean_error(fold_results: Sequence[FoldResult]) -> float | None:
    errors = [fold.measures.wrmsle for fold in fold_results if fold.measures]
    return fmean(errors) if errors else None
