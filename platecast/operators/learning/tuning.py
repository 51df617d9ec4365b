"""Cross-validated grid search over feature parameters and estimators, refitting the feature stages in every fold."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from platecast.operators.learning.learners import prediction_columns
from platecast.operators.parallel import parallel_map
from platecast.sources.storage import scratch

ParamSettings = Mapping[Param, object]


class FoldResult(NamedTuple):
    """A fold's row count, the feature pipeline fitted on the other folds, and the fold's metrics.

    ``measures`` is ``None`` if the training or test split is empty.
    """

    n: int
    features: PipelineModel
    measures: Row | None


@dataclass(frozen=True)
class StageSearch:
    """Grid search over candidate estimators and the parameters of the ``stages`` that build the ``features`` vector.

    ``grid`` is a list of parameter maps, as built by ``ParamGridBuilder``. Any :meth:`pipeline` also runs under MLlib's
    ``CrossValidator``. This search gives the same scores, but reports them per fold and for multiple metrics, and it
    reuses a fitted stage across all candidates that share the same parameters up to that stage.
    """

    stages: Sequence[Estimator | Transformer]
    grid: Sequence[ParamSettings]
    estimators: Mapping[str, Estimator]
    targets: Sequence[str]

    def pipeline(
        self, estimator_name: str, params: ParamSettings | None = None
    ) -> Pipeline:
        """Build one candidate pipeline: the feature stages followed by a copy of the estimator for each target."""
        stages = [stage.copy(dict(params or {})) for stage in self.stages]
        return Pipeline(stages=[*stages, *self._per_target(estimator_name)])

    def cross_validate(
        self,
        df: DataFrame,
        metrics: Sequence[Column],
        num_folds: int,
        fold_col: str = "fold",
    ) -> dict[tuple[str, int], list[FoldResult]]:
        """Cross-validate on a materialized DataFrame, returning per-fold results by estimator name and grid index."""
        fold_sizes = dict(df.groupBy(fold_col).count().limit(num_folds + 1).collect())
        if not set(fold_sizes) <= set(range(num_folds)):
            raise ValueError(
                f"{fold_col} must number the folds from 0 to {num_folds - 1}"
            )
        feature_models = self._fit_features(df, num_folds, fold_col)

        def evaluate_fold(run: tuple[int, int]) -> dict[str, Row]:
            fold, scores = run[1], {}
            if fold not in fold_sizes or len(fold_sizes) == 1:
                return scores
            with scratch(df.sparkSession) as store:
                features_df = store(
                    feature_models[run]
                    .transform(df)
                    .select(fold_col, "features", *self.targets)
                )
                train_df = features_df.where(col(fold_col) != fold)
                test_df = features_df.where(col(fold_col) == fold)
                for name in self.estimators:
                    models = PipelineModel(
                        [
                            estimator.fit(train_df)
                            for estimator in self._per_target(name)
                        ]
                    )
                    scores[name] = models.transform(test_df).agg(*metrics).first()
            return scores

        scores_by_run = dict(
            zip(
                feature_models,
                parallel_map(df.sparkSession, evaluate_fold, feature_models),
            )
        )

        def build_result(name: str, grid_index: int, fold: int) -> FoldResult:
            return FoldResult(
                fold_sizes.get(fold, 0),
                feature_models[grid_index, fold],
                scores_by_run[grid_index, fold].get(name),
            )

        candidates = itertools.product(self.estimators, range(len(self.grid)))
        return {
            candidate: [build_result(*candidate, fold) for fold in range(num_folds)]
            for candidate in candidates
        }

    def _fit_features(
        self, df: DataFrame, num_folds: int, fold_col: str
    ) -> dict[tuple[int, int], PipelineModel]:
        """Fit the feature stages for each grid index and fold, training on the other folds."""
        fitted = dict.fromkeys(
            itertools.product(range(len(self.grid)), range(num_folds)), ()
        )
        for stage in self.stages:

            def fit_next_stage(job: tuple) -> tuple[Transformer, ...]:
                fold, upstream, params = job
                current = stage.copy(dict(params))
                if isinstance(current, Estimator):
                    current = current.fit(
                        PipelineModel(list(upstream)).transform(
                            df.where(col(fold_col) != fold)
                        )
                    )
                return *upstream, current

            stage_params = [
                tuple(item for item in params.items() if item[0].parent == stage.uid)
                for params in self.grid
            ]
            jobs = {
                (grid_index, fold): (fold, upstream, stage_params[grid_index])
                for (grid_index, fold), upstream in fitted.items()
            }
            unique_jobs = list(dict.fromkeys(jobs.values()))
            stages_by_job = dict(
                zip(
                    unique_jobs,
                    parallel_map(df.sparkSession, fit_next_stage, unique_jobs),
                )
            )
            fitted = {run: stages_by_job[job] for run, job in jobs.items()}
        return {run: PipelineModel(list(stages)) for run, stages in fitted.items()}

    def _per_target(self, estimator_name: str) -> list[Estimator]:
        estimator = self.estimators[estimator_name]

        def copy_for_target(target: str, output_col: str) -> Estimator:
            columns = {
                "featuresCol": "features",
                "labelCol": target,
                "predictionCol": output_col,
            }
            columns |= {
                "rawPredictionCol": f"{output_col}_raw",
                "probabilityCol": f"{output_col}_probability",
            }
            return estimator.copy(
                {
                    estimator.getParam(key): columns[key]
                    for key in columns
                    if estimator.hasParam(key)
                }
            )

        return list(
            map(copy_for_target, self.targets, prediction_columns(self.targets))
        )
