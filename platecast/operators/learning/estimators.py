"""MLlib estimator wrappers for count targets, and the tree ensembles used in the experiments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import (
    Estimator,
    Model,
    Pipeline,
    Transformer,
    classification,
    regression,
)
from pyspark.ml.classification import Classifier, OneVsRest, ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, get

from platecast.functions.arrays import array_literal
from platecast.operators.batches import SparseRows
from platecast.operators.bounded import collect_distinct_levels
from platecast.operators.splits import SEED

NUM_TREES = 10
TREE_DEPTH = 5
TREE_BINS = 32

# Per-task memory budget for aggregating split statistics. Kept low because many forests are fitted concurrently.
HISTOGRAM_MB = 32

_FEATURES_COL = "_model_input"
_LABEL_COL = "_model_label"
_OUTPUT_COL = "_model_output"


def _with_lazy_trees(estimator_cls: type, model: type) -> type:
    """Subclass an MLlib ensemble estimator so that its model creates the Python tree wrappers lazily.

    By default PySpark wraps every tree when the model is created, which for 500 trees takes longer than the fit.
    """
    lazy_cls = type(
        model.__name__,
        (model,),
        {"trees": property(lambda self: model.trees.__get__(self))},
    )
    return type(
        estimator_cls.__name__,
        (estimator_cls,),
        {"_create_model": lambda _, java_model: lazy_cls(java_model)},
    )


ForestClassifier = _with_lazy_trees(
    classification.RandomForestClassifier,
    classification.RandomForestClassificationModel,
)
ForestRegressor = _with_lazy_trees(
    regression.RandomForestRegressor, regression.RandomForestRegressionModel
)
BoostedRegressor = _with_lazy_trees(
    regression.GBTRegressor, regression.GBTRegressionModel
)


def forest(
    criterion: str = "gini",
    randomised: bool = False,
    trees: int = NUM_TREES,
    seed: int = SEED,
    **params,
) -> Estimator:
    """Create a random forest: a classifier for ``gini`` and ``entropy``, or a regressor for ``variance``.

    ``randomised`` disables bootstrapping, so trees differ only by feature subsampling; MLlib does not support random
    split points. ``params`` are passed through to the MLlib estimator.
    """
    defaults = dict(
        maxDepth=TREE_DEPTH,
        maxBins=TREE_BINS,
        bootstrap=not randomised,
        maxMemoryInMB=HISTOGRAM_MB,
    )
    estimator_cls = ForestRegressor if criterion == "variance" else ForestClassifier
    return estimator_cls(
        numTrees=trees, impurity=criterion, seed=seed, **{**defaults, **params}
    )


def make_sparse_vector(
    size: int, indices: Column | str = "indices", values: Column | str = "values"
) -> Column:
    """Build an MLlib sparse vector column from parallel index and value arrays.

    Spark has no cast to that type, so this uses a UDF. Materialize the result if it will be reused.
    """

    @arrow_udf(VectorUDT())
    def to_vectors(index_arrays: pa.Array, value_arrays: pa.Array) -> pa.Array:
        return SparseRows.of(index_arrays, value_arrays).vectors(size)

    indices_col, values_col = (
        col(column) if isinstance(column, str) else column
        for column in (indices, values)
    )
    return to_vectors(indices_col.cast("array<int>"), values_col.cast("array<double>"))


def is_classifier(estimator: Estimator) -> bool:
    """Return whether the estimator, or the last stage of a pipeline, is a classifier."""
    return isinstance(_get_stages(estimator)[-1], (Classifier, OneVsRest))


@dataclass(frozen=True)
class TargetModel:
    """A fitted MLlib model for one target. For classifiers, ``classes`` maps class indices to target values."""

    model: Model
    classes: Sequence[int] | None = None

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        target: str,
        features_col: str = "features",
        classes: Sequence[int] | None = None,
        weight: str | None = None,
    ) -> "TargetModel":
        """Fit on an array or vector column. For classifiers, pass ``classes`` to avoid an extra pass over the data.

        The estimator may be a ``Pipeline`` of scalers, selectors or custom stages that ends in a model. Stage columns
        are set automatically, so each stage reads the previous one's output. ``weight`` is the sample weight column.
        """
        label = col(target).cast("double").alias(_LABEL_COL)
        if is_classifier(estimator):
            classes = classes or collect_distinct_levels(train_df, [target])[target]
            class_index = array_position(array_literal(classes, "int"), col(target)) - 1
            # A binary forest keeps a reference to the session, and cannot be serialized to tasks once that session has
            # used an Observation. Declaring an unused third class avoids this and has no other effect.
            min_classes = (
                3
                if isinstance(
                    _get_stages(estimator)[-1], classification.RandomForestClassifier
                )
                else 2
            )
            label_metadata = {
                "ml_attr": {
                    "type": "nominal",
                    "num_vals": max(len(classes), min_classes),
                }
            }
            label = class_index.cast("double").alias(
                _LABEL_COL, metadata=label_metadata
            )
        model = _configure_estimator(estimator, weight).fit(
            train_df.select("*", _as_vector(train_df, features_col), label)
        )
        return cls(model, classes if is_classifier(estimator) else None)

    def predict(
        self, df: DataFrame, output_col: str, features_col: str = "features"
    ) -> DataFrame:
        """Add the prediction as a double column."""
        prediction = col(_OUTPUT_COL)
        if self.classes is not None:
            prediction = get(array_literal(self.classes), prediction.cast("int"))
        scored_df = self.model.transform(df.select("*", _as_vector(df, features_col)))
        return scored_df.withColumn(output_col, prediction).drop(
            *set(scored_df.columns).difference(df.columns)
        )

    def feature_weights(self) -> np.ndarray:
        """Return the feature importances of a tree model, or the absolute coefficients of a linear model."""
        return _weights(self.model)


def add_predictions(
    models: Mapping[str, TargetModel], df: DataFrame, features_col: str = "features"
) -> DataFrame:
    """Add one prediction column per model, named by its key in ``models``."""
    for output_col, model in models.items():
        df = model.predict(df, output_col, features_col)
    return df


def supports_sample_weights(estimator: Estimator) -> bool:
    """Return whether the estimator, or the last stage of a pipeline, accepts a sample weight column."""
    return _get_stages(estimator)[-1].hasParam("weightCol")


def chain_feature_stages(
    stages: Sequence[Estimator | Transformer], input_col: str
) -> tuple[list, str]:
    """Copy feature stages so that each reads the previous one's output. Return them and the final output column."""
    columns = [input_col, *(f"{input_col}_{i}" for i in range(len(stages)))]
    chain = [
        _copy_with_io_columns(stage, src, outputCol=dst)
        for stage, src, dst in zip(stages, columns, columns[1:])
    ]
    return chain, columns[-1]


def _get_stages(estimator: Estimator) -> list:
    return estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]


def _copy_with_io_columns(
    stage: Estimator | Transformer, input_col: str, **params: str | None
) -> Estimator | Transformer:
    columns = {
        "inputCol": input_col,
        "featuresCol": input_col,
        "labelCol": _LABEL_COL,
        **params,
    }
    supported = {
        name: column
        for name, column in columns.items()
        if column is not None and stage.hasParam(name)
    }
    return stage.copy(
        {stage.getParam(name): column for name, column in supported.items()}
    )


def _configure_estimator(estimator: Estimator, weight: str | None) -> Estimator:
    """Return a copy that uses this module's internal columns, so concurrent fits can share one estimator."""
    *feature_stages, last_stage = _get_stages(estimator)
    chain, vector_col = chain_feature_stages(feature_stages, _FEATURES_COL)
    no_scores = (
        {"rawPredictionCol": "", "probabilityCol": ""}
        if isinstance(last_stage, ProbabilisticClassifier)
        else {}
    )
    configured = _copy_with_io_columns(
        last_stage, vector_col, predictionCol=_OUTPUT_COL, weightCol=weight, **no_scores
    )
    return Pipeline(stages=[*chain, configured]) if feature_stages else configured


def _weights(model: Model) -> np.ndarray:
    if isinstance(model, classification.OneVsRestModel):
        return sum(map(_weights, model.models))
    if isinstance(model, classification.LogisticRegressionModel):
        return np.abs(model.coefficientMatrix.toArray()).sum(axis=0)
    return np.abs(
        (
            model.coefficients
            if hasattr(type(model), "coefficients")
            else model.featureImportances
        ).toArray()
    )


def _as_vector(df: DataFrame, features_col: str) -> Column:
    is_vector = isinstance(df.schema[features_col].dataType, VectorUDT)
    return (
        col(features_col) if is_vector else array_to_vector(col(features_col))
    ).alias(_FEATURES_COL)
