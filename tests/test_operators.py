"""Tests for generic operators and learners on small inputs with known results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import MinMaxScaler, VarianceThresholdSelector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc, explode, expr, lit, repeat, upper

from platecast.functions.records import safe_name
from platecast.operators import joins, ordering, profiles
from platecast.operators.batches import combine_by_key
from platecast.operators.learning import learners
from platecast.operators.learning.cluster_tree import ClusterTree
from platecast.operators.learning.estimators import (
    TargetModel,
    forest,
    make_sparse_vector,
)
from platecast.operators.learning.linear import least_squares
from platecast.operators.learning.moments import Moments
from tests.support import assert_same_rows


@pytest.fixture
def sparse(table):
    """Return a helper that converts a dense matrix to a DataFrame of sparse rows keyed by row index."""

    def build(matrix: np.ndarray):
        rows = (
            (key, np.flatnonzero(row).tolist(), row[row != 0].tolist())
            for key, row in enumerate(matrix)
        )
        return table(
            "key bigint, indices array<int>, values array<double>", *rows
        ).coalesce(2)

    return build


def collect_matrix(df, column) -> np.ndarray:
    return np.array([row[1] for row in sorted(df.select("key", column).collect())])


def test_assert_same_rows_detects_differences():
    original = pa.table({"key": [1, 2], "values": [[0.5], None]})
    assert_same_rows(original, original.take([1, 0]))
    for modified in (
        original.slice(1),
        pa.table({"key": [1, 2], "values": [[0.5001], None]}),
        pa.table({"key": [1, 2], "values": [[0.5], []]}),
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(original, modified)


def test_safe_name_sanitises_column_names():
    assert [safe_name("place", name) for name in ("Take-out", "a.B")] == [
        "place_take_out",
        "place_a_b",
    ]


def test_value_counts(table):
    df = table("a int", (1,), (1,), (2,), (None,))
    assert set(profiles.value_counts(df, ["a"]).collect()) == {
        ("a", "1", 2, 0.5),
        ("a", "2", 1, 0.25),
        ("a", None, 1, 0.25),
    }
    assert set(profiles.value_counts(df, ["a"], keep_null=False).collect()) == {
        ("a", "1", 2, 2 / 3),
        ("a", "2", 1, 1 / 3),
    }


def test_map_distinct_values_and_first_per_key(table):
    df = table("id int, text string", (1, "a"), (2, "a"), (3, None))
    repeated_upper = repeat(upper("text"), col("n_uses").cast("int"))
    mapped_df = joins.map_distinct_values(
        df,
        "text",
        lambda distinct_df: distinct_df.withColumn("loud", repeated_upper),
        spread_by="id",
    )
    assert dict(mapped_df.select("id", "loud").collect()) == {1: "AA", 2: "AA", 3: None}
    assert set(ordering.first_per_key(df, ["text"], [desc("id")]).collect()) == {
        (2, "a"),
        (3, None),
    }


def test_collinear_features_get_minimum_norm_coefficients():
    x = np.arange(10.0)
    model = least_squares(
        Moments.of_block(np.column_stack([x, 2 * x, np.full(10, 0.3), 5 * x + 1])),
        [0, 1, 2],
        [3],
    )
    assert [*model.weights[:, 0], *model.offset] == pytest.approx([1, 2, 0, 1])


def test_mllib_classifier_predicts_original_label_values(table):
    df = table(
        "features array<double>, y int", *[([1.0, 0.0], 70), ([0.0, 1.0], 3)] * 5
    ).coalesce(1)
    predictions = learners.per_target_learner(
        OneVsRest(classifier=LinearSVC(maxIter=5))
    )(df, ["y"])(df)
    assert set(predictions.select("y", "predicted_1").collect()) == {
        (70, 70.0),
        (3, 3.0),
    }


def test_binary_forest_predicts_after_session_uses_observation(spark):
    session = spark.newSession()
    observation = Observation()
    df = session.range(0, 20, 1, 1).selectExpr(
        "array(double(id % 2)) as features", "int(id % 2 * 5) as y"
    )
    df.observe(observation, count("*")).collect()
    predictions = TargetModel.fit(forest(), df, "y").predict(df, "predicted")
    assert set(predictions.select("y", "predicted").collect()) == {(0, 0.0), (5, 5.0)}


def test_pipeline_stages_are_chained(table):
    df = table(
        "features array<double>, y int",
        *(([7.0, 100.0 * n], 3 * n + 1) for n in range(9)),
    ).coalesce(1)
    pipeline = Pipeline(
        stages=[VarianceThresholdSelector(), MinMaxScaler(), LinearRegression()]
    )
    predictions = learners.per_target_learner(pipeline)(df, ["y"])(df).toPandas()
    assert list(predictions) == ["features", "y", "predicted_1"]
    assert list(predictions.predicted_1) == pytest.approx(list(predictions.y))


@pytest.mark.parametrize("capacity", [1, 100, 10_000])
def test_combine_by_key_emits_hot_keys_once_and_preserves_totals(capacity):
    rng = np.random.default_rng(4)
    batches = []
    expected = np.zeros((1000, 3))
    for size in [500, 0, *[500] * 20]:
        keys, counts = np.unique(rng.zipf(1.5, size) % 1000, return_counts=True)
        batches.append((keys, counts, rng.normal(size=(len(keys), 3))))
        expected[keys] += batches[-1][2]
    keys, rows = map(np.concatenate, zip(*combine_by_key(batches, capacity)))
    assert np.column_stack(
        [np.bincount(keys, column, 1000) for column in rows.T]
    ) == pytest.approx(expected)
    assert np.bincount(keys)[1 : 2 + capacity // 10].max() == 1
    assert list(combine_by_key([], capacity)) == []


def test_cluster_tree_stops_at_one_leaf_per_distinct_row(sparse):
    df = sparse(np.repeat([[0, 0], [1, 0], [0.6, 0.8]], [5, 1, 30], axis=0))
    tree = ClusterTree.fit(df, 2, min_leaves=16)
    assert sorted(tree.sizes.values()) == [1, 5, 30]
    assert {row[0].distance for row in df.select(tree.placement()).collect()} == {0}


def test_forest_respects_sample_weights_on_sparse_features(sparse):
    matrix = np.zeros((40, 90))
    matrix[::2, 77], matrix[:, [3, 19]] = 1, 0.5
    labelled_df = sparse(matrix).select(
        "key", make_sparse_vector(90).alias("features"), explode(lit([4, 9])).alias("y")
    )
    weighted_df = labelled_df.withColumn("n", expr("if(key % 2 = y % 2, 20, 1)"))
    predictions = TargetModel.fit(
        forest(featureSubsetStrategy="all"), weighted_df, "y", weight="n"
    ).predict(labelled_df, "p")
    assert set(predictions.selectExpr("key % 2", "p").collect()) == {(0, 4), (1, 9)}
