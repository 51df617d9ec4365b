"""Sweeps over feature engineering parameters, with model hyperparameters held fixed."""

import operator
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_distinct,
    get,
    inline,
    least,
    lit,
    posexplode,
    struct,
    transform,
)

from platecast.functions.arrays import array_literal, to_double_array
from platecast.functions.numbers import FixedBins
from platecast.operators.batches import dense, fold, map_dense
from platecast.operators.bounded import collect_distinct_levels, create_small_table
from platecast.operators.learning import metrics
from platecast.operators.learning.classifiers import class_signs
from platecast.operators.learning.estimators import TargetModel, forest
from platecast.operators.learning.learners import argmax_classes
from platecast.operators.learning.linear import least_squares
from platecast.operators.learning.moments import Moments
from platecast.operators.learning.validation import Matches
from platecast.operators.parallel import parallel_map
from platecast.operators.profiles import column_ranges
from platecast.operators.splits import is_holdout
from platecast.operators.temporal import LAST_YEAR, join_past_evidence, with_gap_days
from platecast.plans.history.lookback import rating_histories
from platecast.plans.models.conventions import ACCURACY_COLUMNS, PREDICTION_COLUMNS
from platecast.plans.records.evidence import evidence
from platecast.plans.text.corpus import texts
from platecast.plans.text.meaning import hygiene_topics
from platecast.plans.text.tone import evidence_with_tone
from platecast.sources.storage import cached, materialize
from platecast.sources.tables import SCORE_COLUMNS, Tables

BIN_WIDTHS = tuple(round(1 + 99 * step / 39) for step in range(40))
PIVOT_DEPTHS = range(1, 100)
TOPIC_DEPTHS = (0, 1, 2, 5)

_METRIC_COLUMNS = ("n", *ACCURACY_COLUMNS, "wrmsle")


def bin_width_sweep(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = BIN_WIDTHS
) -> DataFrame:
    """Rank bin widths for evidence age and inspection gap by the holdout error of a ridge classifier.

    The features are the two bin codes and the text's sentiment polarity.
    """
    tables = Tables(spark, data_dir)
    inspections_df = with_gap_days(tables["inspections"]).withColumn(
        "held_out", is_holdout()
    )
    pairs_df = join_past_evidence(
        inspections_df, materialize(evidence_with_tone(tables, "polarity")), LAST_YEAR
    )
    observations_df = materialize(
        pairs_df.select("held_out", *SCORE_COLUMNS, "age_days", "gap_days", "polarity")
    )
    train_df = observations_df.where("not held_out")
    widths_array = array_literal(widths, "int")

    age_range, (min_gap, max_gap) = column_ranges(
        train_df, ["age_days", "gap_days"]
    ).values()
    bin_ranges = {"age_days": age_range, "gap_days": (min_gap - 1, max_gap)}

    def encode_bins(column: str) -> Column:
        return transform(
            widths_array,
            lambda width: FixedBins(*bin_ranges[column], width).code(col(column)),
        )

    features_df = observations_df.withColumn(
        "features", concat(*map(encode_bins, bin_ranges), array("polarity"))
    )
    feature_indices = {
        width: [i, len(widths) + i, 2 * len(widths)] for i, width in enumerate(widths)
    }
    results_df = _score_ridge_classifiers(features_df, "width", feature_indices)
    for column, count_column in {
        "age_days": "n_age_bins",
        "gap_days": "n_gap_bins",
    }.items():
        used_bins_df = (
            train_df.select(column)
            .distinct()
            .select(
                inline(arrays_zip(widths_array, encode_bins(column))).alias(
                    "width", "code"
                )
            )
        )
        results_df = results_df.join(
            used_bins_df.groupBy("width").agg(
                count_distinct("code").cast("int").alias(count_column)
            ),
            "width",
        )
    return metrics.rank_results(
        results_df.select("width", "n_age_bins", "n_gap_bins", *_METRIC_COLUMNS),
        ["wrmsle", "width"],
    )


def topic_depth_sweep(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = TOPIC_DEPTHS
) -> DataFrame:
    """Rank depths (the number of top cosine similarities per topic) by the holdout error of a ridge classifier.

    Each lookback text is one row. Text age and inspection gap are always features, and the only ones at depth 0. The
    similarities are many times larger than the text, so they are computed after the join and never materialized.
    """
    tables = Tables(spark, data_dir)
    max_depth = max(depths)
    topic_space = hygiene_topics(tables)
    inspections_df = with_gap_days(tables["inspections"]).withColumn(
        "held_out", is_holdout()
    )
    pairs_df = join_past_evidence(inspections_df, evidence(tables), LAST_YEAR)
    pair_struct = struct(*SCORE_COLUMNS, "age_days", "gap_days")
    pairs_by_evidence_df = pairs_df.groupBy("evidence_id", "held_out").agg(
        collect_list(pair_struct).alias("readers")
    )
    texts_df = materialize(texts(tables).join(pairs_by_evidence_df, "evidence_id"))
    similarities_df = topic_space.top_similarities(
        texts_df, tables["lexicon"], max_depth, ["held_out", "readers"]
    )
    pairs_df = similarities_df.select("held_out", "similarities", inline("readers"))
    features_df = pairs_df.withColumn(
        "features", concat(to_double_array(["age_days", "gap_days"]), "similarities")
    )
    similarity_indices = 2 + np.arange(len(topic_space.topics) * max_depth).reshape(
        len(topic_space.topics), max_depth
    )
    feature_indices = {
        depth: [0, 1, *similarity_indices[:, :depth].ravel()] for depth in depths
    }
    return metrics.rank_results(
        _score_ridge_classifiers(features_df, "depth", feature_indices),
        ["wrmsle", "depth"],
    )


def pivot_depth_sweep(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = PIVOT_DEPTHS
) -> DataFrame:
    """Compute holdout accuracy on minor violations for a forest trained on only the latest ``depth`` ratings.

    ``n_reaching`` counts inspections with at least ``depth`` evidence records. The pivot is built once, at full depth.
    """
    target = SCORE_COLUMNS[0]
    classifier = forest()
    max_depth = max(depths)
    histories_df = rating_histories(Tables(spark, data_dir), max_depth)
    history_length = least("n_ranks", lit(max_depth)).alias("reach")
    with cached(
        histories_df.select(
            is_holdout().alias("held_out"), target, history_length, "ratings"
        )
    ) as df:
        classes = collect_distinct_levels(df.where("not held_out"), [target])[target]
        length_counts = df.groupBy("reach").count().collect()

        def evaluate_depth(depth: int) -> Matches:
            features_df = df.selectExpr(
                "held_out", target, f"slice(ratings, 1, {depth}) as features"
            )
            model = TargetModel.fit(
                classifier, features_df.where("not held_out"), target, classes=classes
            )
            return Matches.count(model, features_df.where("held_out"), target)

        results_by_depth = dict(
            zip(depths, parallel_map(spark, evaluate_depth, depths))
        )
    best_depth = max(
        depths, key=lambda depth: (results_by_depth[depth].n_correct, -depth)
    )
    results = [
        (
            depth,
            sum(n for length, n in length_counts if length >= depth),
            result.n,
            result.n_correct,
            result.accuracy,
            depth == best_depth,
        )
        for depth, result in results_by_depth.items()
    ]
    return create_small_table(
        spark,
        results,
        "depth int, n_reaching bigint, n bigint, n_correct bigint, accuracy double, best boolean",
    )


def _score_ridge_classifiers(
    df: DataFrame, param_name: str, feature_indices: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Fit a ridge classifier per level for each parameter value and return the holdout metrics.

    ``feature_indices`` maps each parameter value to the indices it uses in ``features``. All classifiers are fitted in
    one pass over the training rows and scored in one pass over the ``held_out`` rows.
    """
    train_df = df.where("not held_out")
    num_features = max(map(max, feature_indices.values())) + 1
    classes = collect_distinct_levels(train_df, SCORE_COLUMNS)

    def compute_moments(batch: pa.RecordBatch) -> Moments:
        return Moments.of_block(
            np.hstack([dense(batch["features"]), class_signs(classes)(batch)])
        )

    moments = fold(
        train_df.select("features", *SCORE_COLUMNS), compute_moments, operator.add
    )
    if moments is None:
        raise ValueError("no training inspection has an earlier text")
    models = [
        (
            least_squares(
                moments, indices, range(num_features, len(moments.mean)), ridge=1.0
            ),
            indices,
        )
        for indices in feature_indices.values()
    ]

    def predict(features: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                argmax_classes(model(features[:, indices]), classes)
                for model, indices in models
            ]
        )

    predictions_df = df.where("held_out").select(
        *SCORE_COLUMNS, map_dense(predict, "features").alias("all")
    )
    by_param_df = predictions_df.select(
        "*",
        posexplode(array_literal(feature_indices, "int")).alias("place", param_name),
    )
    output_columns = {
        name: get("all", col("place") * len(SCORE_COLUMNS) + offset)
        for offset, name in enumerate(PREDICTION_COLUMNS)
    }
    metric_columns = metrics.build_metric_columns(
        PREDICTION_COLUMNS, SCORE_COLUMNS, _METRIC_COLUMNS
    )
    return metrics.evaluate_models(
        by_param_df.withColumns(output_columns),
        f"{param_name} int",
        list(feature_indices),
        metric_columns,
    )
