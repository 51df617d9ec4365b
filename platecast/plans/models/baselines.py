"""Baseline predictions that use only inspection history, as a benchmark every model should beat."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lag, least, lit

from platecast.functions.arrays import to_double_array
from platecast.functions.numbers import as_count, total
from platecast.operators.learning import metrics
from platecast.operators.learning.blending import apply_blends, fit_blends
from platecast.operators.reshape import explode_by_label
from platecast.operators.splits import HOLDOUT_PERCENT, bucket, is_holdout
from platecast.operators.temporal import (
    BEFORE_ANCHOR_DAY,
    INSPECTION_ROLES,
    ColumnRoles,
    join_daily_results,
    with_past_sums,
)
from platecast.plans.models.conventions import FIRST_TRAINING_BUCKET, PREDICTION_COLUMNS
from platecast.sources.tables import LEVELS, SCORE_COLUMNS, Tables

BASELINES = ("history", "mean", "previous", "zero")
# Scores are grouped into the classes 0, 1, 2 and 3+.
SCORE_CLASSES = 4


def with_baselines(inspections_df: DataFrame) -> DataFrame:
    """Add a ``<baseline>_<level>`` prediction column for each of the :data:`BASELINES`.

    ``history`` is the restaurant's mean score over all earlier days, and ``previous`` is its mean on the most recent
    earlier day. Both fall back to ``mean``, the global mean over non-holdout inspections.
    """
    global_means = (
        inspections_df.where(~is_holdout()).agg(*map(avg, SCORE_COLUMNS)).first()
    )
    daily_df = inspections_df.groupBy(*INSPECTION_ROLES.anchor_day).agg(
        count("*").alias("n"), *(F.sum(s).alias(s) for s in SCORE_COLUMNS)
    )
    date_window = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    predictions = {}
    for level, score, mean in zip(
        LEVELS, SCORE_COLUMNS, (lit(mean or 0.0) for mean in global_means)
    ):
        predictions[f"history_{level}"] = coalesce(
            F.sum(score).over(prior_window) / F.sum("n").over(prior_window), mean
        )
        predictions[f"mean_{level}"] = mean
        predictions[f"previous_{level}"] = coalesce(
            lag(col(score) / col("n")).over(date_window), mean
        )
        predictions[f"zero_{level}"] = lit(0.0)
    return join_daily_results(
        inspections_df, daily_df.withColumns(predictions).drop("n", *SCORE_COLUMNS)
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and rounded prediction, actual score and residual per inspection, baseline and level."""
    by_level = explode_by_label(
        "level", LEVELS, predicted=PREDICTION_COLUMNS, actual=SCORE_COLUMNS
    )
    predictions_df = _predictions_by_baseline(Tables(spark, data_dir)).select(
        "inspection_id", "predictor", by_level
    )
    rounded = as_count(col("predicted"))
    return predictions_df.select(
        *predictions_df.columns[:-1],
        rounded.alias("rounded"),
        "actual",
        (rounded - col("actual")).alias("residual"),
    )


def baseline_scores(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = metrics.ERROR_WEIGHTS
) -> DataFrame:
    """Compute each baseline's accuracy, MSE, R squared and weighted RMSLE on the holdout set.

    ``weights`` must have one entry per level.
    """
    per_level_metrics = [
        f"{metric}_{level}" for metric in ("accuracy", "mse", "r2") for level in LEVELS
    ]
    metric_columns = metrics.build_metric_columns(
        PREDICTION_COLUMNS, SCORE_COLUMNS, ["n", *per_level_metrics, "wrmsle"], weights
    )
    holdout_df = _predictions_by_baseline(Tables(spark, data_dir)).where(is_holdout())
    return metrics.evaluate_models(
        holdout_df, "predictor string", BASELINES, metric_columns
    )


def rank_weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted and validation-rank-weighted blends of the baselines, and the selected blend or member."""
    members = [array(*(f"{name}_{level}" for name in BASELINES)) for level in LEVELS]
    by_level = explode_by_label("level", LEVELS, actual=SCORE_COLUMNS, members=members)
    predictions_df = with_baselines(Tables(spark, data_dir)["inspections"]).select(
        "inspection_id", by_level
    )
    blends = fit_blends(
        predictions_df.where(
            bucket().between(HOLDOUT_PERCENT, FIRST_TRAINING_BUCKET - 1)
        ),
        LEVELS,
        len(BASELINES),
    )
    blended_df = apply_blends(predictions_df.where(is_holdout()), blends)
    return blended_df.select(
        "inspection_id", "level", "plain", "weighted", "choice", "predicted"
    )


def grouped_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-level and overall log loss of predicting score classes from each restaurant's past frequencies."""
    inspections_df = Tables(spark, data_dir)["inspections"]
    one_hot_labels = {
        score: [least(score, lit(SCORE_CLASSES - 1)) == c for c in range(SCORE_CLASSES)]
        for score in SCORE_COLUMNS
    }
    indicators = {
        f"{score}_{c}": flag.cast("int")
        for score, flags in one_hot_labels.items()
        for c, flag in enumerate(flags)
    }
    class_counts_df = with_past_sums(
        inspections_df,
        inspections_df,
        BEFORE_ANCHOR_DAY,
        indicators,
        roles=ColumnRoles(evidence_date="inspection_date"),
    )

    groups = [f"level_{level}" for level in LEVELS]
    losses_df = class_counts_df.agg(
        count("*").alias("n"),
        *(
            metrics.log_loss(
                to_double_array(f"{score}_{c}" for c in range(SCORE_CLASSES)),
                to_double_array(one_hot_labels[score]),
            ).alias(group)
            for group, score in zip(groups, SCORE_COLUMNS)
        ),
    )
    by_group = explode_by_label(
        "label_group",
        [*groups, "all"],
        log_loss=[*groups, total(map(col, groups)) / len(groups)],
    )
    return losses_df.select("n", by_group).select("label_group", "n", "log_loss")


def _predictions_by_baseline(tables: Tables) -> DataFrame:
    predictions = {
        column: [f"{name}_{level}" for name in BASELINES]
        for level, column in zip(LEVELS, PREDICTION_COLUMNS)
    }
    by_predictor = explode_by_label("predictor", BASELINES, **predictions)
    return with_baselines(tables["inspections"]).select(
        "inspection_id", *SCORE_COLUMNS, by_predictor
    )
