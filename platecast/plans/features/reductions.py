"""Dimensionality reduction of each inspection's rating history, sentiment history or features to two components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platecast.functions.arrays import to_double_array
from platecast.operators.batches import map_dense
from platecast.operators.bounded import collect_distinct_levels
from platecast.operators.learning import reductions
from platecast.operators.learning.deep_factors import fit_full_depth_factors
from platecast.operators.learning.moments import Affine, Moments
from platecast.operators.pivot import pivot_top_n
from platecast.operators.temporal import (
    INSPECTION_ROLES,
    LAST_YEAR,
    distinct_anchor_days,
    join_daily_results,
    join_past_evidence,
)
from platecast.plans.features.numeric import FEATURES, feature_table
from platecast.plans.history.lookback import (
    PIVOT_DEPTH,
    RECENCY_ORDER,
    ranked_by_day,
    rating_histories,
)
from platecast.plans.text.tone import evidence_with_tone
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMNS, Tables


def pivot_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each rating history with truncated SVD (``svd``), PCA (``pc``) and whitened PCA (``white``)."""
    histories, moments = _rating_matrix(Tables(spark, data_dir))
    projections = [
        reductions.singular_directions(moments),
        reductions.principal_components(moments),
        reductions.principal_components(moments, whiten=True),
    ]
    return _unpack_component_pairs(
        histories,
        Affine.side_by_side(projections).column("ratings"),
        ["svd", "pc", "white"],
    )


def pivot_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each rating history to two factor scores, as the final model does for every signal."""
    histories, moments = _rating_matrix(Tables(spark, data_dir))
    return _unpack_component_pairs(
        histories, reductions.factor_scores(moments).column("ratings"), ["factor"]
    )


def full_depth_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`pivot_factor_scores`, but with the depth set to the largest evidence count of any inspection."""
    tables = Tables(spark, data_dir)
    ranked = materialize(ranked_by_day(tables, "stars").drop("evidence_id"))
    scored = join_daily_results(
        tables["inspections"],
        fit_full_depth_factors(ranked, INSPECTION_ROLES.anchor_day, "stars"),
    )
    return _unpack_component_pairs(scored, col("factors"), ["factor"])


def pivot_independent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each rating history with ICA to two uncorrelated, unit-variance, maximally non-Gaussian sources."""
    histories, moments = _rating_matrix(Tables(spark, data_dir))
    return _unpack_component_pairs(
        histories,
        reductions.independent_components(histories, "ratings", moments).column(
            "ratings"
        ),
        ["source"],
    )


def pivot_sparse_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse-code each rating history over two learned dictionary atoms, returning codes, reconstruction and loss."""
    histories, moments = _rating_matrix(Tables(spark, data_dir))
    coder = reductions.SparseCoder.fit(histories, "ratings", moments)

    def encode_and_reconstruct(ratings: np.ndarray) -> np.ndarray:
        codes = coder.codes(ratings)
        return np.column_stack([codes, coder.loss(ratings, codes), codes @ coder.atoms])

    return histories.withColumn(
        "coded", map_dense(encode_and_reconstruct, "ratings")
    ).select(
        "inspection_id",
        col("coded")[0].alias("code_1"),
        col("coded")[1].alias("code_2"),
        F.slice("coded", 4, PIVOT_DEPTH).alias("rebuilt"),
        col("coded")[2].alias("loss"),
    )


def reduced_tone_history(
    spark: SparkSession,
    data_dir: str,
    signal: str = "polarity",
    depth: int = PIVOT_DEPTH,
    fill: str = "mean",
    method: str = "lsa",
) -> DataFrame:
    """Pivot a sentiment score over each inspection's latest texts, impute missing values and reduce to two components.

    ``fill`` is ``zero``, ``mean`` or ``median``; ``method`` is any method supported by :func:`reductions.fit_reduction`.
    """
    tables = Tables(spark, data_dir)
    inspections = tables["inspections"]
    pairs = join_past_evidence(
        distinct_anchor_days(inspections),
        materialize(evidence_with_tone(tables, signal)),
        LAST_YEAR,
    )
    daily_histories = pivot_top_n(
        pairs,
        INSPECTION_ROLES.anchor_day,
        RECENCY_ORDER,
        col(signal),
        depth,
        {"history": fill},
        few_values=False,
    )
    histories = materialize(
        join_daily_results(inspections, daily_histories).select(
            "inspection_id", "history"
        )
    )
    return _unpack_component_pairs(
        histories,
        reductions.fit_reduction(histories, "history", method).column("history"),
        ["component"],
    )


def discriminant_projection(
    spark: SparkSession, data_dir: str, target: str = SCORE_COLUMNS[2]
) -> DataFrame:
    """Project inspection features onto the top two linear discriminants of ``target`` (severe violations by default)."""
    features = feature_table(Tables(spark, data_dir))
    classes = collect_distinct_levels(features, [target])[target]
    moments = Moments.of(
        features,
        to_double_array([*FEATURES, *(col(target) == label for label in classes)]),
    )
    projection = reductions.discriminants(
        moments or Moments.of_zeros(len(FEATURES)), np.array(classes)
    )
    return _unpack_component_pairs(
        features, projection.column(to_double_array(FEATURES)), ["ld"], keep=[target]
    )


def _rating_matrix(tables: Tables) -> tuple[DataFrame, Moments]:
    """Return the materialized, median-imputed ``ratings`` of inspections that have any, along with their moments."""
    histories = materialize(rating_histories(tables).select("inspection_id", "ratings"))
    return histories, Moments.of(histories, "ratings") or Moments.of_zeros(PIVOT_DEPTH)


def _unpack_component_pairs(
    df: DataFrame, components: Column, prefixes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpack an array into ``<prefix>_1`` and ``<prefix>_2`` columns for each prefix."""
    names = [f"{prefix}_{number}" for prefix in prefixes for number in (1, 2)]
    component_columns = (
        col("_values")[index].alias(name) for index, name in enumerate(names)
    )
    return df.withColumn("_values", components).select(
        "inspection_id", *keep, *component_columns
    )
