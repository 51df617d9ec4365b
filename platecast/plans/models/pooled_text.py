"""Linear models on the TF-IDF of all reviews written before an inspection, pooled into one document."""

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, substr, var_pop
from pyspark.sql.types import StructType

from platecast.functions.arrays import array_literal, to_double_array
from platecast.functions.numbers import clip_at_zero
from platecast.operators.batches import SparseRows, dense, fold, map_sparse
from platecast.operators.bounded import create_small_table
from platecast.operators.joins import lookup_join, repartition_for_fanout
from platecast.operators.learning.linear import least_squares, mean_squared_errors
from platecast.operators.learning.moments import Affine, Moments, safe_reciprocal
from platecast.operators.ordering import top_k_per_group
from platecast.operators.reshape import explode_by_label, union_by_name
from platecast.operators.temporal import (
    BEFORE_ANCHOR_DAY,
    INSPECTION_ROLES,
    join_daily_results,
    with_future_sums,
    with_past_sums,
)
from platecast.operators.text.terms import PruningConfig, prune_vocabulary
from platecast.operators.text.words import tokens, split_into_words
from platecast.plans.models.conventions import PREDICTION_COLUMNS
from platecast.plans.records.evidence import REVIEWS_ONLY, evidence, evidence_with_text
from platecast.plans.text.corpus import review_texts
from platecast.sources.csv_files import submit
from platecast.sources.exports import log_metrics
from platecast.sources.storage import materialize
from platecast.sources.tables import LEVELS, SCORE_COLUMNS, Tables

POOLED_PRUNING = PruningConfig(max_terms=1500)
# Just enough regularization for a unique, stable solution when terms are perfectly collinear.
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class PooledTextModel:
    """The fitted ``vocabulary`` and ``linear`` models, and the TF-IDF ``documents`` by restaurant and day."""

    vocabulary: DataFrame
    documents: DataFrame
    linear: Affine

    @classmethod
    def fit(cls, tables: Tables, *unlabelled_dfs: DataFrame) -> "PooledTextModel":
        """Fit on the labelled inspections and apply the same TF-IDF weighting to ``unlabelled_dfs``.

        Texts are never concatenated. Each review is counted once, under the first inspection day after it, and a
        cumulative sum over a restaurant's inspection days gives the document vectors. Each day carries the means and
        variances of its scores, which avoids joining the vectors back to individual inspections.
        """
        labelled_df = tables["inspections"]
        inspections_df = union_by_name(
            [labelled_df.withColumn("labelled", lit(1)), *unlabelled_dfs]
        )
        score_stats = to_double_array(
            agg_fn(score) for agg_fn in (avg, var_pop) for score in SCORE_COLUMNS
        ).alias("outcomes")
        days_df = materialize(
            inspections_df.groupBy(*INSPECTION_ROLES.anchor_day).agg(
                F.count("labelled").alias("labelled"), score_stats
            )
        )
        increments_df = materialize(_incremental_term_counts(tables, days_df))
        restaurant_counts_df = increments_df.groupBy("restaurant_id", "term").agg(
            F.max("readers").alias("doc_count"),
            F.sum(col("added") * col("readers")).alias("total_count"),
        )
        term_counts_df = restaurant_counts_df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("doc_count", "total_count"))
        )
        vocabulary_df = prune_vocabulary(
            materialize(term_counts_df), labelled_df.count(), POOLED_PRUNING
        )
        documents_df = materialize(
            _cumulative_tfidf(days_df, increments_df, vocabulary_df)
        )
        return cls(
            vocabulary_df,
            documents_df,
            _fit_level_regressions(
                documents_df.where("labelled > 0"), vocabulary_df.count()
            ),
        )

    def predict(self, inspections: DataFrame) -> DataFrame:
        """Add the three prediction columns, clipped at 0. The inspections must have been seen by :meth:`fit`."""
        daily_df = materialize(
            self.documents.select(
                *INSPECTION_ROLES.anchor_day, map_sparse(self.linear).alias("raw")
            )
        )
        raw_predictions = coalesce("raw", array_literal(self.linear.offset.tolist()))
        scored_df = join_daily_results(inspections, daily_df, "left")
        return scored_df.withColumns(
            {
                name: clip_at_zero(raw_predictions[i])
                for i, name in enumerate(PREDICTION_COLUMNS)
            }
        )


def flat_text_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict scores for the template's inspections from their pooled earlier reviews, and write the ``submission``.

    The submitted scores are the predictions truncated to integers. Logs the training R squared.
    """
    tables = Tables(spark, data_dir)
    template_df = tables["submission_template"].drop(*SCORE_COLUMNS)
    text_counts_df = with_past_sums(
        template_df,
        evidence_with_text(tables, REVIEWS_ONLY),
        BEFORE_ANCHOR_DAY,
        {"n_texts": lit(1)},
    )
    scores = (
        col(name).cast("int").alias(score)
        for name, score in zip(PREDICTION_COLUMNS, SCORE_COLUMNS)
    )
    predictions_df = (
        PooledTextModel.fit(tables, template_df)
        .predict(text_counts_df)
        .select("inspection_id", "n_texts", *PREDICTION_COLUMNS, *scores)
    )
    return submit(
        tables.workspace("flat_text_submission", out_dir), template_df, predictions_df
    )


def extreme_terms(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the terms with the highest (``more``) and lowest (``fewer``) coefficients for each violation level.

    ``in_all_levels`` flags terms that are listed in the same direction for all three levels.
    """
    model = PooledTextModel.fit(Tables(spark, data_dir))
    weight_rows = [
        (index, *level_weight)
        for index, row in enumerate(model.linear.weights.tolist())
        for level_weight in zip(LEVELS, row)
    ]
    weights_df = create_small_table(
        spark, weight_rows, "term_index int, level int, weight double"
    ).join(model.vocabulary, "term_index")
    directions = explode_by_label(
        "direction", ["more", "fewer"], order=[-col("weight"), "weight"]
    )
    by_direction_df = weights_df.select(
        "level", col("term").alias("word"), "weight", directions
    )
    top_terms_df = top_k_per_group(
        by_direction_df, ["level", "direction"], ["order", "word"], count
    )
    in_all_levels = F.count("*").over(Window.partitionBy("direction", "word")) == len(
        LEVELS
    )
    return top_terms_df.select(
        "level",
        "direction",
        "position",
        "word",
        "weight",
        in_all_levels.alias("in_all_levels"),
    )


def _incremental_term_counts(tables: Tables, days_df: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` ``added`` to a restaurant's document since its previous inspection day.

    ``countdown`` numbers the inspection days in reverse, starting at 1 for the latest. ``readers`` is the number of
    labelled inspections on or after that day, all of whose documents include the increment.
    """
    future_sums = {"countdown": lit(1), "readers": col("labelled")}
    reviews_df = with_future_sums(
        evidence(tables, kinds=REVIEWS_ONLY), days_df, BEFORE_ANCHOR_DAY, future_sums
    ).where("countdown > 0")
    keyed_df = reviews_df.withColumn("review_id", substr("evidence_id", lit(3)))
    # A sort-merge join preserves the existing partitioning of the texts.
    texts_df = review_texts(tables).join(keyed_df.hint("merge"), "review_id")
    tokens_df = tokens(split_into_words(texts_df)).where("length(word) > 1")
    words_df = lookup_join(
        tokens_df,
        tables["lexicon"].where("is_stop"),
        "word",
        "left_anti",
        spread_by="review_id",
    )
    return words_df.groupBy(
        "restaurant_id", *future_sums, col("word").alias("term")
    ).agg(F.count("*").alias("added"))


def _cumulative_tfidf(
    days_df: DataFrame, increments_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Add an L2-normalized TF-IDF vector to each row of ``days_df``. The vector is empty before the first review.

    Each restaurant's group has at most one row per inspection day and vocabulary term, regardless of its review count.
    """

    def accumulate_tfidf(increments: pa.Table, restaurant_days: pa.Table) -> pa.Table:
        sorted_days = restaurant_days.sort_by(
            "inspection_date", null_placement="at_start"
        )
        term_indices, inverse_indices = np.unique(
            increments["term_index"].to_numpy(), return_inverse=True
        )
        weights = np.zeros((len(sorted_days), len(term_indices)))
        weights[-increments["countdown"].to_numpy(), inverse_indices] = increments[
            "weight"
        ].to_numpy()
        weights = weights.cumsum(axis=0)
        day_indices, column_indices = np.nonzero(weights)
        values = (
            weights[day_indices, column_indices]
            / np.linalg.norm(weights, axis=1)[day_indices]
        )
        offsets = np.searchsorted(day_indices, np.arange(len(weights) + 1)).astype(
            np.int32
        )
        vectors = SparseRows(offsets, term_indices[column_indices], values)
        return pa.table(
            dict(zip(sorted_days.column_names, sorted_days.columns)) | vectors.lists()
        )

    in_vocabulary_df = lookup_join(
        increments_df, vocabulary_df, "term", spread_by="restaurant_id"
    )
    weighted_df = in_vocabulary_df.select(
        "restaurant_id",
        "countdown",
        "term_index",
        (col("added") * col("idf")).alias("weight"),
    )
    schema = StructType.fromDDL(
        f"{days_df.schema.toDDL()}, indices array<int>, values array<double>"
    ).toNullable()
    by_restaurant = (
        repartition_for_fanout(weighted_df, "restaurant_id")
        .groupBy("restaurant_id")
        .cogroup(days_df.groupBy("restaurant_id"))
    )
    return by_restaurant.applyInArrow(accumulate_tfidf, schema)


def _fit_level_regressions(documents_df: DataFrame, num_terms: int) -> Affine:
    """Fit a ridge regression per level, weighting each daily row by its number of ``labelled`` inspections."""
    feature_indices = range(num_terms)
    target_indices = range(num_terms, num_terms + len(SCORE_COLUMNS))

    def compute_moments(batch: pa.RecordBatch) -> Moments:
        tfidf = SparseRows.of(batch["indices"], batch["values"]).dense(num_terms)
        sample_weights = batch["labelled"].to_numpy()
        means, variances = np.hsplit(dense(batch["outcomes"]), 2)
        moments = Moments.of_block(np.hstack([tfidf, means]), sample_weights)
        moments.scatter[target_indices, target_indices] += sample_weights @ variances
        return moments

    train_df = documents_df.select("indices", "values", "labelled", "outcomes")
    moments = fold(train_df, compute_moments, operator.add) or Moments.of_zeros(
        target_indices.stop
    )
    model = least_squares(moments, feature_indices, target_indices, RIDGE_PENALTY)
    unexplained_ratio = mean_squared_errors(moments, model) * safe_reciprocal(
        moments.deviation[num_terms:] ** 2
    )
    log_metrics("training R squared", **dict(zip(SCORE_COLUMNS, 1 - unexplained_ratio)))
    return model
