"""Lexicon-based sentiment scoring, with modifiers that intensify, dampen or negate the words that follow."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    product,
    size,
    sqrt,
    when,
)

from platecast.functions.numbers import coalesce_zero, divide_or_zero
from platecast.operators.joins import lookup_join, collect_table_if_small
from platecast.operators.text.words import (
    DEFAULT_KEY,
    tokens,
    with_lookup_columns,
    split_into_words,
)

POLARITY_SCORES = ("polarity", "subjectivity")
VALENCE_SCORES = ("neg", "neu", "pos", "compound")
SENTIMENT_SUMS = ("n_hits", "n_subjective", *POLARITY_SCORES, *VALENCE_SCORES)

# Modifier lookback windows in words, and the normalization constant for summed valence (Hutto and Gilbert 2014).
POLARITY_WINDOW = 2
VALENCE_WINDOW = 3
COMPOUND_ALPHA = 15

_SUMS_SCHEMA = (
    "n_words int, n_hits int, n_subjective bigint, polarity double, subjectivity double, "
    "neg double, neu bigint, pos double, compound double"
)


def score_sentiment(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str] = (DEFAULT_KEY,)
) -> DataFrame:
    """Compute ``n_words``, ``n_hits``, the :data:`POLARITY_SCORES` and the :data:`VALENCE_SCORES` for each text.

    A hit is a word with a polarity in the lexicon. Polarity is the mean over hits after applying modifiers and
    clipping. Subjectivity is the unmodified mean over the hits that have a subjectivity score.
    ``neg``, ``neu`` and ``pos`` are proportions of the text's valence, and ``compound`` is its sum normalized to [-1, 1].
    """
    return with_scores_from_sums(
        compute_sentiment_sums(
            split_into_words(texts.select(*keys, "text")), lexicon, keys
        )
    )


def with_sentiment(
    texts: DataFrame, lexicon: DataFrame, key: str = DEFAULT_KEY
) -> DataFrame:
    """Add the :func:`score_sentiment` columns to ``texts``, keeping all existing columns."""
    return with_lookup_columns(
        texts,
        lambda df, passthrough_cols: score_sentiment(
            df, lexicon, [key, *passthrough_cols]
        ),
        lexicon,
        key=key,
    )


def compute_sentiment_sums(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    context_col: str | None = None,
) -> DataFrame:
    """Compute the :data:`SENTIMENT_SUMS` for each ``words`` array. They are additive across chunks of a longer text.

    ``context_col`` optionally names a column of preceding words, which act as modifiers but are not scored. A small
    lexicon is looked up directly on the arrays, which avoids a sort. A larger one is joined, and only the few matched
    words go through the window function; the rest are just counted. ``keys`` must uniquely identify a row.
    """
    score_cols = ("polarity", "subjectivity", "valence", "factor")
    context_size = size(context_col) if context_col else lit(0)
    all_words = concat(context_col, "words") if context_col else col("words")
    word_scores = lexicon.select("word", *score_cols).dropna(
        how="all", subset=score_cols
    )
    if (lexicon_table := collect_table_if_small(word_scores)) is not None:

        @arrow_udf(_SUMS_SCHEMA)
        def sum_scores(word_lists: pa.Array, context_sizes: pa.Array) -> pa.Array:
            return _batch_sentiment_sums(
                word_lists, context_sizes.fill_null(0).to_numpy(), lexicon_table
            )

        return documents.select(
            *keys, sum_scores(all_words, context_size).alias("_sums")
        ).select(*keys, "_sums.*")

    with_counts = documents.select(
        *keys,
        size("words").alias("n_words"),
        context_size.alias("_lead"),
        all_words.alias("words"),
    )
    words = lookup_join(
        tokens(with_counts), word_scores, "word", "left", spread_by=keys[0]
    )
    relevant_words = words.where(
        coalesce(*score_cols).isNotNull() | (coalesce_zero("position") == 0)
    )

    text_window = Window.partitionBy(*keys).orderBy("position")

    def apply_modifiers(score_col: str, lookback: int) -> Column:
        factor = (
            coalesce(
                product("factor").over(text_window.rangeBetween(-lookback, -1)),
                lit(1.0),
            )
            if lookback
            else 1
        )
        return when(col("position") >= col("_lead"), col(score_col) * factor)

    lookbacks = {
        "polarity": POLARITY_WINDOW,
        "subjectivity": 0,
        "valence": VALENCE_WINDOW,
    }
    adjusted = relevant_words.withColumns(
        {
            score_col: apply_modifiers(score_col, lookback)
            for score_col, lookback in lookbacks.items()
        }
    )
    polarity = col("polarity")
    valence = col("valence")
    subjectivity = when(polarity.isNotNull(), col("subjectivity"))
    return adjusted.groupBy(*keys, "n_words").agg(
        count(polarity).cast("int").alias("n_hits"),
        count(subjectivity).alias("n_subjective"),
        coalesce_zero(
            F.sum(when(polarity > 1, 1.0).when(polarity < -1, -1.0).otherwise(polarity))
        ).alias("polarity"),
        coalesce_zero(F.sum(subjectivity)).alias("subjectivity"),
        coalesce_zero(F.sum(when(valence < 0, 1 - valence))).alias("neg"),
        (col("n_words") - count_if(valence != 0)).alias("neu"),
        coalesce_zero(F.sum(when(valence > 0, valence + 1))).alias("pos"),
        coalesce_zero(F.sum(valence)).alias("compound"),
    )


def with_scores_from_sums(sums: DataFrame) -> DataFrame:
    """Convert each text's :data:`SENTIMENT_SUMS` into its final scores."""
    count_cols = {"polarity": "n_hits", "subjectivity": "n_subjective"}
    means = {
        name: divide_or_zero(col(name), col(count_col))
        for name, count_col in count_cols.items()
    }
    proportions = {
        name: divide_or_zero(col(name), expr("neg + neu + pos"))
        for name in ("neg", "neu", "pos")
    }
    valence_sum = col("compound")
    compound = valence_sum / sqrt(valence_sum * valence_sum + COMPOUND_ALPHA)
    return sums.withColumns({**means, **proportions, "compound": compound}).drop(
        "n_subjective"
    )


def _batch_sentiment_sums(
    word_lists: pa.Array, context_sizes: np.ndarray, lexicon: pa.Table
) -> pa.StructArray:
    """Arrow version of :func:`compute_sentiment_sums`. The first ``context_sizes[i]`` words of list ``i`` are not scored."""
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    lexicon_indices = pc.index_in(
        word_lists.flatten(), lexicon["word"].combine_chunks()
    )
    match_indices = np.flatnonzero(lexicon_indices.is_valid())
    matches = lexicon.take(lexicon_indices.drop_null())
    row_indices = np.repeat(np.arange(len(word_lists)), lengths)[match_indices]
    positions = match_indices - (np.cumsum(lengths) - lengths)[row_indices]
    factors = np.ones(len(lexicon_indices) + VALENCE_WINDOW)
    factors[match_indices + VALENCE_WINDOW] = matches["factor"].fill_null(1).to_numpy()

    def apply_modifiers(score_col: str, lookback: int) -> tuple[np.ndarray, np.ndarray]:
        factor = np.ones(len(match_indices))
        for lag in range(lookback, 0, -1):
            factor *= np.where(
                positions >= lag, factors[match_indices + VALENCE_WINDOW - lag], 1
            )
        mask = np.asarray(matches[score_col].is_valid()) & (
            positions >= context_sizes[row_indices]
        )
        return matches[score_col].fill_null(0).to_numpy() * factor, mask

    def sum_by_row(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[mask], values[mask], len(word_lists)).astype(
            float
        )

    def count_by_row(mask: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[mask], minlength=len(word_lists))

    (polarity, is_hit), (valence, has_valence) = apply_modifiers(
        "polarity", POLARITY_WINDOW
    ), apply_modifiers("valence", VALENCE_WINDOW)
    subjectivity, is_subjective = apply_modifiers("subjectivity", 0)
    n_words = pc.subtract(pc.list_value_length(word_lists), context_sizes).cast(
        pa.int32()
    )
    sums = {
        "n_words": n_words,
        "n_hits": count_by_row(is_hit).astype(np.int32),
        "n_subjective": count_by_row(is_hit & is_subjective),
        "polarity": sum_by_row(np.fmax(np.fmin(polarity, 1), -1), is_hit),
        "subjectivity": sum_by_row(subjectivity, is_hit & is_subjective),
        "neg": sum_by_row(1 - valence, has_valence & (valence < 0)),
        "neu": pc.subtract(n_words, count_by_row(has_valence & (valence != 0))),
        "pos": sum_by_row(valence + 1, has_valence & ~(valence <= 0)),
        "compound": sum_by_row(valence, has_valence),
    }
    return pa.record_batch(sums).to_struct_array()
