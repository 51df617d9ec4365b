"""Factor analysis of a pivot table too wide to materialize, using accelerated EM on cells that are partitioned once.

Each pivot row is represented as the history's median plus sparse residuals. Ranks are split at the square root of the
input row count. The *head* has few ranks and is partitioned by history; the *tail* covers few histories and is
partitioned by rank. Each EM step sends the head loadings to the head table and the long histories' scores to the tail
table, where each task derives the loadings for its own ranks. A step therefore needs no shuffle or materialization, and
no process holds the full model.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    median,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from platecast.functions.arrays import coalesce_empty_array, zeros_array
from platecast.functions.numbers import coalesce_zero
from platecast.operators.batches import SparseRows, add_each, as_lists, fold
from platecast.operators.joins import skew_join
from platecast.operators.learning.histories import FACTORS
from platecast.operators.learning.reductions import NOISE_FLOOR
from platecast.operators.ordering import with_row_index
from platecast.sources.exports import log_metrics
from platecast.sources.storage import MaterializeFn, materialize, scratch

_PCA_ITERATIONS = 6

# Maps per-rank variances and loadings to per-rank noise variances.
Noise = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fit_full_depth_factors(
    ranked_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float = 1e-6,
    max_steps: int = 1000,
) -> DataFrame:
    """Fit a two-factor model and return the ``factors`` of each group that has a non-null value.

    The model is fitted to the median-imputed pivot, which is as wide as the longest history. Each rank has its own
    mean, loadings and noise variance. The fit converges when an EM step improves the log-likelihood per cell by less
    than ``tolerance``, and raises ``RuntimeError`` if that does not happen within ``max_steps``. ``ranked_df`` must be
    materialized and hold each history's frequency weight in ``n_anchors``.
    """
    keys, non_null_df = [*keys, "n_anchors"], ranked_df.dropna(subset=[value_col])
    with scratch(ranked_df.sparkSession) as materialize_temp:
        histories = non_null_df.groupBy(*keys).agg(median(value_col).alias("median"))
        histories = materialize_temp(
            histories.withColumn("history", monotonically_increasing_id())
        )
        n, total = histories.agg(
            F.sum("n_anchors"), F.sum(col("n_anchors") * col("median"))
        ).first()
        centred = {
            "share": col("n_anchors") / (n or 1),
            "offset": col("median") - (total or 0) / (n or 1),
        }
        histories = histories.withColumns(centred)
        cells = skew_join(non_null_df, histories, keys, spread_by="recency_rank")
        cells = cells.select(
            "history",
            "recency_rank",
            *centred,
            (col(value_col) - col("median")).alias("residual"),
        )
        cells = materialize_temp(cells.where("residual != 0"))

        n_rows, width = ranked_df.agg(
            count("*"), coalesce(F.max("n_evidence"), lit(1))
        ).first()
        ranks = materialize_temp(_compute_rank_moments(histories, cells, width))
        (mean_variance,) = ranks.agg(avg("variance")).first()
        if mean_variance <= 0:
            return materialize(
                histories.select(*keys, zeros_array(FACTORS).alias("factors"))
            )
        pivot = _Pivot.of(
            histories,
            cells,
            ranks,
            min(math.isqrt(n_rows) + 1, width),
            width,
            materialize_temp,
        )
        scorer = _fit_em(pivot, mean_variance, tolerance, max_steps)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.select(keys).append_column("factors", as_lists(scorer(batch)))
                for batch in batches
            )

        schema = histories.select(
            *keys, lit(None).cast("array<double>").alias("factors")
        ).schema
        return materialize(pivot.heads.mapInArrow(score_batches, schema))


def _compute_rank_moments(
    histories: DataFrame, cells: DataFrame, width: int
) -> DataFrame:
    """Compute the ``mean_residual`` and ``variance`` of each rank."""
    (median_variance,) = histories.agg(
        coalesce_zero(expr("sum(share * offset * offset)"))
    ).first()
    sums = cells.groupBy("recency_rank").agg(
        expr("sum(share * residual) as mean_residual"),
        expr("sum(share * residual * (residual + 2 * offset)) as more"),
    )
    ranks = (
        histories.sparkSession.range(width)
        .toDF("recency_rank")
        .join(sums, "recency_rank", "left")
        .fillna(0)
    )
    variance = greatest(
        median_variance + col("more") - col("mean_residual") ** 2, lit(0.0)
    )
    return ranks.select(
        "recency_rank", "mean_residual", variance.alias("variance")
    ).hint("rebalance")


@dataclass(frozen=True)
class _FactorScorer:
    """Computes the posterior factor means for a batch of head rows under a fixed model."""

    per_residual: np.ndarray
    from_tails: np.ndarray
    per_offset: np.ndarray
    shift: np.ndarray
    precision: np.ndarray

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        projection = (
            _to_sparse_residuals(batch) @ self.per_residual
            + self.from_tails[batch["slot"].to_numpy()]
        )
        return (
            projection + np.outer(batch["offset"], self.per_offset) - self.shift
        ) @ np.linalg.inv(self.precision)


@dataclass(frozen=True)
class _Pivot:
    """Residuals stored as sparse rows: ``heads`` indexed by leading rank, ``tails`` by each long history's ``slot``.

    All short histories share the last slot. A model is a matrix that stacks the head loadings, the weighted scores of
    each slot, and a final row holding the medians' contribution to every loading.
    """

    heads: DataFrame
    tails: DataFrame
    head_ranks: pa.Table
    slots: int
    width: int

    @classmethod
    def of(
        cls,
        histories: DataFrame,
        cells: DataFrame,
        ranks: DataFrame,
        depth: int,
        width: int,
        persist: MaterializeFn,
    ) -> "_Pivot":
        def build_sparse_rows(
            base_df: DataFrame, entries_df: DataFrame, key: str, index: str
        ) -> DataFrame:
            sorted_cells = sort_array(collect_list(struct(index, "residual"))).alias(
                "cells"
            )
            joined_df = base_df.join(
                entries_df.groupBy(key).agg(sorted_cells), key, "left"
            )
            sparse = {
                "indices": coalesce_empty_array(f"cells.{index}"),
                "values": coalesce_empty_array("cells.residual"),
            }
            return persist(joined_df.withColumns(sparse).drop("cells"))

        is_tail = col("recency_rank") >= depth
        slots_df = with_row_index(
            cells.where(is_tail).select("history").distinct(), ["history"], "slot"
        )
        n_long = slots_df.count()
        tail_df = skew_join(
            cells.where(is_tail), slots_df, ["history"], spread_by="recency_rank"
        )
        histories_with_slot = histories.join(slots_df, "history", "left").fillna(
            n_long, "slot"
        )
        heads = build_sparse_rows(
            histories_with_slot, cells.where(~is_tail), "history", "recency_rank"
        )
        tails = build_sparse_rows(ranks.where(is_tail), tail_df, "recency_rank", "slot")
        return cls(
            heads,
            tails,
            ranks.where(~is_tail).toArrow().sort_by("recency_rank"),
            n_long + 1,
            width,
        )

    def step(
        self, model: np.ndarray, noise_fn: Noise
    ) -> tuple[np.ndarray, float, _FactorScorer]:
        """Run one EM step. Return the updated model, and the input model's log-likelihood per cell and scorer."""
        depth, n_slots = len(self.head_ranks), self.slots

        def aggregate_tail_batch(batch: pa.RecordBatch) -> tuple:
            residuals = _to_sparse_residuals(batch)
            scaled, *sums = _precision_weighted_loadings(
                batch, residuals @ model[depth:-1] + model[-1], noise_fn
            )
            return residuals.transposed(n_slots) @ scaled, *sums

        per_residual, *head_sums = _precision_weighted_loadings(
            self.head_ranks, model[:depth], noise_fn
        )
        sums = np.zeros((n_slots, FACTORS)), *head_sums
        sums = (
            add_each(sums, fold(self.tails, aggregate_tail_batch))
            if depth < self.width
            else sums
        )
        from_tails, information, per_offset, shift, noise_term = sums
        precision = np.eye(FACTORS) + information
        scorer = _FactorScorer(per_residual, from_tails, per_offset, shift, precision)

        def aggregate_head_batch(batch: pa.RecordBatch) -> tuple:
            scores = scorer(batch)
            by_slot = np.zeros((n_slots, FACTORS))
            weighted_scores = scores * batch["share"].to_numpy()[:, None]
            np.add.at(by_slot, batch["slot"].to_numpy(), weighted_scores)
            median_term = batch["offset"].to_numpy() @ weighted_scores
            by_rank = (
                _to_sparse_residuals(batch).transposed(depth) @ weighted_scores
                + median_term
            )
            return (
                np.vstack([by_rank, by_slot, median_term]),
                scores.T @ weighted_scores,
            )

        cross_cov, gram = fold(
            self.heads.select("indices", "values", "slot", "offset", "share"),
            aggregate_head_batch,
        )
        # Rescaling to unit factor variance at each step (PX-EM; Liu, Rubin and Wu 1998) greatly speeds up convergence.
        next_model = (
            cross_cov
            @ np.linalg.inv(np.linalg.cholesky(np.linalg.inv(precision) + gram)).T
        )
        loglik = (
            np.trace(precision @ gram) - noise_term - np.linalg.slogdet(precision)[1]
        ) / (2 * self.width)
        return next_model, loglik, scorer


def _fit_em(
    pivot: _Pivot, mean_variance: float, tolerance: float, max_steps: int
) -> _FactorScorer:
    """Run EM with SQUAREM acceleration (Varadhan and Roland 2008).

    The model is extrapolated after every two steps, and the result is accepted unless it lowers the log-likelihood.
    """
    min_noise = NOISE_FLOOR * mean_variance
    head_var = pivot.head_ranks["variance"].to_numpy()
    model = np.zeros((len(head_var) + pivot.slots + 1, FACTORS))
    model[: len(head_var)] = np.sqrt(head_var / 2)[:, None] / np.arange(
        1.0, len(head_var) + 1
    )[:, None] ** np.arange(FACTORS)
    model[-1, 0] = math.sqrt(mean_variance / 2)
    # Initialize with PCA to avoid poor local optima: tiny isotropic noise drives the loadings to the principal axes.
    for _ in range(_PCA_ITERATIONS):
        model = pivot.step(
            model, lambda variance, _: np.full(len(variance), min_noise)
        )[0]
    model = pivot.step(model, lambda variance, _: np.maximum(variance / 2, min_noise))[
        0
    ]

    def estimate_noise(variance: np.ndarray, loadings: np.ndarray) -> np.ndarray:
        return np.maximum(variance - (loadings**2).sum(axis=1), min_noise)

    for n_steps in range(2, max_steps + 1, 3):
        first_update, prev_loglik, _ = pivot.step(model, estimate_noise)
        second_update, loglik, scorer = pivot.step(first_update, estimate_noise)
        if loglik - prev_loglik < tolerance:
            log_metrics(
                "factor analysis",
                steps=n_steps,
                head_ranks=len(head_var),
                long_histories=pivot.slots - 1,
            )
            return scorer
        delta = first_update - model
        curvature = second_update - 2 * first_update + model
        step_size = max(
            np.linalg.norm(delta) / (np.linalg.norm(curvature) or np.inf), 1
        )
        candidate, trial_loglik, _ = pivot.step(
            model + 2 * step_size * delta + step_size**2 * curvature, estimate_noise
        )
        model = candidate if trial_loglik >= loglik else second_update
    raise RuntimeError(f"the factor analysis did not converge in {max_steps} steps")


def _to_sparse_residuals(batch: pa.RecordBatch) -> SparseRows:
    return SparseRows.of(batch["indices"], batch["values"])


def _precision_weighted_loadings(
    ranks: pa.RecordBatch | pa.Table, loadings: np.ndarray, noise_fn: Noise
) -> tuple:
    """Return the loadings divided by their noise variance, followed by these ranks' partial sums for the EM step."""
    variance = ranks["variance"].to_numpy()
    noise_var = noise_fn(variance, loadings)
    scaled = loadings / noise_var[:, None]
    shift = ranks["mean_residual"].to_numpy() @ scaled
    noise_term = (np.log(noise_var) + variance / noise_var).sum()
    return scaled, loadings.T @ scaled, scaled.sum(axis=0), shift, noise_term
