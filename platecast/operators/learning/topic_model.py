"""Latent Dirichlet allocation fitted by EM, with memory use independent of the number of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecast.operators.batches import SparseRows

# Number of updates to each document's topic proportions per pass.
_DOCUMENT_STEPS = 5


def fit_topics(
    documents: DataFrame, vocab_size: int, num_topics: int, num_passes: int, seed: int
) -> np.ndarray:
    """Return the term-by-topic probability matrix for materialized documents with term ``indices`` and ``counts``.

    Seeks the MAP estimate under symmetric priors of ``1 + 1 / num_topics`` (Asuncion et al. 2009). Each pass reads all
    documents and recomputes their topic proportions batch by batch. No per-document or per-token state is kept: each
    task holds only the model and its own expected counts, which are summed by term in a shuffle.
    """
    counts = np.random.default_rng(seed).gamma(10, size=(vocab_size, num_topics))
    for _ in range(num_passes):
        counts = _expected_counts(documents, _smooth_and_normalize(counts))
    return _smooth_and_normalize(counts)


def _smooth_and_normalize(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + 1 / counts.shape[1]
    return smoothed / smoothed.sum(axis=0)


def _expected_counts(documents: DataFrame, model: np.ndarray) -> np.ndarray:
    """Compute the expected count of each term in each topic under the current model (the E-step)."""
    topic_term_probs = np.ascontiguousarray(model.T)
    topic_cols = [f"topic_{topic}" for topic in range(len(topic_term_probs))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(topic_term_probs.shape)
        for batch in filter(len, batches):
            block = SparseRows.of(batch["indices"], batch["counts"])
            for totals, topic_counts in zip(
                sums, _allocate_topic_counts(block, topic_term_probs)
            ):
                np.add.at(totals, block.indices, topic_counts)
        terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {
                "term": terms,
                **{name: totals[terms] for name, totals in zip(topic_cols, sums)},
            }
        )

    non_empty_docs = documents.select("indices", "counts").where("size(indices) > 0")
    partial_counts = non_empty_docs.mapInArrow(
        count_partition,
        ", ".join(["term long", *(f"{name} double" for name in topic_cols)]),
    )
    summed = (
        partial_counts.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in topic_cols))
        .toArrow()
    )
    counts = np.zeros(model.shape)
    counts[summed["term"].to_numpy()] = np.column_stack(
        [summed[name].to_numpy() for name in topic_cols]
    )
    return counts


def _allocate_topic_counts(
    block: SparseRows, topic_term_probs: np.ndarray
) -> np.ndarray:
    """Split each document-term count across topics, returning one row per topic. Documents must be non-empty."""
    term_probs = topic_term_probs.take(block.indices, axis=1)
    doc_lengths = np.diff(block.offsets)
    topic_weights = np.ones((len(topic_term_probs), len(block)))
    for _ in range(_DOCUMENT_STEPS):
        topic_counts = np.repeat(topic_weights, doc_lengths, axis=1)
        topic_counts *= term_probs
        topic_counts *= block.values / topic_counts.sum(axis=0)
        topic_weights = np.add.reduceat(
            topic_counts, block.offsets[:-1], axis=1
        ) + 1 / len(topic_term_probs)
    return topic_counts
