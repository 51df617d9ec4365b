"""A text quality classifier using boosted trees on document-level statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from platecast.llm.boosting import BoostedTrees, fit_boosted_trees
from platecast.llm.buffers import (
    GOLDEN_GAMMA,
    Texts,
    chunk_batches,
    counts_to_run_ids,
    find_run_offsets,
    sort_within_runs,
)
from platecast.llm.steps import sample_by_hash, stored_steps, text_or_empty
from platecast.operators.batches import as_lists, dense

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_|~\\",
    "brackets": b"<>[]{}",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 50_000,
    **boosting_params: float,
) -> BoostedTrees:
    """Train a classifier for the binary ``labels.quality`` on the text features of documents joined by ``doc_id``.

    Training uses at most ``max_labelled`` documents, sampled deterministically by a hash of the id; only their features
    are collected to the driver. ``boosting_params`` is passed to :func:`~platecast.llm.boosting.fit_boosted_trees`.

    Null labels and labels without a matching document are ignored; multiple labels for one id are averaged. Duplicate
    rows count once. With no labels, every text scores 0.5. Other columns are ignored.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    valid_labels = labels.where(col("quality").cast("int").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(avg(col("quality").cast("int")).alias("label"))
    matched_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    with stored_steps(documents.sparkSession) as store:
        sampled_labels = broadcast(
            sample_by_hash(store(matched_labels), "doc_id", max_labelled)
        )
        examples = texts.join(sampled_labels, "doc_id").select(
            "doc_id", "label", _statistics_column().alias("statistics")
        )
        training_set = (
            store(examples.distinct())
            .orderBy(xxhash64("doc_id"), "statistics")
            .limit(max_labelled)
            .toArrow()
        )
    return fit_boosted_trees(
        dense(training_set["statistics"]),
        training_set["label"].to_numpy(),
        **boosting_params,
    )


def quality_score(model: BoostedTrees, column: str = "text") -> Column:
    """Return the predicted probability that a text is high quality. The score depends only on the full text.

    Null is treated as an empty string, which is scored like any other text. A very long text is scored on its own
    without truncation, so memory use grows with its length. Identical texts get identical scores, and empty input
    returns no rows.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0), *map(model.probabilities, _iter_feature_matrices(texts))]
            )
        )

    return score(text_or_empty(column))


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute per-text features, keyed by name: size, byte distribution, and word and line diversity."""
    sizes = np.diff(texts.offsets)
    n_texts = len(sizes)
    byte_freqs = np.bincount(
        counts_to_run_ids(sizes) * 256 + texts.data, minlength=256 * n_texts
    ).reshape(n_texts, 256)
    byte_freqs = byte_freqs / np.maximum(sizes, 1)[:, None]
    line_starts, line_ends = texts.runs(
        (texts.data != ord("\n")) & (texts.data != ord("\r"))
    )
    words = texts.words()
    lines = texts.hashed(line_starts, line_ends)

    def mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[offsets]) / np.maximum(
            np.diff(offsets), 1
        )

    prev_hashes = np.append(np.uint64(0), words.hashes)
    prev_hashes[words.offsets] = 0
    prev_hashes = prev_hashes[:-1]
    return {
        "bytes": sizes,
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        **{
            name: byte_freqs[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "words": np.diff(words.offsets),
        "word_length": mean_per_text(words.lengths, words.offsets),
        "short_words": mean_per_text(words.lengths <= 3, words.offsets),
        "long_words": mean_per_text(words.lengths >= 20, words.offsets),
        "stuttered_words": mean_per_text(words.hashes == prev_hashes, words.offsets),
        "lines": np.diff(lines.offsets),
        "line_length": mean_per_text(lines.lengths, lines.offsets),
        "closed_lines": mean_per_text(
            np.isin(texts.data[line_ends - 1], list(b'.?"')), lines.offsets
        ),
        **_compute_diversity_features("word", words.hashes, words.offsets),
        **_compute_diversity_features(
            "word_pair", prev_hashes * GOLDEN_GAMMA + words.hashes, words.offsets
        ),
        **_compute_diversity_features("line", lines.hashes, lines.offsets),
    }


def _compute_diversity_features(
    name: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.diff(offsets)
    text_indices = counts_to_run_ids(counts)
    run_offsets = find_run_offsets(
        sort_within_runs(hashes.copy(), offsets), text_indices
    )
    max_frequency = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequency, text_indices[run_offsets[:-1]], np.diff(run_offsets))
    n_distinct = np.diff(np.searchsorted(run_offsets, offsets))
    n_total = np.maximum(counts, 1)
    return {
        f"distinct_{name}s": n_distinct / n_total,
        f"commonest_{name}": max_frequency / n_total,
    }


def _iter_feature_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in chunk_batches([pa.record_batch({"text": texts})], "text"):
        yield np.column_stack(
            list(compute_text_statistics(Texts.of(chunk["text"])).values())
        )


def _statistics_column() -> Column:
    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_lists(np.empty((0, 1))), *map(as_lists, _iter_feature_matrices(texts))]
        )

    return statistics("text")
