"""Exact n-gram counts from a single externally sorted stream (Heafield et al. 2013).

A phrase is encoded as a *key*: its language and its words, each followed by a space. In byte order, a phrase is
immediately followed by the keys it is a prefix of. So only the longest phrase starting at each word, its *window*, has
to be sorted: every shorter phrase corresponds to a contiguous run of the sorted stream.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    substr,
    substring,
    transform,
    url_encode,
    xxhash64,
)

from platecast.functions.arrays import evaluate_once
from platecast.llm.buffers import (
    Texts,
    chunk_batches,
    counts_to_offsets,
    find_run_offsets,
)
from platecast.llm.steps import repartition_for_compute, text_or_empty
from platecast.operators.ordering import with_row_index

UNKNOWN_LANGUAGE = "und"
WINDOWS_PER_RANGE = 1 << 17
MAX_RANGES = 1 << 20

# Clause delimiters end both a word and a clause; word separators only end a word.
_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_SEPARATORS = b" \t"

_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(_CLAUSE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_CLAUSE_DELIMITERS + _WORD_SEPARATORS))
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTES_PER_STEP = 1 << 21
_WINDOWS_PER_STEP = 1 << 19
_SAMPLES_PER_RANGE = 128
_SNIPPET_BYTES = 256
_BOUND_BYTES = 48
_COUNTS_SCHEMA = "key binary, count long"
_PARTIAL_COUNTS_SCHEMA = "range long, keys binary, counts array<long>"


def count_phrases(
    documents: DataFrame,
    longest: int,
    min_count: int,
    windows_per_range: int = WINDOWS_PER_RANGE,
) -> DataFrame:
    """Count phrases of up to ``longest`` words per language, keeping those that occur at least ``min_count`` times.

    Returns ``key`` and ``count``. The empty phrase holds the total word count of its language. Windows are range
    partitioned into ranges of about ``windows_per_range``, which grow only once :data:`MAX_RANGES` is reached, so a
    frequent word is split across ranges instead of causing skew. Identical windows are pre-aggregated before the
    shuffle, and each batch's windows for a range are packed into a single row.
    """
    language = url_encode(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = documents.select(
        language.cast("binary"), make_valid_utf8(text_or_empty()).cast("binary")
    )
    texts = texts.toDF("lang", "text")

    def iter_window_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _BYTES_PER_STEP):
            yield from _count_windows(chunk, longest)

    def count_range(partial_counts: pa.Table) -> pa.Table:
        list_columns = {
            "key": pc.split_pattern(partial_counts["keys"], "\n"),
            "count": partial_counts["counts"],
        }
        windows = pa.record_batch(
            {
                name: pc.list_flatten(lists).combine_chunks()
                for name, lists in list_columns.items()
            }
        )
        return pa.Table.from_batches(_count_prefixes(windows.sort_by("key"), min_count))

    bounds = _estimate_range_bounds(texts, iter_window_counts, windows_per_range)
    partial_counts = texts.mapInArrow(
        lambda batches: (
            _group_by_range(batch, bounds) for batch in iter_window_counts(batches)
        ),
        _PARTIAL_COUNTS_SCHEMA,
    )
    range_counts = (
        repartition_for_compute(partial_counts, "range")
        .groupBy("range")
        .applyInArrow(count_range, _COUNTS_SCHEMA)
    )
    total_counts = range_counts.groupBy(col("key").cast("string")).agg(
        F.sum("count").alias("count")
    )
    return total_counts.where(col("count") >= min_count)


def _estimate_range_bounds(
    texts: DataFrame, iter_window_counts: Callable, windows_per_range: int
) -> np.ndarray:
    """Estimate range boundaries from evenly spaced text samples. They affect load balance only, never the counts."""
    samples_per_range = min(_SAMPLES_PER_RANGE, windows_per_range)
    stride = _SNIPPET_BYTES * windows_per_range // samples_per_range
    first_start = pmod(xxhash64("text"), lit(stride)) + 1
    starts = sequence(
        first_start, length("text").cast("long"), lit(stride).cast("long")
    )
    snippet_array = evaluate_once(
        col("text"),
        lambda text: transform(
            starts, lambda start: substr(text, start, lit(_SNIPPET_BYTES))
        ),
    )
    snippets = texts.where(first_start <= length("text")).select(
        "lang", explode(snippet_array).alias("text")
    )
    sample = (
        snippets.mapInArrow(iter_window_counts, _COUNTS_SCHEMA)
        .select(substring("key", 1, _BOUND_BYTES).alias("key"))
        .distinct()
    )
    ranked = with_row_index(sample, ["key"])
    step = max(samples_per_range, math.ceil(ranked.count() / MAX_RANGES))
    return np.sort(
        _to_fixed_width_keys(
            ranked.where(col("position") % step == step - 1)
            .toArrow()["key"]
            .combine_chunks()
        )
    )


def _to_fixed_width_keys(keys: pa.Array) -> np.ndarray:
    """Pad or truncate keys to fixed-width byte strings that NumPy can binary search."""
    padded = pc.binary_join_element_wise(keys, bytes(_BOUND_BYTES), b"")
    return Texts.of(pc.binary_slice(padded, 0, _BOUND_BYTES)).data.view(
        f"S{_BOUND_BYTES}"
    )


def _group_by_range(windows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """Pack windows into one row per ``range``, with newline-delimited ``keys`` and their ``counts``."""
    range_ids = np.searchsorted(bounds, _to_fixed_width_keys(windows["key"]), "right")
    order = np.argsort(range_ids)
    offsets = find_run_offsets(range_ids[order])
    keys, counts = (
        pa.ListArray.from_arrays(offsets, column.take(order))
        for column in windows.columns
    )
    joined_keys = pc.binary_join(keys, b"\n")
    return pa.record_batch(
        {"range": range_ids[order[offsets[:-1]]], "keys": joined_keys, "counts": counts}
    )


def _count_windows(chunk: pa.RecordBatch, longest: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of distinct windows and their counts. A window never crosses a clause boundary."""
    texts = Texts.of(chunk["text"])
    is_word_byte = _IS_WORD_BYTE[texts.data]
    starts, ends = texts.runs(is_word_byte)
    words = Texts(
        _LOWERCASE_TABLE[texts.data[is_word_byte]], counts_to_offsets(ends - starts)
    ).column()
    boundaries = np.sort(
        np.append(np.flatnonzero(_IS_CLAUSE_DELIMITER[texts.data]), texts.offsets)
    )
    words_before_boundary = np.searchsorted(starts, boundaries)

    for batch_start in range(0, len(starts), _WINDOWS_PER_STEP):
        word_indices = np.arange(
            batch_start, min(batch_start + _WINDOWS_PER_STEP, len(starts))
        )
        clause_ends = words_before_boundary[
            np.searchsorted(words_before_boundary, word_indices, "right")
        ]
        language = (
            chunk["lang"]
            .cast(pa.binary())
            .take(np.searchsorted(texts.offsets, starts[word_indices], "right") - 1)
        )
        window_words = [
            words.take(
                pa.array(
                    word_indices + offset, mask=word_indices + offset >= clause_ends
                )
            )
            for offset in range(longest)
        ]
        keys = pc.binary_join_element_wise(
            language, *window_words, b"", b" ", null_handling="skip"
        )
        yield pa.record_batch(keys.value_counts().flatten(), ["key", "count"])


def _count_prefixes(
    windows: pa.RecordBatch, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts, by length, for prefixes of sorted windows that are frequent or may continue in another range."""
    keys = Texts.of(windows["key"])
    counts = windows["count"].to_numpy()
    word_offsets = np.append(0, np.flatnonzero(keys.data == ord(" ")) + 1)
    words = Texts(keys.data, word_offsets).column()
    first_word_indices = np.searchsorted(word_offsets, keys.offsets)
    words_per_key = np.diff(first_word_indices)

    rows = np.arange(len(windows))
    parent_ids = np.zeros(len(windows), np.int64)
    for depth in range(words_per_key.max()):
        has_next_word = words_per_key[rows] > depth
        rows = rows[has_next_word]
        parent_ids = parent_ids[has_next_word]
        if not len(rows):
            return
        next_words = words.take(first_word_indices[rows] + depth)
        is_run_start = np.append(
            True,
            (np.diff(parent_ids) != 0)
            | np.asarray(pc.not_equal(next_words[1:], next_words[:-1])),
        )
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        totals = np.add.reduceat(counts[rows], run_starts)
        keep_mask = totals >= min_count
        keep_mask[run_ids[(rows == 0) | (rows == len(windows) - 1)]] = True

        prefix_starts = first_word_indices[rows[run_starts[keep_mask]]]
        prefixes = pc.binary_join_element_wise(
            *(words.take(prefix_starts + offset) for offset in range(depth + 1)), b""
        )
        yield pa.record_batch({"key": prefixes, "count": totals[keep_mask]})
        # Prune infrequent prefixes: a phrase cannot be more frequent than its prefix.
        rows = rows[keep_mask[run_ids]]
        parent_ids = run_ids[keep_mask[run_ids]]
