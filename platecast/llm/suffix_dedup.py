"""Exact substring deduplication: remove every passage that occurs more than once, using suffix sorting.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is the start of its minimizer,
the n-gram with the lowest hash, so equal windows have equal minimizers at equal *offsets*. A *piece* is the text of a
run of consecutive windows that share an anchor, with offsets from ``high`` down to ``low`` bytes after the window
start. Pieces with the same minimizer are shuffled to one task, which sorts the suffixes at their anchors, forwards and
backwards. A window is a duplicate if another piece matches its own far enough in both directions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from platecast.functions.arrays import evaluate_once
from platecast.llm.buffers import (
    GOLDEN_GAMMA,
    Texts,
    chunk_batches,
    find_run_offsets,
    rebatch_by_group,
)
from platecast.llm.steps import (
    DOCUMENT_KEYS,
    repartition_for_compute,
    with_document_keys,
    integer_divide,
    stored_steps,
)
from platecast.llm.suffix_sort import modular_powers, prefix_hashes, sort_suffixes
from platecast.operators.joins import skew_join
from platecast.sources.storage import MaterializeFn, materialize

_PIECE_KEYS = ["key", "piece"]
_WINDOWS_PER_STEP = 1 << 16
_POSITION_BITS = 24
_PARTS_PER_SPLIT = 4
_MAX_UTF8_CHAR_BYTES = 4


def remove_repeated_passages(
    documents: DataFrame, window_size: int = 400, *, group_pieces: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of ``window_size`` UTF-8 bytes that also occurs elsewhere in the corpus.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and ``end``,
    the remaining bytes as ``kept``, which may split a character, and the cleaned ``text``, which drops a whole
    character if any of its bytes is removed. All occurrences are removed, within or across documents, overlapping or
    not. Matches never cross a document boundary, and every match is verified byte by byte.

    Content is shuffled only for pieces whose minimizer occurs more than once, and identical pieces are deduplicated
    before the sort. A skewed minimizer with more than ``group_pieces`` distinct pieces is split recursively by longer
    n-grams until its groups are small enough.

    Null text is treated as empty, text shorter than the window is left unchanged, and very long text is scanned in
    full, in chunks. Duplicate rows count as duplicates of each other. Null or duplicate ids get no special handling.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < window_size <= _WINDOWS_PER_STEP:
        raise ValueError(f"the window must have from 1 to {_WINDOWS_PER_STEP} bytes")
    ngram_size = window_size // 3 + 1
    docs_df = with_document_keys(documents).select(
        *DOCUMENT_KEYS, "doc_id", col("text").cast("binary")
    )
    with stored_steps(documents.sparkSession) as materialize_temp:
        anchored_df = materialize_temp(
            _extract_anchored_pieces(docs_df, window_size, ngram_size)
        )
        duplicate_keys_df = materialize_temp(
            anchored_df.groupBy("key")
            .agg(F.sum("copies").alias("n"))
            .where("n > 1")
            .select("key")
        )
        candidates_df = skew_join(
            anchored_df, duplicate_keys_df, ["key"], "left_semi", spread_by="id_key"
        )
        pieces_df = materialize_temp(
            _join_piece_content(candidates_df, docs_df, window_size)
        )
        repeats_df = materialize_temp(
            _find_repeated_offsets(
                pieces_df,
                window_size,
                window_size - ngram_size + 1,
                group_pieces,
                materialize_temp,
            )
        )
        matches_df = skew_join(
            pieces_df.drop("content"), repeats_df, _PIECE_KEYS, spread_by="id_key"
        )

        anchor = col("start") + col("high")
        period = col("high") - col("low") + 1
        end = anchor - col("first") + window_size + (col("copies") - 1) * period
        span = struct((anchor - col("last")).alias("start"), end.alias("end"))
        spans_df = matches_df.groupBy(*DOCUMENT_KEYS).agg(
            sort_array(collect_set(span)).alias("covered")
        )
        merged_spans_df = materialize(
            spans_df.select(*DOCUMENT_KEYS, _merge_spans(col("covered")).alias("spans"))
        )

    def clean_text(remove_fn: Callable[[Column], Column]) -> Column:
        return when(col("spans").isNull(), col("text")).otherwise(
            evaluate_once(col("text"), remove_fn)
        )

    return docs_df.join(merged_spans_df, DOCUMENT_KEYS, "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        clean_text(lambda text: _remove_spans(text, col("spans"))).alias("kept"),
        clean_text(
            lambda text: _remove_spans(
                text, _expand_to_char_boundaries(text, col("spans"))
            )
        )
        .cast("string")
        .alias("text"),
    )


def _extract_anchored_pieces(
    docs_df: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each piece's ``start``, ``low``, ``high``, minimizer hash ``key`` and number of consecutive ``copies``."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_step_bytes = _WINDOWS_PER_STEP + window_size
        powers = modular_powers(GOLDEN_GAMMA, max_step_bytes)
        inverse_powers = modular_powers(
            pow(int(GOLDEN_GAMMA), -1, 2**64), max_step_bytes
        )
        for chunk in chunk_batches(batches, "text"):
            texts = Texts.of(chunk["text"])
            step_starts = range(0, len(texts.data) - window_size + 1, _WINDOWS_PER_STEP)
            step_anchors = [
                _find_anchors(
                    texts.data, start, window_size, ngram_size, powers, inverse_powers
                )
                for start in step_starts
            ]
            if step_anchors:
                doc_indices, columns = _pieces(
                    texts, *map(np.concatenate, zip(*step_anchors)), window_size
                )
                yield pa.record_batch(
                    {name: chunk[name].take(doc_indices) for name in DOCUMENT_KEYS}
                    | columns
                )

    schema = (
        "id_key long, text_key long, key long, start int, low int, high int, copies int"
    )
    return docs_df.select(*DOCUMENT_KEYS, "text").mapInArrow(extract_pieces, schema)


def _find_anchors(
    data: np.ndarray,
    start: int,
    window_size: int,
    ngram_size: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, position and minimizer hash of each anchor in the step that begins at ``start``."""
    hashes = prefix_hashes(
        data[start : start + _WINDOWS_PER_STEP + window_size - 1], powers
    )
    ngram_hashes = (hashes[ngram_size:] - hashes[:-ngram_size]) * inverse_powers[
        : len(hashes) - ngram_size
    ]
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while (shift := min(width, window_size - ngram_size + 1 - width)) > 0:
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        width = width + shift
    window_starts = find_run_offsets(minimizers)[:-1]
    anchors = (minimizers[window_starts] & position_mask).view(np.int64)
    return start + window_starts, start + anchors, ngram_hashes[anchors].view(np.int64)


def _pieces(
    texts: Texts,
    window_starts: np.ndarray,
    anchors: np.ndarray,
    keys: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each piece's document index and column values, excluding windows that cross a document boundary."""
    starts = np.union1d(
        window_starts[find_run_offsets(anchors)[:-1]], texts.offsets[:-1]
    )
    doc_indices = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(texts.data)),
        texts.offsets[doc_indices + 1] - window_size + 1,
    )
    starts, stops, doc_indices = (
        column[starts < stops] for column in (starts, stops, doc_indices)
    )
    anchor_indices = np.searchsorted(window_starts, starts, "right") - 1
    keys = keys[anchor_indices]
    lows = anchors[anchor_indices] - stops + 1
    highs = anchors[anchor_indices] - starts

    # Periodic text yields an identical piece in every period, so run-length encode those pieces.
    run_offsets = find_run_offsets(doc_indices, keys, lows, highs)
    copies = np.ones(len(starts), np.int32)
    for run in np.flatnonzero(np.diff(run_offsets) > 1):
        first = run_offsets[run]
        last = run_offsets[run + 1] - 1
        run_bytes = texts.data[starts[first] : stops[last] + window_size - 1]
        period = stops[first] - starts[first]
        if np.array_equal(run_bytes[period:], run_bytes[:-period]):
            copies[first], copies[first + 1 : last + 1] = last - first + 1, 0
    columns = {
        "start": starts - texts.offsets[doc_indices],
        "low": lows,
        "high": highs,
        "copies": copies,
    }
    keep_mask = copies > 0
    return doc_indices[keep_mask], {"key": keys[keep_mask]} | {
        name: column[keep_mask].astype(np.int32) for name, column in columns.items()
    }


def _with_piece_hash(pieces_df: DataFrame) -> DataFrame:
    return pieces_df.withColumn("piece", xxhash64("content", "low"))


def _join_piece_content(
    candidates_df: DataFrame, docs_df: DataFrame, window_size: int
) -> DataFrame:
    sorted_pieces = sort_array(
        collect_set(struct("start", "low", "high", "copies", "key"))
    )
    doc_pieces_df = candidates_df.groupBy(*DOCUMENT_KEYS).agg(
        sorted_pieces.alias("wanted")
    )

    def extract_contents(text: Column) -> Column:
        def add_content(piece: Column) -> Column:
            return piece.withField(
                "content",
                substr(
                    text, piece["start"] + 1, piece["high"] - piece["low"] + window_size
                ),
            )

        return transform("wanted", add_content)

    # Spark copies a binary value every time it is read from a row, so evaluate the text only once.
    return _with_piece_hash(
        docs_df.join(doc_pieces_df, DOCUMENT_KEYS).select(
            *DOCUMENT_KEYS, inline(evaluate_once(col("text"), extract_contents))
        )
    )


def _find_repeated_offsets(
    pieces_df: DataFrame,
    window_size: int,
    num_offsets: int,
    group_pieces: int,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """For each distinct piece, return the offset ranges, from ``first`` to ``last``, whose windows are duplicates.

    The pieces of one ``key`` span up to ``num_offsets`` offsets. Pieces of a skewed key are split recursively into
    parts that span fewer.
    """
    distinct_df = materialize_temp(
        pieces_df.groupBy(*_PIECE_KEYS, "low", "high", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    skewed_keys_df = materialize_temp(
        distinct_df.groupBy("key")
        .count()
        .where(col("count") > group_pieces)
        .select("key")
    )
    if num_offsets == 1 or skewed_keys_df.isEmpty():
        return _search_piece_groups(distinct_df, window_size)

    non_skewed_df, skewed_df = (
        skew_join(distinct_df, skewed_keys_df, ["key"], how, spread_by="piece")
        for how in ("left_anti", "left_semi")
    )
    offsets_per_part = -(-num_offsets // _PARTS_PER_SPLIT)
    parts_df = materialize_temp(_split_pieces(skewed_df, window_size, offsets_per_part))
    part_repeats_df = materialize_temp(
        _find_repeated_offsets(
            parts_df, window_size, offsets_per_part, group_pieces, materialize_temp
        )
    )
    skewed_repeats_df = skew_join(
        parts_df.select(*_PIECE_KEYS, "whole"),
        part_repeats_df,
        _PIECE_KEYS,
        spread_by="whole",
    )
    return _search_piece_groups(non_skewed_df, window_size).union(
        skewed_repeats_df.select("whole.*", "first", "last")
    )


def _split_pieces(
    pieces_df: DataFrame, window_size: int, offsets_per_part: int
) -> DataFrame:
    """Split pieces at multiples of ``offsets_per_part``, rekeying on the bytes common to all windows in each range."""
    range_ids = explode(
        sequence(
            integer_divide("low", offsets_per_part),
            integer_divide("high", offsets_per_part),
        )
    )
    range_low = (col("range") * offsets_per_part).cast("int")
    range_high = range_low + (offsets_per_part - 1)
    low = greatest("low", range_low)
    high = least("high", range_high)

    def slice_content(start_offset: Column, end_offset: Column) -> Column:
        return substr(
            "content",
            col("high") - start_offset + 1,
            start_offset - end_offset + window_size,
        )

    parts_df = pieces_df.withColumn("range", range_ids).select(
        struct(*_PIECE_KEYS).alias("whole"),
        xxhash64("key", "range", slice_content(range_low, range_high)).alias("key"),
        slice_content(high, low).alias("content"),
        low.alias("low"),
        high.alias("high"),
        "copies",
    )
    return _with_piece_hash(parts_df)


def _search_piece_groups(distinct_df: DataFrame, window_size: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, group_offsets in rebatch_by_group(batches, ["key"]):
            repeat_mask = np.pad(
                _find_repeated_windows(pieces, np.diff(group_offsets), window_size),
                ((0, 0), (1, 1)),
            )
            piece_indices, edges = np.nonzero(repeat_mask[:, 1:] != repeat_mask[:, :-1])
            offset_ranges = {
                "first": edges[::2].astype(np.int32),
                "last": edges[1::2].astype(np.int32) - 1,
            }
            yield pa.record_batch(
                {name: pieces[name].take(piece_indices[::2]) for name in _PIECE_KEYS}
                | offset_ranges
            )

    partitioned_df = repartition_for_compute(distinct_df, "key").sortWithinPartitions(
        "key"
    )
    return partitioned_df.mapInArrow(
        search_partition, "key long, piece long, first int, last int"
    )


def _find_repeated_windows(
    pieces: pa.RecordBatch, group_sizes: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a (piece, offset) mask of windows that also occur in a copy of the piece or another piece of its group."""
    content = Texts.of(pieces["content"])
    lows = pieces["low"].to_numpy()
    highs = pieces["high"].to_numpy()
    anchors = content.offsets[:-1] + highs
    offsets = np.arange(highs.max() + 1)[:, None]
    has_window = (lows <= offsets) & (offsets <= highs)
    is_repeated = has_window & (pieces["copies"].to_numpy() > 1)

    candidates = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    candidate_group_sizes = group_sizes[group_sizes > 1]
    reversed_data = content.data[::-1].copy()
    forward_order, forward_lcp = sort_suffixes(
        content.data,
        anchors[candidates],
        window_size - lows[candidates],
        candidate_group_sizes,
    )
    backward_order, backward_lcp = sort_suffixes(
        reversed_data,
        len(reversed_data) - anchors[candidates],
        highs[candidates],
        candidate_group_sizes,
    )
    forward_ranks = np.argsort(forward_order)
    backward_ranks = np.argsort(backward_order)
    for offset in range(len(offsets)):
        # Suffixes with a common prefix are contiguous in sorted order, so a pair of run ids identifies a window.
        active = np.flatnonzero(has_window[offset, candidates])
        forward_run_ids = np.cumsum(forward_lcp < window_size - offset)
        backward_run_ids = np.cumsum(backward_lcp < offset)
        window_ids = (
            forward_run_ids[forward_ranks[active]] * (len(candidates) + 1)
            + backward_run_ids[backward_ranks[active]]
        )
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        is_repeated[offset, candidates[active[counts[inverse] > 1]]] = True
    return is_repeated.T


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested inside another."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand each byte span outwards to the nearest UTF-8 character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = [
            position + direction * step for step in range(_MAX_UTF8_CHAR_BYTES)
        ]
        continuation_flags = [
            substr(text, pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))
            for pos in candidates
        ]
        return coalesce(
            *(
                when(~is_continuation, pos)
                for is_continuation, pos in zip(continuation_flags, candidates)
            ),
            position,
        )

    def expand_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return transform(spans, expand_span)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted ``spans``. Casting to string and back is lossless, even for invalid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(text, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
