"""Pack document pieces into sequences using best-two-fit bin packing (Friesen and Langston 1991)."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platecast.llm.buffers import counts_to_offsets
from platecast.llm.steps import restore_original_columns, stored_steps
from platecast.operators.ordering import with_row_index
from platecast.sources.storage import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    tie_break: Sequence[Column | str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that no sequence exceeds ``capacity`` tokens.

    Each sequence is filled greedily, longest piece first. Its shortest piece is then replaced by two unpacked pieces if
    they leave less free space. This depends only on lengths, so the whole corpus is planned at once from a ``length``
    histogram with ``capacity`` entries, regardless of the number of pieces. Pieces of equal length are assigned in
    order of a hash of ``tie_break``, which separates adjacent pieces and makes the result deterministic.

    A piece whose length is null, non-positive or above the capacity gets a null placement. Duplicate rows are placed
    separately. All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input produces no rows.
    """
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    keyed_pieces = pieces.select(
        struct("*"), valid_length, xxhash64(*tie_break), monotonically_increasing_id()
    )
    with stored_steps(pieces.sparkSession):
        materialized_pieces = materialize(
            keyed_pieces.toDF("original", "length", "order", "row")
        )
        valid_pieces = materialized_pieces.select("length", "order", "row").dropna()
        ranked_pieces = with_row_index(valid_pieces, valid_pieces.columns)
        length_counts = np.zeros(capacity + 1, np.int64)
        for size, count in valid_pieces.groupBy("length").count().collect():
            length_counts[size] = count

    placements = ranked_pieces.select(
        "row", _build_placement_column(length_counts).alias("place")
    )
    packed = materialized_pieces.join(placements, "row", "left")
    return restore_original_columns(
        packed, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[n]`` items of each size n into bins of size ``len(counts) - 1``.

    Yields each packing pattern (item counts by size) and the number of consecutive bins that use it before one of its
    sizes runs out.
    """
    remaining_counts = counts.copy()
    while remaining_counts.any():
        pattern, free_space = Counter(), len(counts) - 1
        while len(
            candidate_sizes := np.flatnonzero(remaining_counts[: free_space + 1])
        ):
            size = int(candidate_sizes[-1])
            pattern[size] = int(min(remaining_counts[size], free_space // size))
            remaining_counts[size] -= pattern[size]
            free_space -= size * pattern[size]
        min_size = min(pattern)
        pair = (
            _find_best_fit_pair(remaining_counts, free_space + min_size)
            if free_space and pattern.total() > 1
            else ()
        )
        for size, count in pattern.items():
            remaining_counts[size] += count
        if sum(pair) > min_size:
            pattern = pattern - Counter([min_size]) + Counter(pair)
        num_bins = int(
            min(remaining_counts[size] // count for size, count in pattern.items())
        )
        for size, count in pattern.items():
            remaining_counts[size] -= num_bins * count
        yield pattern, num_bins


def _find_best_fit_pair(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Return the two item sizes with the largest sum that fits in ``free_space``, or an empty tuple if no pair fits."""
    sizes = np.repeat(
        np.arange(free_space), np.minimum(remaining_counts[:free_space], 2)
    )
    partner_indices = (
        np.minimum(
            np.searchsorted(sizes, free_space - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    pair_sums = np.where(partner_indices >= 0, sizes + sizes[partner_indices], 0)
    if not pair_sums.any():
        return ()
    return int(sizes[pair_sums.argmax()]), int(
        sizes[partner_indices[pair_sums.argmax()]]
    )


def _build_placement_column(counts: np.ndarray) -> Column:
    """Build a column that maps a piece's ``position`` in length order to its ``sequence_id`` and ``offset``.

    A run covers the pieces of one length across consecutive bins with the same packing pattern.
    """
    runs, first_bin = [], 0
    for pattern, num_bins in best_two_fit(counts):
        offset = 0
        for size, count in sorted(pattern.items(), reverse=True):
            runs.append((size, first_bin, num_bins, count, offset))
            offset += size * count
        first_bin += num_bins
    sizes, first_bins, num_bins, items_per_bin, offsets = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = counts_to_offsets(num_bins * items_per_bin)

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(positions: pa.Array) -> pa.Array:
        run_index = np.searchsorted(run_starts, positions.to_numpy(), "right") - 1
        bin_index, item_index = np.divmod(
            positions.to_numpy() - run_starts[run_index], items_per_bin[run_index]
        )
        columns = [
            first_bins[run_index] + bin_index,
            offsets[run_index] + item_index * sizes[run_index],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_placement("position")
