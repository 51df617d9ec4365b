"""Shard rows along a Hilbert curve over several columns, so that a filter on any of them skips most files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    grouping_id,
    lit,
    struct,
    when,
)

from platecast.llm.steps import integer_divide, restore_original_columns, stored_steps
from platecast.operators.batches import dense
from platecast.operators.ordering import with_row_index, with_running_total


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    *,
    tie_break: Sequence[Column | str] = (),
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Each of the ``dimensions``, of any primitive type, is quantised into ``2 ** bits`` equal-frequency cells over all
    rows. Rows are sorted by the Hilbert index of their cell, then by ``tie_break``, and split into ``num_shards``
    contiguous ranges whose row counts differ by at most one. The sort is range-partitioned, so a heavily skewed value
    is split like any other.

    Nulls sort first in each dimension. Rows that tie on every sort key get consecutive slots. With fewer rows than
    shards some shards stay empty, and empty input returns no rows. All input columns are preserved, except that the
    three added columns replace any of the same name. Input columns are shuffled with the sort regardless of their size,
    so drop unneeded ones first.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need at least one shard, and from 1 to 63 bits over all dimensions"
        )
    dim_cols = [f"dimension_{i}" for i in range(len(dimensions))]
    tie_cols = [f"tie_{i}" for i in range(len(tie_break))]
    packed_df = df.select(struct("*"), *dimensions, *tie_break).toDF(
        "original", *dim_cols, *tie_cols
    )
    row_count = max(packed_df.count(), 1)

    @arrow_udf("long")
    def curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(dense(cells), bits))

    with stored_steps(df.sparkSession):
        cells = array(*_cells(packed_df, dim_cols, row_count, bits))
        sorted_df = with_row_index(
            packed_df.select("original", *tie_cols, curve_index(cells).alias("index")),
            ["index", *tie_cols],
        )
    shard = integer_divide(col("position") * num_shards, row_count)
    slot = col("position") - integer_divide(
        shard * row_count + (num_shards - 1), num_shards
    )
    return restore_original_columns(
        sorted_df, curve_index=col("index"), shard=shard.cast("int"), slot=slot
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet partitioned by shard, in files with narrow min/max column statistics.

    The output of :func:`assign_hilbert_shards` is already range-partitioned along the curve, so no shuffle is needed.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits`` (Skilling 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so each bit is decoded by XOR with the previous output bit.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _cells(
    df: DataFrame, dim_cols: Sequence[str], row_count: int, bits: int
) -> list[Column]:
    """Return one expression per dimension that maps a value to its quantile cell, based on the value's midrank.

    Only each cell's lower bound is collected to the driver; rows are assigned by binary search over those bounds.
    """
    counts_df = df.groupingSets([[name] for name in dim_cols], *dim_cols)
    counts_df = counts_df.agg(
        grouping_id().alias("dimension"), count("*").alias("rows")
    )
    ranked_df = with_running_total(
        counts_df, ["dimension"], dim_cols, col("rows"), "before"
    )
    midrank_cell = integer_divide(
        (2 * col("before") + col("rows")) * (1 << (bits - 1)), row_count
    )
    lower_bounds = (
        ranked_df.groupBy(midrank_cell.alias("cell"))
        .agg(*(F.min(name).alias(name) for name in dim_cols))
        .collect()
    )

    def build_search_expr(name: str, cell_bounds: list[tuple]) -> Column:
        if len(cell_bounds) == 1:
            return lit(cell_bounds[0][0])
        mid = len(cell_bounds) // 2
        bound = lit(cell_bounds[mid][1]).cast(df.schema[name].dataType)
        return when(
            col(name) >= bound, build_search_expr(name, cell_bounds[mid:])
        ).otherwise(build_search_expr(name, cell_bounds[:mid]))

    return [
        build_search_expr(
            name,
            [
                (0, None),
                *sorted(
                    (row.cell, row[name])
                    for row in lower_bounds
                    if row[name] is not None
                ),
            ],
        )
        for name in dim_cols
    ]
