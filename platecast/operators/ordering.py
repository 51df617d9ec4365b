"""Row numbering, running totals and top-k selection that never shuffle an entire group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from platecast.functions.arrays import array_literal
from platecast.operators.joins import skew_join
from platecast.sources.storage import materialize


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index, restarting for each non-null ``within`` group. ``order_by`` must be a total order.

    A window would sort each group in a single task. Instead, rows are range-partitioned, sorted and numbered within
    each partition, then offset by the sizes of the preceding partitions; only those sizes are collected. The sorted
    table is materialized first, so the indices cannot change when a task is retried.
    """
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_ids = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = rows_before - first_id
        rows_before += size
    indexed = with_ids.withColumn(
        output_col, col(output_col) + get(array_literal(offsets, "bigint"), "_range")
    )
    if within:
        group_starts = indexed.groupBy(*within).agg(F.min(output_col).alias("_start"))
        indexed = skew_join(
            indexed, group_starts, within, spread_by=output_col
        ).withColumn(output_col, col(output_col) - col("_start"))
    return indexed.select(*df.columns, output_col)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``weight`` per group, excluding the current row. ``order_by`` must be a total order.

    The table is range-partitioned evenly. A row's total is its group's sum over the preceding partitions plus a
    running sum within its own, so no window is larger than one partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    window_keys = [*group_by, "_range"]
    totals = partitioned.groupBy(*window_keys).agg(F.sum(weight).alias(output_col))
    offsets = totals.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(*group_by).orderBy("_range"))
        - col(output_col),
    )
    local_sum = (
        F.sum(weight).over(Window.partitionBy(*window_keys).orderBy(*order_by)) - weight
    )
    return (
        partitioned.join(offsets, window_keys)
        .withColumn(output_col, col(output_col) + local_sum)
        .drop("_range")
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Filtering directly on the row number lets Spark keep only ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def first_non_null(value: Column, order_by: Sequence[str]) -> Column:
    """Aggregate to the first non-null value by ``order_by``. Separate calls may take values from different rows."""
    return min_by(value, when(value.isNotNull(), struct(*order_by)))


def collect_ordered(value: Column, order_by: str = "position") -> Column:
    """Aggregate the non-null values into an array sorted by ``order_by``.

    Use only for groups of bounded size, such as the words of one text.
    """
    return sort_array(
        collect_list(when(value.isNotNull(), struct(order_by, value.alias("value"))))
    )["value"]


def with_next_value(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the next row in the group, like ``lead``, but drop the last row of each group."""
    indexed = with_row_index(df, [group_by, *order_by], "_position")
    next_rows = indexed.select(
        group_by,
        (col("_position") - 1).alias("_position"),
        col(value_col).alias(output_col),
    )
    return indexed.join(next_rows, [group_by, "_position"]).drop("_position")
