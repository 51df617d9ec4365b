"""Exact medians for columns with more distinct values than fit in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from platecast.sources.storage import materialize

VALUES_PER_TASK = 200_000
_SKETCH_ACCURACY = 10_000


def exact_medians(
    df: DataFrame, columns: Sequence[str], values_per_task: int = VALUES_PER_TASK
) -> dict[str, float | None]:
    """Return the exact median of each column, ignoring nulls and averaging the two middle values for even counts.

    Spark's ``median`` collects every distinct value in one task. Clamping a column to any interval that contains its
    middle values leaves the median unchanged, so quantile sketches first narrow that interval, by about 1000x per
    pass, until it contains at most ``values_per_task`` values. The DataFrame is scanned multiple times.
    """
    bounds_by_column = {}
    oversized_columns = list(columns) if df.count() > values_per_task else []
    while oversized_columns:
        intervals = {
            name: bounds_by_column.get(name, (-math.inf, math.inf))
            for name in oversized_columns
        }
        counts = df.agg(
            *(
                _interval_counts(col(name), *bounds).alias(name)
                for name, bounds in intervals.items()
            )
        ).first()
        oversized_columns = [
            name for name in oversized_columns if counts[name].inside > values_per_task
        ]
        if oversized_columns:
            narrowed = df.agg(
                *(
                    _narrow_interval(col(name), *intervals[name], *counts[name])
                    for name in oversized_columns
                )
            )
            bounds_by_column.update(zip(oversized_columns, narrowed.first()))
    clamped = df.withColumns(
        {name: _clamp(col(name), *bounds) for name, bounds in bounds_by_column.items()}
    )
    return dict(
        zip(
            columns,
            clamped.selectExpr(*(f"median(`{name}`)" for name in columns)).first(),
        )
    )


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | None], default: float | None = None
) -> DataFrame:
    """Cast the columns to double and impute nulls with their fitted values, falling back to ``default``."""
    return df.withColumns(
        {
            name: coalesce(
                col(name).cast("double"),
                lit(default if fill_value is None else fill_value),
            )
            for name, fill_value in fill_values.items()
        }
    )


def exact_group_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group, for groups of any size.

    Value counts are range-partitioned. The per-partition totals identify which partition contains each group's
    median, and only that partition is searched.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_n"))
    )
    partitioned = materialize(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    n = col("_n")
    n_before = col("_before")
    group_window = Window.partitionBy(*group_cols)
    contains_median = col("_total").between(2 * n_before, 2 * (n_before + n))

    ranges = partitioned.groupBy(*group_cols, "_range").agg(F.sum(n).alias("_n"))
    ranges = ranges.withColumns(
        {
            "_total": F.sum(n).over(group_window),
            "_before": F.sum(n).over(group_window.orderBy("_range")) - n,
        }
    )
    candidates = partitioned.join(
        ranges.where(contains_median).drop("_n"), [*group_cols, "_range"]
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    middle_values = candidates.withColumn(
        "_before", n_before + F.sum(n).over(range_window) - n
    ).where(contains_median)
    return middle_values.groupBy(*group_cols).agg(avg(value_col).alias("median"))


def _interval_counts(value: Column, low: float, high: float) -> Column:
    n_inside = count_if((value > low) & (value < high))
    return struct(
        count(value).alias("n"),
        count_if(value <= low).alias("below"),
        n_inside.alias("inside"),
    )


def _narrow_interval(
    value: Column, low: float, high: float, n: int, n_below: int, n_inside: int
) -> Column:
    """Build an aggregate for a tighter interval containing both middle values, allowing for the sketch's rank error."""
    median_quantile = min(max((n / 2 - n_below) / n_inside, 0.0), 1.0)
    margin = 3 / _SKETCH_ACCURACY + 2 / n_inside
    value_in_interval = when((value > low) & (value < high), value.cast("double"))

    def approx_bound(quantile: float, fallback: float) -> Column:
        return (
            percentile_approx(value_in_interval, quantile, _SKETCH_ACCURACY)
            if 0 < quantile < 1
            else lit(fallback)
        )

    return array(
        approx_bound(median_quantile - margin, low),
        approx_bound(median_quantile + margin, high),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)
