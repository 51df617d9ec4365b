"""Column profiling: summary tables for histograms, density plots and box plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from platecast.functions.numbers import equal_width_bin, coalesce_zero
from platecast.operators.bounded import create_small_table
from platecast.operators.reshape import explode_by_label

# 2**14 HyperLogLog buckets keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame, stage_conditions: Mapping[str, Column]) -> DataFrame:
    """Compute the data type, row count, non-null count and approximate distinct count of every column in one pass.

    ``stage_conditions`` maps each stage name, such as before or after a filter, to the predicate that selects its rows.
    """

    def build_profile(
        stage: str, condition: Column, name: str, data_type: str
    ) -> Column:
        value_hash = when(condition & col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(condition).alias("n_rows"),
            count_if(condition & col(name).isNotNull()).alias("n_filled"),
            hll_sketch_estimate(hll_sketch_agg(value_hash, _SKETCH_BITS)).alias(
                "n_distinct"
            ),
        )

    profiles = [
        build_profile(*stage, *column)
        for stage in stage_conditions.items()
        for column in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_null: bool = True
) -> DataFrame:
    """Count each ``value`` of each ``variable`` and compute its ``share`` of that variable's total count."""
    values = df.select(
        explode_by_label(
            "variable", columns, value=[col(name).cast("string") for name in columns]
        )
    )
    counts = (
        (values if keep_null else values.dropna())
        .groupBy("variable", "value")
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy("variable").agg(F.sum("n").alias("total"))
    # Safe to broadcast: the totals have one row per requested column.
    joined = counts.join(broadcast(totals), "variable")
    return joined.select(
        "variable", "value", "n", (col("n") / col("total")).alias("share")
    )


def column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the (min, max) of each column, or (0, 0) for a column with no non-null values."""
    bounds = df.agg(*(array(F.min(name), F.max(name)) for name in columns)).first()
    return {
        name: (float(low or 0), float(high or 0))
        for name, (low, high) in zip(columns, bounds)
    }


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 100) -> DataFrame:
    """Count rows in equal-width bins over each column's range, including empty bins. Scans ``df`` twice."""
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in column_ranges(df, columns).items()
    }
    bin_indices = [
        equal_width_bin(col(name), *ranges[name], num_bins) for name in columns
    ]
    counts = (
        df.select(explode_by_label("variable", columns, bin=bin_indices))
        .groupBy("variable", "bin")
        .count()
    )
    edges = [
        (
            name,
            index,
            low + index * (high - low) / num_bins,
            low + (index + 1) * (high - low) / num_bins,
        )
        for name, (low, high) in ranges.items()
        for index in range(num_bins)
    ]
    bins_df = create_small_table(
        df.sparkSession,
        edges,
        "variable string, bin int, bin_low double, bin_high double",
    )
    return bins_df.join(counts, ["variable", "bin"], "left").select(
        *bins_df.columns, coalesce_zero("count").alias("n")
    )


def histograms_2d(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram for every feature-target pair, omitting empty cells. Scans ``df`` twice."""
    ranges = column_ranges(df, [*features, *targets])

    def bin_columns(names: Sequence[str]) -> list[Column]:
        return [equal_width_bin(col(name), *ranges[name], num_bins) for name in names]

    by_target = df.select(
        *features, explode_by_label("target", targets, target_bin=bin_columns(targets))
    )
    cells = by_target.select(
        "target",
        "target_bin",
        explode_by_label("feature", features, feature_bin=bin_columns(features)),
    )
    return (
        cells.dropna()
        .groupBy("feature", "target", "feature_bin", "target_bin")
        .agg(count("*").alias("n"))
    )


def describe_by_group(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact quartiles of an integer column per group.

    Rows are pre-aggregated by value, so a group's cost scales with its distinct values rather than its row count.
    """
    frequencies = df.groupBy(*group_by, value_col).agg(count("*").alias("_n"))
    decimal_value = col(value_col).cast("decimal(10, 0)")
    n = col("n")
    total = col("_sum")
    sum_squares = col("_squares")
    summaries = frequencies.groupBy(*group_by).agg(
        F.sum("_n").alias("n"),
        F.sum(decimal_value * col("_n")).alias("_sum"),
        F.sum(decimal_value * decimal_value * col("_n")).alias("_squares"),
        percentile(value_col, [0.25, 0.5, 0.75], col("_n")).alias("_quartiles"),
    )
    return summaries.select(
        *group_by,
        "n",
        (total.cast("double") / n).alias("mean"),
        sqrt(
            try_divide((n * sum_squares - total * total).cast("double") / n, n - 1)
        ).alias("sd"),
        *(
            col("_quartiles")[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
    )


def fill_missing_dates(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a zero-filled row for each date missing between the first and last dates of a daily table."""
    date_spine = daily_df.agg(
        sequence(F.min(date_col), F.max(date_col)).alias("days")
    ).select(explode("days").alias(date_col))
    return date_spine.join(daily_df, date_col, "left").fillna(0)
