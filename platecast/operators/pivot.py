"""Pivot ranked records into fixed-width rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    median,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from platecast.functions.arrays import array_literal, evaluate_once
from platecast.operators.ordering import top_k_per_group
from platecast.operators.quantiles import exact_group_medians

FILL_STRATEGIES = ("none", "zero", "mean", "median", "interpolate")


def side_by_side(
    columns: Sequence[str], depth: int, rank_col: str = "recency_rank"
) -> list[Column]:
    """Build aggregates that pivot ``columns`` over ranks 0 to ``depth - 1``, named ``<column>_<rank>``."""
    return [
        F.max(when(col(rank_col) == position, col(name))).alias(f"{name}_{position}")
        for position in range(depth)
        for name in columns
    ]


def pivot_ranks(
    ranked_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    depth: int,
    fill_strategies: Mapping[str, str],
    rank_col: str = "recency_rank",
) -> DataFrame:
    """Pivot ``value`` over ranks 0 to ``depth - 1`` into one array column per entry of ``fill_strategies``.

    Each entry maps an output column to one of :data:`FILL_STRATEGIES`. Nulls and ranks past the last row count as
    missing. They are imputed from the group's values at *all* ranks, but only ``depth`` values per group are collected;
    the rest contribute through aggregates. The median's aggregation buffer grows with the number of distinct values,
    so this suits low-cardinality data such as ratings and counts.
    ``n_ranks`` is the group's row count and ``n_values`` its non-null value count.
    """
    ranked_value = _ranked_value_struct(value, rank_col)
    overflow_rank = when(value.isNotNull() & (col(rank_col) >= depth), col(rank_col))
    aggregated = ranked_df.groupBy(*keys).agg(
        *_fill_statistics(value),
        sort_array(collect_list(when(col(rank_col) < depth, ranked_value))).alias(
            "_head"
        ),
        min_by(ranked_value, overflow_rank).alias("_beyond"),
    )
    return _arrays(aggregated, keys, depth, fill_strategies)


def pivot_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    depth: int,
    fill_strategies: Mapping[str, str],
    few_values: bool = True,
) -> DataFrame:
    """Pivot unranked rows like :func:`pivot_ranks`.

    Only the first ``depth`` rows of each group are ranked, so interpolation is not supported. For continuous values,
    set ``few_values=False`` to compute medians with a distributed sort.
    """
    if "interpolate" in fill_strategies.values():
        raise ValueError("interpolation needs the ranks of all rows")
    top_rows = top_k_per_group(df, keys, order_by, depth, "_rank").withColumn(
        "_rank", col("_rank") - 1
    )
    top_values = top_rows.groupBy(*keys).agg(
        collect_list(_ranked_value_struct(value, "_rank")).alias("_head")
    )
    aggregated = top_values.join(
        df.groupBy(*keys).agg(*_fill_statistics(value)), list(keys)
    )
    if not few_values and "median" in fill_strategies.values():
        medians = exact_group_medians(df.withColumn("_value", value), keys, "_value")
        aggregated = aggregated.drop("_median").join(
            medians.withColumnRenamed("median", "_median"), list(keys), "left"
        )
    return _arrays(aggregated, keys, depth, fill_strategies)


def _ranked_value_struct(value: Column, rank_col: str) -> Column:
    return when(
        value.isNotNull(),
        struct(col(rank_col).alias("rank"), value.cast("double").alias("value")),
    )


def _fill_statistics(value: Column) -> list[Column]:
    counts = [count("*").alias("n_ranks"), count(value).alias("n_values")]
    return [*counts, avg(value).alias("_mean"), median(value).alias("_median")]


def _arrays(
    aggregated: DataFrame,
    keys: Sequence[str],
    depth: int,
    fill_strategies: Mapping[str, str],
) -> DataFrame:
    positions = array_literal(range(depth), "int")
    slots = evaluate_once(
        map_from_entries("_head"),
        lambda by_rank: transform(positions, lambda rank: by_rank[rank]),
    )
    filled = (
        _fill_slots(slots, strategy).alias(name)
        for name, strategy in fill_strategies.items()
    )
    return aggregated.select(*keys, "n_ranks", "n_values", *filled)


def _fill_slots(slots: Column, strategy: str) -> Column:
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"unknown fill {strategy!r}; choose from {', '.join(FILL_STRATEGIES)}"
        )
    if strategy == "none":
        return slots
    if strategy == "zero":
        return transform(slots, lambda value: coalesce(value, lit(0.0)))

    def impute(value: Column, position: Column) -> Column:
        return coalesce(
            value,
            (
                _interpolate_at(position)
                if strategy == "interpolate"
                else col(f"_{strategy}")
            ),
        )

    return when(col("n_values") > 0, transform(slots, impute))


def _interpolate_at(position: Column) -> Column:
    """Interpolate linearly between the nearest values. Trailing gaps are forward-filled; leading gaps stay null."""
    before = try_element_at(
        F.filter("_head", lambda entry: entry["rank"] < position), lit(-1)
    )
    after = coalesce(
        get(F.filter("_head", lambda entry: entry["rank"] > position), 0), "_beyond"
    )

    def interpolate(endpoints: Column) -> Column:
        start = endpoints["before"]
        end = endpoints["after"]
        delta = (
            (end["value"] - start["value"])
            * (position - start["rank"])
            / (end["rank"] - start["rank"])
        )
        return start["value"] + coalesce(delta, lit(0.0))

    return evaluate_once(
        struct(before.alias("before"), after.alias("after")), interpolate
    )
