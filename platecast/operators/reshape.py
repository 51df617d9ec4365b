"""Helpers to union and unpivot DataFrames and to chain transforms."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

NamedTransforms = Mapping[str, Callable[[DataFrame], DataFrame]]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``label`` column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in dfs.items()
    )


def explode_by_label(
    label: str, labels: Sequence, /, **columns: Sequence[Column | str]
) -> Column:
    """Build a generator expression with one row per label; each keyword column takes the value at that label's index."""

    def build_struct(index: int) -> Column:
        values = {name: sources[index] for name, sources in columns.items()}
        fields = (
            (col(value) if isinstance(value, str) else value).alias(name)
            for name, value in values.items()
        )
        return struct(lit(labels[index]).alias(label), *fields)

    return inline(array(*map(build_struct, range(len(labels)))))


def apply_transforms(df: DataFrame, transforms: NamedTransforms | None) -> DataFrame:
    """Apply named transforms in order. The names are used to label a run."""
    return reduce(
        lambda acc, transform: acc.transform(transform), (transforms or {}).values(), df
    )
