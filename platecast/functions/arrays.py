"""Column expressions for arrays and maps."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_repeat,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_values,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal, sending the values to the JVM in a single call regardless of length."""
    items = values.tolist() if hasattr(values, "tolist") else list(values)
    return from_json(lit(json.dumps(items)), f"array<{element_type}>")


def to_double_array(columns: Iterable[Column | str]) -> Column:
    """Numeric or boolean columns side by side as one ``array<double>``."""
    elements = (
        expr(f"double(`{col}`)") if isinstance(col, str) else col.cast("double")
        for col in columns
    )
    return F.array(*elements).cast("array<double>")


def zeros_array(length: int, element_type: str = "double") -> Column:
    """Return an array of ``length`` zeros."""
    return array_repeat(lit(0).cast(element_type), length)


def coalesce_empty_array(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def pad_array(array: Column | str, length: int, fill_value: object = None) -> Column:
    """Truncate or right-pad an array to ``length`` using ``fill_value``. A null array is treated as empty."""
    return F.slice(
        concat(coalesce_empty_array(array), array_repeat(lit(fill_value), length)),
        1,
        length,
    )


def array_sum(array: Column | str) -> Column:
    """Sum the elements of an array in double precision."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def l2_norm(array: Column | str) -> Column:
    """Compute the L2 norm of an array."""
    return sqrt(dot_product(array, array))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines an expression into the lambdas that reference it, even from an earlier ``select``, and would
    otherwise re-evaluate it for every element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def scale_array(array: Column | str, factor: float) -> Column:
    """Multiply every element by ``factor``."""
    return transform(array, lambda x: x * factor)


def unit_length(array: Column | str) -> Column:
    """L2-normalise an array, which must be either empty or non-zero."""
    return evaluate_once(
        l2_norm(array), lambda norm: transform(array, lambda x: x / norm)
    )


def commonest(array: Column) -> Column:
    """Return the mode of a short array, breaking ties by lowest value, or null if the array is empty."""

    def frequency_sort_key(value: Column) -> Column:
        return struct(
            -size(F.filter(array, lambda x: x == value)), value.alias("value")
        )

    return array_min(transform(array, frequency_sort_key))["value"]


def sum_map_values(counts: Column | str) -> Column:
    """Sum a map's non-null values. Returns 0 for an empty map and null for a null map."""
    return aggregate(
        array_compact(map_values(counts)), lit(0).cast("long"), lambda acc, x: acc + x
    )
