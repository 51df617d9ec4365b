"""Numeric column expressions shared by features and scores."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, floor, lit, rint, try_divide, when

_MAX_COUNT = 2**31 - 1


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def divide_or_zero(numerator: Column, denominator: Column | float) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce_zero(try_divide(numerator, lit(denominator)))


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, values)


def weighted_sum(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the row-wise weighted sum of the columns."""
    if len(values) != len(weights):
        raise ValueError(
            f"expected {len(values)} weights, one per column, but got {len(weights)}"
        )
    return total(value * float(weight) for value, weight in zip(values, weights))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def as_count(prediction: Column) -> Column:
    """Convert a prediction to a count, clipped to the non-negative ``int`` range and rounded half to even."""
    return when(prediction > _MAX_COUNT, _MAX_COUNT).otherwise(
        rint(clip_at_zero(prediction)).cast("int")
    )


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the value's index among ``num_bins`` equal-width bins on ``[low, high]``; ``high`` is in the last bin."""
    if high == low:
        return when(value.isNotNull(), 0)
    # The epsilon stops floating-point error from putting a value on a bin edge into the lower bin.
    bin_index = floor(num_bins * (value.cast("double") - low) / (high - low) + 1e-9)
    return when(bin_index >= num_bins, num_bins - 1).otherwise(bin_index).cast("int")


@dataclass(frozen=True)
class FixedBins:
    """Right-closed bins with edges at ``low``, ``low + width`` and so on, strictly below ``high``.

    Values at or below ``low`` or above the last edge map to -1. Reuse the instance to bin new data with the same edges.
    """

    low: float
    high: float
    width: float

    def code(self, value: Column) -> Column:
        """Return the zero-based bin index of the value, preserving nulls."""
        bin_index = ceil((value - self.low) / self.width) - 1
        in_range = (value > self.low) & (
            self.low + (bin_index + 1) * self.width < self.high
        )
        return when(in_range, bin_index).when(value.isNotNull(), -1).cast("int")
