"""NumPy views of Arrow batches, with helpers for mapping rows and aggregating them into statistics."""

import itertools
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

State = TypeVar("State")

# Limits on the number and total size of partial states merged in a single step.
FAN_IN = 16
_MAX_MERGE_BYTES = 256 << 20

_ENTRIES_PER_STEP = 1 << 14
_SPARSE_VECTOR_TYPE = 0
_NORMAL_APPROX_MIN_MEAN = 64


def dense(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. Null elements become NaN."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def filter_list_elements(
    lists: pa.Array, elements: pa.Array, mask: pa.Array | np.ndarray
) -> pa.ListArray:
    """Replace the flattened values of ``lists`` with ``elements``, keeping only those selected by ``mask``."""
    offsets = lists.offsets.to_numpy()
    prefix_counts = np.append(0, np.cumsum(np.asarray(mask))).astype(np.int32)
    return pa.ListArray.from_arrays(
        prefix_counts[offsets - offsets[0]], elements.filter(mask)
    )


def uniform(keys: np.ndarray, num_draws: int, seed: int) -> np.ndarray:
    """Draw ``num_draws`` values in (0, 1) per integer key using SplitMix64, so results are the same in any task."""
    streams = (
        np.random.default_rng(seed).integers(0, 2**63, num_draws).astype(np.uint64)
    )
    state = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + streams
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return ((state >> np.uint64(12)) + 0.5) / 2**52


def poisson(keys: np.ndarray, means: np.ndarray, seed: int) -> np.ndarray:
    """Draw a Poisson count per key and mean via :func:`uniform`. Large means use a skew-corrected normal draw."""
    u1, u2 = uniform(keys, 2, seed).T
    normal = np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
    counts = np.round(means + np.sqrt(means) * normal + (normal**2 - 1) / 6)
    rows = np.flatnonzero(means < _NORMAL_APPROX_MIN_MEAN)
    pmf, remaining = np.exp(-means[rows]), u1[rows]
    for count in range(4 * _NORMAL_APPROX_MIN_MEAN):
        counts[rows], active = count, remaining > pmf
        rows = rows[active]
        remaining = (remaining - pmf)[active]
        pmf = pmf[active] * means[rows] / (count + 1)
    return counts


def group_rows_by_length(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small groups of equal-length, non-empty ragged rows as (row indices, matrix of entry indices)."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    unique_lengths, starts = np.unique(lengths[order], return_index=True)
    for length, rows in zip(unique_lengths.tolist(), np.split(order, starts[1:])):
        chunk_size = _ENTRIES_PER_STEP // max(length, 1) + 1
        for start in range(0, len(rows) if length else 0, chunk_size):
            chunk = rows[start : start + chunk_size]
            yield chunk, offsets[chunk, None] - offsets[0] + np.arange(length)


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse matrix rows in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, indices: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
    ) -> "SparseRows":
        """Build from parallel list columns of indices and values."""
        if isinstance(indices, pa.ChunkedArray):
            indices = indices.combine_chunks()
            values = values.combine_chunks()
        offsets = indices.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    @classmethod
    def of_vectors(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build from a column of sparse or dense MLlib vectors."""
        vector_types, _, indices, values = vectors.flatten()
        offsets = values.offsets.to_numpy() - values.offsets[0].as_py()
        col_indices = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
        col_indices[
            np.repeat(vector_types.to_numpy() == _SPARSE_VECTOR_TYPE, np.diff(offsets))
        ] = indices.flatten().to_numpy()
        return cls(offsets, col_indices, values.flatten().to_numpy())

    def lists(self) -> dict[str, pa.ListArray]:
        """Convert to the list columns ``indices`` and ``values``."""
        flat = {
            "indices": self.indices.astype(np.int32),
            "values": self.values.astype(float),
        }
        return {
            name: pa.ListArray.from_arrays(self.offsets, entries)
            for name, entries in flat.items()
        }

    def vectors(self, width: int) -> pa.StructArray:
        """Convert to a column of MLlib sparse vectors."""
        metadata = {
            "type": np.full(len(self), _SPARSE_VECTOR_TYPE, np.int8),
            "size": np.full(len(self), width, np.int32),
        }
        return pa.record_batch(metadata | self.lists()).to_struct_array()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self.row_numbers, self.values**2, len(self))

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Keep only the entries selected by ``mask``."""
        return SparseRows(
            np.append(0, np.cumsum(mask))[self.offsets],
            self.indices[mask],
            self.values[mask],
        )

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Remap column ``j`` to ``column_map[j]``, dropping columns that map to a negative index."""
        new_indices = column_map[self.indices]
        mask = new_indices >= 0
        return SparseRows(
            np.append(0, np.cumsum(mask))[self.offsets],
            new_indices[mask],
            self.values[mask],
        )

    def transposed(self, width: int) -> "SparseRows":
        """Return the transpose, which has ``width`` rows."""
        order = np.argsort(self.indices, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(self.indices, minlength=width)))
        return SparseRows(offsets, self.row_numbers[order], self.values[order])

    def dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix."""
        matrix = np.zeros((len(self), width))
        matrix[self.row_numbers, self.indices] = self.values
        return matrix

    def times(self, matrix: np.ndarray, dtype: type) -> np.ndarray:
        """Multiply by a dense matrix in the given precision."""
        product = np.zeros((len(self), matrix.shape[1]), dtype)
        values = self.values.astype(dtype)
        for rows, entries in group_rows_by_length(self.offsets):
            product[rows] = (
                values[entries][:, None, :] @ matrix[self.indices[entries]]
            )[:, 0]
        return product

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        return self.times(matrix, matrix.dtype)


def map_dense(
    func: Callable[[np.ndarray], np.ndarray],
    column: Column | str,
    element_type: str = "double",
) -> Column:
    """Apply ``func`` to each batch of an array column as a dense matrix, returning an array column."""

    @arrow_udf(f"array<{element_type}>")
    def map_dense_batch(batch: pa.Array) -> pa.Array:
        return as_lists(func(dense(batch)))

    return map_dense_batch(column)


def map_sparse(
    func: Callable[[SparseRows], np.ndarray], element_type: str = "double"
) -> Column:
    """Apply ``func`` to each batch of the ``indices`` and ``values`` columns, returning an array column."""

    @arrow_udf(f"array<{element_type}>")
    def map_sparse_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        return as_lists(func(SparseRows.of(indices, values)))

    return map_sparse_batch("indices", "values")


def combine_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], capacity: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum a task's rows by key before a shuffle (map-side combine), buffering at most ``capacity`` keys between chunks.

    Each chunk holds distinct keys, their counts and their rows. The least frequent keys are evicted when the buffer
    overflows and may be emitted more than once, while frequent keys are emitted once per task.
    """
    buffer = None
    for chunk in chunks:
        if buffer is None:
            chunk = [column.copy() for column in chunk]
        else:
            _, buffer_idx, chunk_idx = np.intersect1d(
                buffer[0], chunk[0], assume_unique=True, return_indices=True
            )
            for totals, increments in zip(buffer[1:], chunk[1:]):
                totals[buffer_idx] += increments[chunk_idx]
            chunk = [
                np.concatenate([buffered, np.delete(new, chunk_idx, axis=0)])
                for buffered, new in zip(buffer, chunk)
            ]
        keys, counts, rows = buffer = chunk
        if len(keys) <= capacity:
            continue
        retained, evicted = np.split(np.argsort(-counts, kind="stable"), [capacity])
        buffer = keys[retained], counts[retained], rows[retained]
        yield keys[evicted], rows[evicted]
    if buffer is not None:
        yield buffer[0], buffer[2]


def add_each(left: tuple, right: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(map(operator.add, left, right))


def fold(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], State],
    merge: Callable[[State, State], State] = add_each,
    state_bytes: int = 1,
) -> State | None:
    """Aggregate all rows, batch by batch, into fixed-size statistics. Return ``None`` for empty input."""
    return fold_tasks(
        df, lambda batches: reduce(merge, map(summarise, batches)), merge, state_bytes
    )


def fold_tasks(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], State],
    merge: Callable[[State, State], State] = add_each,
    state_bytes: int = 1,
) -> State | None:
    """Like :func:`fold`, but ``summarise`` consumes a whole partition, which suits states larger than a batch.

    Each task emits one partial state. With more than :data:`FAN_IN` tasks, or fewer if ``state_bytes`` indicates large
    states, they are merged by tree aggregation on the executors.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        if (first := next(non_empty, None)) is not None:
            yield pa.record_batch(
                {
                    "state": [
                        cloudpickle.dumps(
                            summarise(itertools.chain([first], non_empty))
                        )
                    ]
                }
            )

    def merge_nullable(left: State | None, right: State | None) -> State | None:
        return right if left is None else left if right is None else merge(left, right)

    partials = df.mapInArrow(fold_partition, "state binary")
    num_partitions = partials.rdd.getNumPartitions()
    fan_in = min(max(_MAX_MERGE_BYTES // state_bytes, 2), FAN_IN)
    if num_partitions <= fan_in:
        return reduce(
            merge_nullable,
            (pickle.loads(state.as_buffer()) for state in partials.toArrow()["state"]),
            None,
        )
    states = partials.rdd.map(lambda row: pickle.loads(row.state))
    return states.treeAggregate(
        None,
        merge_nullable,
        merge_nullable,
        depth=math.ceil(math.log(num_partitions, fan_in)),
    )


def fold_sparse(
    df: DataFrame, summarise: Callable[[SparseRows], State], **options
) -> State | None:
    """Apply :func:`fold` to the ``indices`` and ``values`` columns."""
    return fold(
        df.select("indices", "values"),
        lambda batch: summarise(SparseRows.of(*batch.columns)),
        **options,
    )
