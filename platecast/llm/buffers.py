"""NumPy views of the text and vector columns in an Arrow batch."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit multiplier: the fractional part of the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_run_positions(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths to the position of each element within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_within_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each run in place and return the values."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    return values


@dataclass(frozen=True)
class HashedWords:
    """Byte lengths and hashes of the words in a batch of texts; ``offsets`` delimits the words of each text."""

    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Byte strings stored as one contiguous buffer plus offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs where ``mask`` is true. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> HashedWords:
        """Hash non-empty byte ranges in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        chunk_counts = (ends - starts + 7) >> 3
        chunk_starts = np.repeat(starts, chunk_counts) + (
            counts_to_run_positions(chunk_counts) << 3
        )
        remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        chunks = uint64_windows[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(splitmix64(chunks + remaining_bytes * GOLDEN_GAMMA))
        )
        return HashedWords(
            ends - starts,
            np.diff(prefix_sums[counts_to_offsets(chunk_counts)]),
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> HashedWords:
        """Tokenise on ASCII whitespace and hash each word."""
        return self.hashed(
            *self.runs((self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09))
        )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches, yielding each batch with its group offsets."""
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = find_run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
        pending_group = rows.slice(offsets[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def lists_to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert a list column to a matrix, right-padding short lists with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(column), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrix
