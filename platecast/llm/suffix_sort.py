"""Sort suffixes of a buffer using mergesort with logarithmic-time comparisons, and verify the result."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from platecast.llm.buffers import counts_to_run_positions, splitmix64

_VERIFIED_BYTES = 1 << 22


def modular_powers(base: int, length: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** length``, modulo 2 ** 64."""
    return np.cumprod(np.full(length, base, np.uint64))


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts``, truncated to ``lengths`` bytes, within consecutive groups.

    Returns the sort order and the longest common prefix (LCP) array: the number of leading bytes each suffix shares
    with its predecessor, or -1 for the first of a group. Adjacent suffixes are verified byte by byte. If a hash
    collision produced a wrong order, the sort is retried with another base and then without hashing, because some
    strings collide under every base.
    """
    exact_comparator = _SuffixComparator(data, starts, lengths)
    non_first_indices = np.flatnonzero(counts_to_run_positions(group_sizes))
    for attempt in count():
        comparator = (
            _HashedSuffixes.of(exact_comparator, attempt)
            if attempt < 2
            else exact_comparator
        )
        order = _mergesort(comparator, group_sizes)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = exact_comparator.common_extension(previous, current)
        if (
            exact_comparator.signs(previous, current, lcp[non_first_indices]) <= 0
        ).all():
            return order, lcp


@dataclass(frozen=True)
class _SuffixComparator:
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes by direct byte comparison."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        width = int(lcp.max(initial=0)) + 1
        windows = np.lib.stride_tricks.sliding_window_view(
            np.append(self.data, np.zeros(width, np.uint8)), width
        )
        batch_size = _VERIFIED_BYTES // width + 1
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(lcp), batch_size)
        ):
            mismatches = (
                windows[self.starts[left[batch]]] != windows[self.starts[right[batch]]]
            )
            mismatches[:, -1] = True
            lcp[batch] = np.minimum(lcp[batch], mismatches.argmax(axis=1))
        return lcp

    def signs(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Compare pairs by the byte after their common prefix: negative if ``left`` sorts first, 0 if equal."""

        def get_next_byte(suffix: np.ndarray) -> np.ndarray:
            byte = self.data.take(self.starts[suffix] + lcp, mode="clip").astype(
                np.int16
            )
            return np.where(lcp < self.lengths[suffix], byte, -1)

        return get_next_byte(left) - get_next_byte(right)


@dataclass(frozen=True)
class _HashedSuffixes(_SuffixComparator):
    powers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, comparator: _SuffixComparator, seed: int) -> "_HashedSuffixes":
        powers = modular_powers(
            splitmix64(np.array([seed + 1], np.uint64))[0] | np.uint64(1),
            len(comparator.data) + 1,
        )
        return cls(
            comparator.data,
            comparator.starts,
            comparator.lengths,
            powers,
            prefix_hashes(comparator.data, powers),
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes by binary search on their prefix hashes."""
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        left = self.starts[left]
        right = self.starts[right]
        lcp = np.zeros_like(max_lcp)
        left_scale = self.powers[right]
        right_scale = self.powers[left]
        start_hash_diff = (
            self.hashes[left] * left_scale - self.hashes[right] * right_scale
        )
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            is_match = (
                self.hashes[left + candidate_lcp] * left_scale
                - self.hashes[right + candidate_lcp] * right_scale
                == start_hash_diff
            )
            lcp = np.where(is_match, candidate_lcp, lcp)
        return lcp


def _mergesort(comparator: _SuffixComparator, group_sizes: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once, ranking each suffix in its sibling run by binary search."""
    positions = counts_to_run_positions(group_sizes)
    sizes = np.repeat(group_sizes, group_sizes)
    order, width = np.arange(len(positions)), 1
    while width < group_sizes.max(initial=0):
        sibling_offset = (positions // width ^ 1) * width
        merge_indices = np.flatnonzero(sibling_offset < sizes)
        group_start = merge_indices - positions[merge_indices]
        in_right_run = positions[merge_indices] // width % 2
        sibling_start = group_start + sibling_offset[merge_indices]
        low = sibling_start.copy()
        high = group_start + np.minimum(sibling_offset + width, sizes)[merge_indices]
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            pivot = order[mid]
            current = order[merge_indices[active]]
            # Keep the sort stable: on ties, suffixes from the left run come first.
            sorts_after = (
                comparator.signs(
                    pivot, current, comparator.common_extension(pivot, current)
                )
                < in_right_run[active]
            )
            low[active[sorts_after]], high[active[~sorts_after]] = (
                mid[sorts_after] + 1,
                mid[~sorts_after],
            )
        order[merge_indices - in_right_run * width + low - sibling_start] = order[
            merge_indices
        ]
        width *= 2
    return order
