"""Word shingle sets stored as sorted hash arrays, with prefix-filter keys and bitmap signatures."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from platecast.llm.buffers import (
    GOLDEN_GAMMA,
    Texts,
    counts_to_offsets,
    counts_to_run_ids,
    counts_to_run_positions,
    find_run_offsets,
    splitmix64,
    sort_within_runs,
)

_TOP_BITS = 6
_TOP_MAX = (1 << _TOP_BITS) - 1


@dataclass(frozen=True)
class ShingleSets:
    """The concatenated shingle sets of several texts.

    The top bits of a hash decrease with the shingle's length, so longer shingles sort first.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build each text's set of distinct ``width``-word shingles, lowercasing ASCII letters only.

        A text with at least one but fewer than ``width`` words yields a single shingle.
        """
        is_upper = texts.data - np.uint8(ord("A")) < 26
        words = Texts(texts.data | is_upper.view(np.uint8) << 5, texts.offsets).words()
        word_counts = np.diff(words.offsets)

        # Zero-pad each text so that its shingles do not extend into the next one.
        text_starts = counts_to_offsets(word_counts + width - 1)
        padded = np.zeros((2, text_starts[-1] + width), np.uint64)
        word_positions = np.arange(len(words.hashes)) + (width - 1) * counts_to_run_ids(
            word_counts
        )
        padded[0, word_positions], padded[1, word_positions] = (
            words.hashes,
            words.lengths,
        )
        hashes, lengths = np.zeros((2, text_starts[-1]), np.uint64)
        for shift in range(width):
            hashes = hashes * GOLDEN_GAMMA + padded[0, shift : shift + len(hashes)]
            lengths += padded[1, shift : shift + len(hashes)]

        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = np.repeat(text_starts[:-1], shingle_counts) + counts_to_run_positions(
            shingle_counts
        )
        values = _with_top_bits(
            _TOP_MAX - np.minimum(lengths[starts], _TOP_MAX), splitmix64(hashes[starts])
        )
        run_offsets = find_run_offsets(
            sort_within_runs(values, counts_to_offsets(shingle_counts)),
            counts_to_run_ids(shingle_counts),
        )
        return cls(
            values[run_offsets[:-1]],
            np.searchsorted(run_offsets, counts_to_offsets(shingle_counts)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def bitmaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the XOR bitmap signatures of the sets as 64-bit words and offsets.

        Each shingle toggles one bit, and a bitmap has at least twice as many bits as its set has shingles.
        """
        num_bits = np.maximum(
            2 << np.frexp(np.maximum(self.sizes - 1, 0))[1].astype(np.int64), 64
        )
        offsets = counts_to_offsets(num_bits)
        bit_positions = (
            self.values.view(np.int64) & np.repeat(num_bits - 1, self.sizes)
        ) + np.repeat(offsets[:-1], self.sizes)
        parities = (
            np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8) & 1
        )
        return np.packbits(parities).view(np.int64), offsets // 64

    def prefix_keys(
        self, frequency_levels: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix-filter keys and their offsets. Sets whose Jaccard similarity meets ``threshold`` share a key.

        A key combines one of the set's rarest shingles with a size band, from that of the smallest possible match up to
        the set's own. Keys are ordered by band, then rarest first.
        """
        sort_keys = _with_top_bits(
            frequency_levels[self.values % np.uint64(len(frequency_levels))],
            self.values,
        )
        keys = []
        for start, size in zip(self.offsets.tolist(), self.sizes.tolist()):
            min_match_size = -(-size * threshold.numerator // threshold.denominator)
            prefix = np.sort(sort_keys[start : start + size])[
                : size - min_match_size + 1
            ]
            bands = np.arange(
                min_match_size.bit_length(), size.bit_length() + 1, dtype=np.uint64
            )
            keys.append((prefix + bands[:, None] * GOLDEN_GAMMA).ravel())
        return np.concatenate(keys).view(np.int64), counts_to_offsets(
            [len(set_keys) for set_keys in keys]
        )


def compute_frequency_levels(bucket_counts: np.ndarray) -> np.ndarray:
    """Return how far each shingle hash bucket's count exceeds the median, on a log scale; 0 if within the noise."""
    median = np.median(bucket_counts)
    noise = 8 * np.median(np.abs(bucket_counts - median)) + 4
    return np.log2(1 + np.maximum(bucket_counts - median, 0) / noise).astype(np.uint8)


class Tile:
    """A block of sets compared pairwise by bitmap filter, then verified exactly if their sorted arrays are given."""

    def __init__(
        self,
        sizes: np.ndarray,
        bitmaps: list[np.ndarray],
        arrays: list[np.ndarray],
        threshold: Fraction,
    ):
        min_words = min(map(len, bitmaps))
        folded = [
            (
                bitmap
                if len(bitmap) == min_words
                else np.bitwise_xor.reduce(bitmap.reshape(-1, min_words))
            )
            for bitmap in bitmaps
        ]
        self._bitmaps = np.array(folded).view(np.uint64)
        self._sizes = sizes
        self._arrays = arrays
        self._threshold = threshold

    def groups(self, num_probes: int) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Each of the first ``num_probes`` sets is compared with all later sets. Pairs that are already connected are
        skipped, so a cluster of near-duplicates costs one comparison per member.
        """
        roots = np.arange(len(self._sizes))
        for probe in range(min(num_probes, len(roots) - 1)):
            for other in self._candidates(
                probe, probe + np.flatnonzero(roots[probe:] != roots[probe])
            ):
                min_root, max_root = sorted((roots[probe], roots[other]))
                if min_root != max_root and self._confirmed(probe, other):
                    roots[roots == max_root] = min_root
        return roots

    def linked_weights(self, num_probes: int, weights: np.ndarray) -> list[int]:
        """For each of the first ``num_probes`` sets, sum the weights of the non-probe sets that are similar to it."""
        non_probes = np.arange(num_probes, len(weights))
        return [
            sum(
                weights[other]
                for other in self._candidates(probe, non_probes)
                if self._confirmed(probe, other)
            )
            for probe in range(num_probes)
        ]

    def _candidates(self, probe: int, others: np.ndarray) -> list[int]:
        """Return the ``others`` that pass the bitmap filter.

        Each differing bit implies a shingle that only one of the two sets has, which gives an upper bound on overlap.
        """
        hamming_distances = np.bitwise_count(
            self._bitmaps[others] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        size_sums = self._sizes[others] + self._sizes[probe]
        size_diffs = np.abs(self._sizes[others] - self._sizes[probe])
        return others[
            self._is_enough(
                (size_sums - np.maximum(hamming_distances, size_diffs)) // 2, size_sums
            )
        ].tolist()

    def _confirmed(self, probe: int, other: int) -> bool:
        if not self._arrays:
            return True
        left = self._arrays[probe]
        right = self._arrays[other]
        overlap = np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)
        return self._is_enough(overlap, len(left) + len(right))

    def _is_enough(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self._threshold.denominator
            >= (size_sum - overlap) * self._threshold.numerator
        )


def _with_top_bits(top_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack ``top_bits`` into the most significant bits of ``hashes`` to make it the primary sort key."""
    return top_bits.astype(np.uint64) << np.uint64(
        64 - _TOP_BITS
    ) | hashes >> np.uint64(_TOP_BITS)
