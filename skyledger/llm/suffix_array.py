"""Find maximal repeats within one shard of strings, using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). The suffixes that start with a repeat form a longest common prefix (LCP) interval of the
array, and those intervals nest like the nodes of a suffix tree. A repeat is maximal if it is
left-diverse, meaning that its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from skyledger.llm.text import (
    TextBuffer,
    combine,
    splitmix64,
    concat_ranges,
    run_start_mask,
)

# Sentinel for the preceding byte: the start of a string, or several different bytes.
LEFT_DIVERSE = -1


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Sorted suffixes, with each one's preceding byte (``left``) and LCP array (``common``).

    ``common[i]`` is the length of the longest common prefix of suffixes ``i`` and ``i + 1``.
    """

    suffixes: list[bytes]
    owners: np.ndarray
    offsets: np.ndarray
    left: list[int]
    common: list[int]

    @classmethod
    def of(cls, strings: TextBuffer, min_length: int) -> "EnhancedSuffixArray":
        """Build the part of the array that can hold maximal repeats of ``min_length`` or more bytes.

        Suffixes are first bucketed by a hash of their first ``min_length`` bytes. Only left-diverse
        buckets with at least two suffixes are fully sorted.
        """
        suffix_counts = np.maximum(np.diff(strings.bounds) - min_length, 0)
        positions = concat_ranges(strings.bounds[:-1], suffix_counts)
        prefix_hashes = _compute_substring_hashes(strings, min_length)[positions]
        order = np.argsort(prefix_hashes)
        positions, bucket_starts = positions[order], np.flatnonzero(
            run_start_mask(prefix_hashes[order])
        )
        prev_bytes = np.roll(strings.data, 1).astype(np.int16)
        prev_bytes[strings.bounds[:-1]] = LEFT_DIVERSE
        min_prev, max_prev = (
            f.reduceat(prev_bytes[positions], bucket_starts)
            for f in (np.minimum, np.maximum)
        )
        sizes = np.diff(bucket_starts, append=len(positions))
        positions = positions[
            np.repeat(
                (sizes > 1) & ((min_prev < max_prev) | (min_prev == LEFT_DIVERSE)),
                sizes,
            )
        ]

        string_indices = np.searchsorted(strings.bounds, positions, "right") - 1
        data = strings.data.tobytes()
        ends = strings.bounds[string_indices + 1] - 1
        unsorted = [
            data[start:end] for start, end in zip(positions.tolist(), ends.tolist())
        ]
        order = sorted(range(len(unsorted)), key=unsorted.__getitem__)
        suffixes = [unsorted[i] for i in order]
        positions, string_indices = positions[order], string_indices[order]
        lcp = [common_prefix_length(a, b) for a, b in pairwise([*suffixes, b""])]
        offsets = positions - strings.bounds[string_indices]
        return cls(
            suffixes, string_indices, offsets, prev_bytes[positions].tolist(), lcp
        )

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(length, start, stop)`` for each left-diverse LCP interval, innermost first."""
        open_intervals = [(0, 0, LEFT_DIVERSE)]
        for rank, (left, lcp) in enumerate(zip(self.left, self.common)):
            start = rank
            while open_intervals and open_intervals[-1][0] >= lcp:
                length, start, interval_left = open_intervals.pop()
                left = left if left == interval_left else LEFT_DIVERSE
                if length > lcp and length >= min_length and left == LEFT_DIVERSE:
                    yield length, start, rank + 1
            open_intervals.append((lcp, start, left))


def _compute_substring_hashes(strings: TextBuffer, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, using prefix doubling."""
    hashed_length = min(length, 8)
    hashes = splitmix64(strings.eights << 64 - 8 * hashed_length)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = combine(hashes[:-step], hashes[step:])
        hashed_length = hashed_length + step
    return hashes


def common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8
