"""Longest common extension (LCE) queries using suffixes sampled by a difference cover.

Follows Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking" (2003).
Every residue modulo ``COVER_PERIOD`` is the difference of two members of ``DIFFERENCE_COVER``. Any
two positions therefore reach sampled positions at the same small offset, so only the sampled
suffixes need to be sorted.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike

COVER_PERIOD = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_STEPS_TO_SAMPLES = (_IS_SAMPLED[:, None] & _IS_SAMPLED).argmax(axis=2)


class LongestCommonExtensions:
    """Index that answers each LCE query in at most ``COVER_PERIOD`` symbol comparisons."""

    def __init__(self, symbols: np.ndarray):
        num_blocks = len(symbols) // COVER_PERIOD + 2
        sentinels = (
            symbols.min(initial=0)
            - 1
            - np.arange((num_blocks + 1) * COVER_PERIOD - len(symbols))
        )
        self._symbols = np.concatenate([symbols, sentinels], dtype=np.int32)
        samples = np.add.outer(
            np.arange(num_blocks) * COVER_PERIOD, DIFFERENCE_COVER
        ).ravel()
        *prefix_ranks, self._ranks = self._ranks_by_doubling(samples)

        suffix_order = np.argsort(self._ranks)
        first = suffix_order[:-1]
        second = suffix_order[1:]
        matched_periods = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(prefix_ranks))):
            offsets = matched_periods * len(DIFFERENCE_COVER)
            matched_periods[ranks[first + offsets] == ranks[second + offsets]] += (
                1 << level
            )
        prefix_lengths = matched_periods * COVER_PERIOD
        tail_lengths = self._compared(
            samples[first] + prefix_lengths,
            samples[second] + prefix_lengths,
            COVER_PERIOD,
        )
        self._minima = _build_sparse_table(prefix_lengths + tail_lengths)

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the common prefix length of the suffixes at each pair of distinct positions."""
        steps = _STEPS_TO_SAMPLES[first % COVER_PERIOD, second % COVER_PERIOD]
        lengths = self._compared(first, second, steps)
        reached_sample = np.flatnonzero(lengths == steps)
        first_rank, second_rank = (
            self._rank_at(start[reached_sample] + steps[reached_sample])
            for start in (first, second)
        )
        low = np.minimum(first_rank, second_rank)
        high = np.maximum(first_rank, second_rank)
        level = np.frexp(high - low)[1] - 1
        lengths[reached_sample] += self._minima[level, [low, high - (1 << level)]].min(
            axis=0
        )
        return lengths

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        blocks, remainders = np.divmod(samples, COVER_PERIOD)
        return self._ranks[
            blocks * len(DIFFERENCE_COVER)
            + np.searchsorted(DIFFERENCE_COVER, remainders)
        ]

    def _ranks_by_doubling(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefixes of 1, 2, 4, ... periods until ranks are unique."""
        prefixes = sliding_window_view(self._symbols, COVER_PERIOD)[samples]
        keys = prefixes.view(f"V{prefixes.itemsize * COVER_PERIOD}").ravel()
        levels = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            levels.append(ranks.astype(np.int32))
            if len(unique_keys) == len(samples):
                return levels
            keys = ranks * len(samples) + np.roll(
                ranks, -len(DIFFERENCE_COVER) << len(levels) - 1
            )

    def _compared(
        self, first: np.ndarray, second: np.ndarray, max_length: ArrayLike
    ) -> np.ndarray:
        lengths = np.zeros(len(first), np.int64)
        max_length = np.broadcast_to(max_length, len(first))
        active, step = np.flatnonzero(max_length), 0
        while len(active):
            active = active[
                self._symbols[first[active] + step]
                == self._symbols[second[active] + step]
            ]
            step += 1
            lengths[active] = step
            active = active[max_length[active] > step]
        return lengths


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table where ``table[level, i]`` is ``min(values[i : i + 2**level])``."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
