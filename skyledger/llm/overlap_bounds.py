"""Vectorized upper bounds on the number of words a text span shares with a phrase.

Hash collisions can only increase a bound, so filtering on it produces no false negatives.
"""

import numpy as np

from skyledger.llm.text import sizes_to_offsets, concat_ranges

_HASH_SLOTS = 512
_LANE_WORDS = 64


class SubsequenceMatcher:
    """Bit-parallel longest common subsequence (LCS) of hashed words, summed over 64-word lanes."""

    def __init__(self, phrases: list[np.ndarray]):
        self.lanes = np.array(
            [-(-len(phrase) // _LANE_WORDS) for phrase in phrases], np.int64
        )
        self.first_lanes = sizes_to_offsets(self.lanes)
        self.masks = np.zeros((self.lanes.sum(), _LANE_WORDS + 1), np.uint64)
        self.mask_of_slot = np.full(
            (len(self.masks), _HASH_SLOTS), _LANE_WORDS, np.uint8
        )
        for first_lane, phrase in zip(self.first_lanes, phrases):
            lanes, bits = np.divmod(np.arange(len(phrase)), _LANE_WORDS)
            self.mask_of_slot[first_lane + lanes, phrase % _HASH_SLOTS] = bits
            mask_indices = self.mask_of_slot[first_lane + lanes, phrase % _HASH_SLOTS]
            np.bitwise_or.at(
                self.masks,
                (first_lane + lanes, mask_indices),
                1 << bits.astype(np.uint64),
            )

    def at_most(
        self,
        phrase_ids: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the LCS length of each phrase and its ``words[start:stop]``."""
        pair_ids = np.repeat(np.arange(len(phrase_ids)), self.lanes[phrase_ids])
        order = np.argsort((stops - starts)[pair_ids])
        lanes = concat_ranges(self.first_lanes[phrase_ids], self.lanes[phrase_ids])[
            order
        ]
        pair_ids = pair_ids[order]
        starts, lengths = starts[pair_ids], (stops - starts)[pair_ids]
        slot_offsets = lanes * _HASH_SLOTS
        mask_offsets = lanes * self.masks.shape[1]
        unmatched = np.full(len(pair_ids), ~np.uint64(0))
        for step, first_active in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            slots = (
                words.view(np.int64)[step:].take(starts[first_active:])
                & _HASH_SLOTS - 1
            )
            mask_indices = self.mask_of_slot.take(slot_offsets[first_active:] + slots)
            state = unmatched[first_active:]
            matched = state & self.masks.take(
                mask_offsets[first_active:] + mask_indices
            )
            np.bitwise_or(state + matched, state - matched, out=state)
        return np.bincount(pair_ids, np.bitwise_count(~unmatched), len(phrase_ids))
