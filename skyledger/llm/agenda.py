"""Merge adjacent symbols in order of piece score, matching SentencePiece's BPE.

Each word has a priority queue of the adjacent symbol pairs that form a piece. Each step pops and
merges the highest-scoring pair (the leftmost on ties), then pushes the merged symbol's two new
pairs.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from skyledger.llm.text import concat_ranges

# Placeholder for a symbol that has been merged into its predecessor.
GAP = -1

_NO_MERGE = np.iinfo(np.int32).max
_ROW_WIDTHS = np.array([1, 4, 8, 12, 16, 24, 32, 64])


class MergeQueue:
    """Applies BPE merge rules, each mapping a symbol pair to its score and merged symbol."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[float, int]]):
        scores = sorted({score for score, _ in rules.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._rules = {
            pair: (ranks[score], piece) for pair, (score, piece) in rules.items()
        }
        rule_table = sorted(
            (left << 32 | right, *rule) for (left, right), rule in self._rules.items()
        )
        pair_keys, ranks, pieces = np.array(
            [*rule_table, (np.iinfo(np.int64).max, _NO_MERGE, GAP)]
        ).T
        self._pairs = pair_keys.copy()
        self._ranks = ranks.astype(np.int32)
        self._pieces = pieces.copy()

    def merged(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Fully merge each word ``symbols[offsets[i]:offsets[i + 1]]``, leaving a ``GAP`` per merge.

        Short words are bucketed by length and merged in vectorized steps, one array row per word.
        Long words use a heap, since scanning a row at every step is quadratic in word length.
        """
        merged = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        bucket_ids = np.searchsorted(_ROW_WIDTHS, lengths)
        for bucket_id, width in enumerate(_ROW_WIDTHS[1:], 1):
            word_indices = np.flatnonzero(bucket_ids == bucket_id)
            positions = concat_ranges(offsets[word_indices], lengths[word_indices])
            mask = np.arange(width + 1) < lengths[word_indices, None]
            padded_words = np.full(mask.shape, GAP)
            padded_words[mask] = merged[positions]
            merged[positions] = self._merged_rows(padded_words)[mask]
        for word_index in np.flatnonzero(bucket_ids == len(_ROW_WIDTHS)):
            positions = slice(offsets[word_index], offsets[word_index + 1])
            merged[positions] = self._merged_word(merged[positions].tolist())
        return merged

    def _rules_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, indices, -1)

    def _merged_rows(self, words: np.ndarray) -> np.ndarray:
        """Merge one word per row. Every row ends in a ``GAP``, so no pair spans two words."""
        symbols = words.ravel()
        positions = np.arange(words.size)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        rule_indices = self._rules_of(symbols, symbols[next_pos])
        pair_ranks = self._ranks[rule_indices]
        active_rows = np.arange(len(words))
        while len(active_rows):
            best_pos = active_rows * words.shape[1] + pair_ranks.reshape(words.shape)[
                active_rows
            ].argmin(axis=1)
            has_pair = pair_ranks[best_pos] != _NO_MERGE
            active_rows = active_rows[has_pair]
            left = best_pos[has_pair]
            right = next_pos[left]
            symbols[left], symbols[right], pair_ranks[right] = (
                self._pieces[rule_indices[left]],
                GAP,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                rule_indices[pos] = self._rules_of(symbols[pos], symbols[next_pos[pos]])
                pair_ranks[pos] = self._ranks[rule_indices[pos]]
        return words

    def _merged_word(self, word: list[int]) -> list[int]:
        symbols = [GAP, *word, GAP]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        heap = []

        def push_candidate(pos: int) -> None:
            if rule := self._rules.get((symbols[pos], symbols[next_pos[pos]])):
                heapq.heappush(heap, (rule[0], pos))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            rule = self._rules.get((symbols[left], symbols[right]))
            if rule and rule[0] == rank:
                symbols[left], symbols[right] = rule[1], GAP
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[1:-1]
