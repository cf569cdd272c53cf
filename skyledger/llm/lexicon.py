"""A minimal acyclic finite-state transducer from words to token ids, in a memory-mapped file.

Built as in Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers"
(2001). Each arc consumes one byte and emits the ids common to all words that pass through it, so
words with the same suffix share their last states.
"""

import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, fields

import numpy as np

from skyledger.llm.text import sizes_to_offsets, concat_ranges

TokenIds = tuple[int, ...]

# Sentinel appended to every word. This byte never occurs in UTF-8.
_END_OF_WORD = 0xFF


@dataclass(frozen=True)
class Lexicon:
    """A transducer stored as arcs sorted by ``keys`` (``256 * state + byte``).

    The start state is the last one.
    Arc ``a`` leads to ``targets[a]`` and emits ``outputs[output_bounds[a]:output_bounds[a + 1]]``.
    """

    keys: np.ndarray
    targets: np.ndarray
    output_bounds: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[str, Sequence[int]]]) -> "Lexicon":
        """Build the minimal transducer that maps exactly these distinct words to their token ids."""
        builder = _AutomatonBuilder()
        for word_bytes, ids in sorted(
            (w.encode() + bytes([_END_OF_WORD]), tuple(i)) for w, i in entries
        ):
            builder.add(word_bytes, ids)
        arcs = [
            (256 * state + byte, ids, target)
            for state, out_arcs in builder.finish()
            for byte, ids, target in out_arcs
        ]
        return cls(
            np.array([key for key, _, _ in arcs], np.int64),
            np.array([target for _, _, target in arcs], np.int64),
            sizes_to_offsets(np.array([len(ids) for _, ids, _ in arcs], np.int64)),
            np.array([token for _, ids, _ in arcs for token in ids], np.int64),
        )

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a file of ``to_bytes`` output, so all processes on a machine share one copy."""
        data = np.load(path, mmap_mode="r")
        header_size = len(fields(cls))
        return cls(*np.split(data[header_size:], np.cumsum(data[: header_size - 1])))

    def to_bytes(self) -> bytes:
        arrays = [getattr(self, array_field.name) for array_field in fields(self)]
        buffer = io.BytesIO()
        np.save(buffer, np.concatenate([[len(array) for array in arrays], *arrays]))
        return buffer.getvalue()

    @property
    def states(self) -> int:
        return int(self.keys[-1]) // 256 + 1 if len(self.keys) else 1

    def look_up(
        self, bounds: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up all words ``data[bounds[i]:bounds[i + 1]]`` at once, advancing one byte per step.

        Returns parallel arrays of word indices and token ids for the words found in the lexicon,
        with each word's ids in order.
        """
        is_known = np.zeros(len(bounds) - 1, bool)
        word_indices = np.arange(len(is_known) if len(self.keys) else 0)
        terminated_data = np.insert(data, bounds[1:], _END_OF_WORD)
        positions = bounds[word_indices] + word_indices
        states = np.full(len(word_indices), self.states - 1)
        matched_words = [word_indices[:0]]
        matched_arcs = [word_indices[:0]]
        while len(word_indices):
            input_bytes = terminated_data[positions]
            lookup_keys = 256 * states + input_bytes
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            matched_words.append(word_indices[has_arc])
            matched_arcs.append(arcs[has_arc])
            is_known[word_indices[has_arc & (input_bytes == _END_OF_WORD)]] = True
            is_active = has_arc & (input_bytes != _END_OF_WORD)
            word_indices = word_indices[is_active]
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        matched_words = np.concatenate(matched_words)
        matched_arcs = np.concatenate(matched_arcs)
        starts = self.output_bounds[matched_arcs]
        sizes = (self.output_bounds[matched_arcs + 1] - starts) * is_known[
            matched_words
        ]
        return (
            np.repeat(matched_words, sizes),
            self.outputs[concat_ranges(starts, sizes)],
        )


@dataclass
class _AutomatonBuilder:
    """Builds a transducer from sorted words. Only states on the latest word's path are mutable."""

    spelling: bytes = b""
    ids: TokenIds = ()
    path: list[list[tuple[int, TokenIds, int]]] = field(default_factory=lambda: [[]])
    register: dict[tuple, int] = field(default_factory=lambda: {(): 0})

    def add(self, word_bytes: bytes, ids: TokenIds) -> None:
        self._close_beyond(_common_prefix_length(self.spelling, word_bytes))
        self.path += [[] for _ in range(len(word_bytes) - len(self.path))]
        self.spelling, self.ids = word_bytes, ids

    def finish(self) -> list[tuple[int, Sequence[tuple[int, TokenIds, int]]]]:
        """Return every state with its arcs as ``(byte, ids, target)``."""
        self._close_beyond(0)
        return list(enumerate([*self.register, self.path[0]]))

    def _close_beyond(self, depth: int) -> None:
        """Finalise the states deeper than ``depth``, reusing equivalent states where they exist.

        Each state's common output prefix is pushed onto its incoming arc.
        """
        if not self.spelling:
            return
        ids, target = self.ids, 0
        while True:
            self.path[-1].append((self.spelling[len(self.path) - 1], ids, target))
            if len(self.path) == depth + 1:
                return
            arcs = self.path.pop()
            for _, other_ids, _ in arcs[:-1]:
                ids = ids[: _common_prefix_length(ids, other_ids)]
            state = tuple(
                (byte, arc_ids[len(ids) :], arc_target)
                for byte, arc_ids, arc_target in arcs
            )
            target = self.register.setdefault(state, len(self.register))


def _common_prefix_length(first: Sequence[int], second: Sequence[int]) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))
