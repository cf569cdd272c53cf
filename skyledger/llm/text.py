"""Vectorized word and line tokenization and 64-bit hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.tasks import unpack_column

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine a hash with another hash or a small integer. The result depends on their order."""
    return splitmix64(first * _HASH_MULTIPLIER + second.astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segmented_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


class TextBuffer:
    """Non-null texts as one array of UTF-8 bytes, with a line feed after each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.bounds, self.data = unpack_column(terminated, np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def eights(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian ``uint64``."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segmented_sum(mask, self.bounds)

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by ``mask``, which must exclude line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, edges[0::2].copy(), edges[1::2].copy())

    def in_words(self) -> np.ndarray:
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    def words(self) -> "Spans":
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(self.in_words())

    def lines(self) -> "Spans":
        """Return the spans of non-empty lines."""
        return self.runs(self.data != ord("\n"))


@dataclass
class Spans:
    """Byte ranges within a batch of texts, sorted by start offset."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Offsets such that text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each span by summing the hashes of its eight-byte chunks, salted by offset."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self._chunks(self.starts, lengths))
        long_spans = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(np.ones_like(num_extra_chunks), num_extra_chunks)
        chunks = self._chunks(
            np.repeat(self.starts[long_spans], num_extra_chunks) + offsets,
            np.repeat(lengths[long_spans], num_extra_chunks) - offsets,
        )
        chunk_hashes = splitmix64(chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_spans] += segmented_sum(
            chunk_hashes, sizes_to_offsets(num_extra_chunks), np.uint64
        )
        return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.texts.eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ngrams(
    words: Spans, word_hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word's index and the hash of every word n-gram within a single text."""
    num_windows = max(len(words) - n + 1, 0)
    ngram_hashes = word_hashes[:num_windows]
    for offset in range(1, n):
        ngram_hashes = combine(ngram_hashes, word_hashes[offset : offset + num_windows])
    starts = np.flatnonzero(words.owners[:num_windows] == words.owners[n - 1 :])
    return starts, ngram_hashes[starts]
