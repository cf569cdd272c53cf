"""TF-IDF vectors of passages, and their latent space from a distributed randomised SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). Each task
multiplies a thin matrix by its local passage matrix and then by the transpose, so only the partial
sums need to be aggregated.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm import tasks
from skyledger.llm.corpus import releasing_shuffles
from skyledger.llm.text import Spans, TextBuffer, sizes_to_offsets, concat_ranges

# Passages are sliding windows of 2 * STRIDE words that start every STRIDE words.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Number of hash buckets for words. Term 0 pads a text's last passage and has zero weight.
NUM_TERMS = 1 << 15

_OVERSAMPLING = 8
_ROWS_PER_STEP = 512
_HALVES_PER_SORT = 8192
# Non-ASCII Unicode ranges of punctuation, spaces and symbols.
_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"


def tokenize_words(texts: pa.Array) -> Spans:
    """Split texts into lowercase alphanumeric tokens, one per character in scripts without spaces."""
    texts = pc.utf8_lower(texts)
    buffer = TextBuffer(texts)
    if ((buffer.data >= 0xE0) | (buffer.data == 0xC2)).any():
        texts = pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, " ")
        unspaced_script_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
        buffer = TextBuffer(
            pc.replace_substring_regex(texts, unspaced_script_pattern, r" \0 ")
        )
    return buffer.runs(
        buffer.between("a", "z") | buffer.between("0", "9") | (buffer.data >= 0x80)
    )


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    return 1 + ((word_hashes >> 32) * np.uint64(NUM_TERMS - 1) >> 32).view(np.int64)


class Passages:
    """The overlapping passages of a batch of texts, as the rows of a sparse matrix.

    Each passage is two consecutive ``halves``, so each half is processed once for both passages
    that contain it.
    """

    def __init__(self, texts: pa.Array):
        self.words = tokenize_words(texts)
        self.word_hashes = self.words.hashes()
        word_counts = self.words.counts
        passage_counts = np.where(
            word_counts > 0, np.maximum((word_counts - 1) // STRIDE, 1), 0
        )
        half_offsets = sizes_to_offsets(passage_counts + 1)
        self.halves = np.zeros((half_offsets[-1], STRIDE), np.int32)
        terms = hashes_to_terms(self.word_hashes)
        self.halves.ravel()[
            concat_ranges(STRIDE * half_offsets[:-1], word_counts)
        ] = terms
        self.first = concat_ranges(half_offsets[:-1], passage_counts)
        self.owners = np.repeat(np.arange(len(word_counts)), passage_counts)
        self.offsets = STRIDE * (self.first - half_offsets[self.owners])

    def __len__(self) -> int:
        return len(self.first)

    def words_of(
        self, text_index: int, start: int = 0, stop: int | None = None
    ) -> list[int]:
        bounds = self.words.bounds
        return self.word_hashes[bounds[text_index] : bounds[text_index + 1]][
            max(start, 0) : stop
        ].tolist()

    @cached_property
    def terms(self) -> np.ndarray:
        """The sorted term ids of each passage."""
        return np.sort(
            np.hstack([self.halves[self.first], self.halves[self.first + 1]])
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norms of the TF-IDF vectors.

        A term count ``n`` is squared incrementally, as the sum of the first ``n`` odd numbers.
        """
        squared_norms = np.zeros(len(self), np.float32)
        increment = np.float32(1)
        previous_terms = -1
        for terms in np.ascontiguousarray(self.terms.T):
            increment = np.where(terms == previous_terms, increment + 2, 1)
            previous_terms = terms
            squared_norms += increment * idf[terms] ** 2
        return np.sqrt(squared_norms)

    def counts_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' term counts by ``matrix``, which has one row per term."""
        half_sums = np.zeros((len(self.halves), matrix.shape[1]), np.float32)
        for start in range(0, len(half_sums), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            for terms in self.halves[rows].T:
                half_sums[rows] += matrix.take(terms, axis=0)
        return half_sums[self.first] + half_sums[self.first + 1]

    def add_to_terms(self, matrix: np.ndarray, product: np.ndarray) -> None:
        """Add the transposed term counts times ``matrix`` (one row per passage) to ``product``.

        Terms with the same frequency are summed in one vectorised step, which keeps the loop short.
        """
        half_values = np.zeros((len(self.halves), matrix.shape[1]), np.float32)
        half_values[self.first] = matrix
        half_values[self.first + 1] += matrix
        for start in range(0, len(half_values), _HALVES_PER_SORT):
            terms = (
                self.halves[start : start + _HALVES_PER_SORT].ravel().astype(np.uint16)
            )
            half_indices = start + np.argsort(terms, kind="stable") // STRIDE
            counts = np.bincount(terms)
            term_offsets = sizes_to_offsets(counts)
            counts[0] = 0
            for count in np.unique(counts)[1:]:
                term_ids = np.flatnonzero(counts == count)
                positions = term_offsets[term_ids] + np.arange(count)[:, None]
                product[term_ids] += half_values.take(
                    half_indices[positions], axis=0
                ).sum(0)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over the passages of all texts, and the number of passages."""

    def count_frequencies(batches, frequencies):
        for batch in tasks.split_batches(batches):
            terms = Passages(batch["text"]).terms
            frequencies += np.bincount(
                terms[np.diff(terms, prepend=0) > 0], minlength=NUM_TERMS
            )
            frequencies[0] += len(terms)

    frequencies = tasks.tree_sum_arrays(texts, count_frequencies, NUM_TERMS, np.int64)
    idf = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(frequencies[0])


def randomised_svd(
    texts: DataFrame, idf: np.ndarray, rank: int, power_steps: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values and right singular vectors (as columns) of the passages.

    Each matrix row is a passage's unit TF-IDF vector times the square root of its text's ``weight``.
    """

    def aggregate_projections(
        basis: np.ndarray, accumulate: Callable, num_rows: int, dtype: type
    ) -> np.ndarray:
        """Scan once, passing passages, their scales and their projections on ``basis`` to ``accumulate``."""
        broadcast_basis = texts.sparkSession.sparkContext.broadcast(
            idf[:, None] * basis
        )

        def project_batches(batches, total):
            for batch in tasks.split_batches(batches):
                passages = Passages(batch["text"])
                sqrt_weights = np.sqrt(batch["weight"].to_numpy()).astype(np.float32)
                scales = (sqrt_weights[passages.owners] / passages.norms(idf))[:, None]
                accumulate(
                    passages,
                    scales,
                    passages.counts_times(broadcast_basis.value) * scales,
                    total,
                )

        with releasing_shuffles(texts.sparkSession):
            total = tasks.tree_sum_arrays(
                texts, project_batches, (num_rows, basis.shape[1]), dtype
            )
        broadcast_basis.destroy()
        tasks.release_memory()
        return total

    def add_transpose_product(passages, scales, projections, total):
        passages.add_to_terms(projections * scales, total)

    def add_gram_matrix(passages, scales, projections, total):
        total += projections.T @ projections

    sketch_size = rank + _OVERSAMPLING
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, sketch_size), np.float32
    )
    for _ in range(power_steps):
        basis = _orthonormalize(
            aggregate_projections(basis, add_transpose_product, NUM_TERMS, np.float32)
            * idf[:, None]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        aggregate_projections(basis, add_gram_matrix, sketch_size, np.float64)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    singular_values = np.sqrt(eigenvalues[top_indices]).astype(np.float32)
    return singular_values, basis @ eigenvectors[:, top_indices].astype(np.float32)


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of a tall matrix's columns, with zero columns if rank-deficient."""
    chunks = np.array_split(columns, len(columns) // _ROWS_PER_STEP)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(chunk.T @ chunk.astype(np.float64) for chunk in chunks)
    )
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    return np.concatenate([(chunk @ whitening).astype(np.float32) for chunk in chunks])
