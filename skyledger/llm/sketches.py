"""Hashed max-sketches of document term impacts, used to prune an exact top-k search.

Follows Bruch, Nardini, Ingber and Liberty, "An approximate algorithm for maximum inner product
search over streaming sparse vectors" (2023). Each term hashes to two cells of its document's
sketch, and each cell stores the maximum impact of its terms, rounded up and quantized to a byte.
The minimum of a term's two cells is therefore an upper bound on its impact. Sketch width scales
with the document's term count, which keeps bounds as tight for long documents as for short ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm import tasks
from skyledger.llm.corpus import MAX_DOC_ID
from skyledger.llm.text import sizes_to_offsets

MAX_IMPACT = 1_000_000
# Maximum documents per batch, so that a document index fits in the high bits of a sort key.
MAX_DOCUMENTS = 1 << 12

_IMPACT_STEP = -(-MAX_IMPACT // 255)
_CELLS_PER_TERM = 8
_LOOKUPS_PER_STEP = 1 << 22
_INITIAL_RESCORE_COUNT = 32


def sort_keys(doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per term that sorts by document index, then by term hash."""
    return doc_indices.astype(np.uint64) << 52 | terms >> 12


def build_sketches(
    offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray
) -> pa.BinaryArray:
    """Build a sketch for each document ``i`` from ``terms[offsets[i]:offsets[i + 1]]``."""
    term_counts = np.diff(offsets)
    widths = (
        np.int64(1) << np.frexp(np.maximum(term_counts * _CELLS_PER_TERM - 1, 0))[1]
    )
    sketch_offsets = sizes_to_offsets(widths)
    cells = np.zeros(sketch_offsets[-1], np.uint8)
    quantized = (-(-impacts // _IMPACT_STEP)).astype(np.uint8)
    for indices in _cell_indices(terms, np.repeat(widths, term_counts)):
        np.maximum.at(
            cells, np.repeat(sketch_offsets[:-1], term_counts) + indices, quantized
        )
    return tasks.packed(sketch_offsets, cells)


def _cell_indices(terms: np.ndarray, widths: np.ndarray | int) -> list[np.ndarray]:
    return [(terms >> shift).view(np.int64) & widths - 1 for shift in (0, 32)]


@dataclass
class QueryRanking:
    """A query's distinct terms, their weights, and its top ``depth`` documents so far."""

    terms: np.ndarray
    weights: np.ndarray
    depth: int

    def __post_init__(self) -> None:
        self.ids = self.scores = np.zeros(0, np.int64)
        self.rescored = 0

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the ranking. Ties go to the smaller document ID."""
        return self.scores[-1] if len(self.scores) == self.depth else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.rescored += len(ids)
        qualifies = scores >= self.threshold
        if qualifies.any():
            ids = np.append(self.ids, ids[qualifies])
            scores = np.append(self.scores, scores[qualifies])
            top_k = np.lexsort((ids, -scores))[: self.depth]
            self.ids, self.scores = ids[top_k], scores[top_k]


class QueryBatch:
    """Query rankings that share sketch lookups, so each distinct term is looked up once."""

    def __init__(self, rankings: Sequence[QueryRanking]):
        self._rankings = rankings
        query_terms = [ranking.terms for ranking in rankings]
        self._terms, inverse = np.unique(
            np.concatenate(query_terms), return_inverse=True
        )
        self._places = np.split(
            inverse, np.cumsum([len(terms) for terms in query_terms[:-1]], dtype=int)
        )

    def search(self, shard: "Shard") -> None:
        """Rescore documents by descending upper bound, stopping below each query's threshold."""
        chunk_size = max(_LOOKUPS_PER_STEP // len(self._terms), 1)
        for start in range(0, len(shard.ids), chunk_size):
            doc_indices = shard.by_width[start : start + chunk_size]
            impact_bounds = shard.ceilings(self._terms, doc_indices)
            for ranking, term_indices in zip(self._rankings, self._places):
                score_bounds = np.einsum(
                    "t,td->d",
                    ranking.weights * _IMPACT_STEP,
                    impact_bounds[term_indices],
                )
                pending = np.flatnonzero(score_bounds >= ranking.threshold)
                pending = pending[np.argsort(-score_bounds[pending])]
                batch_size = _INITIAL_RESCORE_COUNT
                while len(pending):
                    batch = doc_indices[pending[:batch_size]]
                    pending = pending[batch_size:]
                    scores = shard.impacts(ranking.terms, batch) @ ranking.weights
                    ranking.offer(shard.ids[batch], scores)
                    pending = pending[score_bounds[pending] >= ranking.threshold]
                    batch_size = 2 * batch_size


class Shard:
    """Up to ``MAX_DOCUMENTS`` rows of an index: ``doc_id``, ``terms``, ``impacts``, ``sketch``."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        offsets, self._terms = tasks.unpack_column(rows["terms"], np.uint64)
        self._keys = sort_keys(
            np.repeat(np.arange(len(rows)), np.diff(offsets)), self._terms
        )
        self._impacts = tasks.unpack_column(rows["impacts"], np.int32)[1]
        self._sketches = rows["sketch"]
        self._widths = np.diff(tasks.unpack_column(self._sketches, np.uint8)[0])
        self.by_width = np.argsort(self._widths, stable=True)

    def ceilings(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return a term-by-document matrix of quantized upper bounds on the impacts.

        ``doc_indices`` should be in ``by_width`` order.
        """
        blocks = []
        for same_width in np.split(
            doc_indices, np.flatnonzero(np.diff(self._widths[doc_indices])) + 1
        ):
            cells = tasks.unpack_column(self._sketches.take(same_width), np.uint8)[
                1
            ].reshape(len(same_width), -1)
            by_cell = np.ascontiguousarray(cells.T)
            blocks.append(
                np.minimum(
                    *(
                        by_cell[indices]
                        for indices in _cell_indices(terms, len(by_cell))
                    )
                )
            )
        return np.hstack(blocks)

    def impacts(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return a document-by-term matrix of exact impacts, with zero for absent terms."""
        lookup_keys = sort_keys(doc_indices[:, None], terms)
        positions = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        is_present = (self._keys[positions] == lookup_keys) & (
            self._terms[positions] == terms
        )
        return np.where(is_present, self._impacts[positions], 0)
