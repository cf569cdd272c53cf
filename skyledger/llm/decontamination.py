"""Detect documents that quote or paraphrase benchmark items, using latent semantic retrieval.

Documents and items are split into overlapping passages. The latent space comes from a randomised
SVD of the TF-IDF vectors of all benchmark and corpus passages, and passage pairs with high enough
cosine similarity become candidates. A candidate is confirmed if the surrounding words contain most
of the item in order, a smaller part of it along with its answer, or a passage-length exact match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import (
    DOC_KEY,
    Workspace,
    select_with_key,
    select_keyed_texts,
    materialize,
    sanitized_text,
    exclude_documents,
)
from skyledger.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    compute_idf,
    randomised_svd,
)
from skyledger.llm.overlap_bounds import SubsequenceMatcher
from skyledger.operators.frames import union_all

# Approximate size of each benchmark index block. All blocks share one 17 MB latent space.
BLOCK_BYTES = 1 << 19
# Number of blocks searched per corpus scan, which also caps how many are broadcast at once.
BLOCKS_PER_SCAN = 8

# Each SVD task returns a matrix as large as the latent space, so keep the task count low.
_MIN_TASK_PASSAGES = 1 << 13
_MAX_TASK_PASSAGES = 1 << 20
_COSINES_PER_STEP = 1 << 20
# An item without an answer is a completion task; this many trailing words serve as its answer.
_TRAILING_WORDS = 5
# Shorter common subsequences are inconclusive, unless they match an entire item exactly.
_MIN_COMMON_WORDS = 8
# Long items are verified using only the words within this distance of the matched passage.
_SECTION_WINDOW_WORDS = 48
# Components with larger singular values capture whole languages and boilerplate, so they are
# scaled down to this value.
_MAX_SINGULAR_VALUE = 1.5


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for the benchmark leak search.

    Pairs that reach ``candidate_cosine`` are verified; negative infinity makes the search
    exhaustive. ``min_overlap`` and ``min_overlap_with_answer`` are the fractions of an item's words
    that must appear in order, without and with its answer. Without the answer, a match spanning
    more than the item's length plus half a passage must also reach ``min_cosine``. Both cosine
    thresholds are scaled down for short items.
    """

    rank: int = 128
    candidate_cosine: float = 0.1
    min_cosine: float = 0.35
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the document key, ``item_id``, ``cosine``, ``overlap`` and ``answered`` of each leak.

    ``benchmark`` must have ``item_id`` and ``text`` columns, and may have ``answer``. Matching
    ignores case and punctuation. Null or wordless texts on either side never match, and duplicate
    rows count once. Long texts are not truncated. Extra columns are ignored regardless of their
    names, and empty input produces an empty result.
    """
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        "item_id",
        sanitized_text().alias("text"),
        F.coalesce(answer, F.lit("")).alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.expr("coalesce(sum(octet_length(text || answer) + 16), 1)")
    ).first()[0]
    num_blocks = -(-total_bytes // BLOCK_BYTES)
    texts = tasks.prepare_for_python_tasks(select_keyed_texts(docs))
    idf, num_passages = compute_idf(texts.select("text"))
    term_vectors = _compute_term_vectors(
        items, texts.select("text"), num_passages, idf, config.rank
    )
    schema = f"""id long, variant long, item_id {items.schema["item_id"].dataType.simpleString()},
        cosine double, overlap double, answered boolean"""

    def build_index(block_id: int) -> _BenchmarkIndex:
        block = items.filter(F.pmod(F.xxhash64(*items.columns), num_blocks) == block_id)
        return _BenchmarkIndex(block, term_vectors, idf, config)

    def scan_corpus(block_ids: Iterable[int]) -> DataFrame:
        indexes = docs.sparkSession.sparkContext.broadcast(
            [build_index(block_id) for block_id in block_ids]
        )

        def search_batches(batches):
            for batch in tasks.split_batches(batches):
                passages = Passages(batch["text"])
                yield from (index.leaks(batch, passages) for index in indexes.value)

        leaks = workspace.keep(texts.mapInArrow(search_batches, schema))
        indexes.destroy()
        return leaks

    with Workspace(docs.sparkSession) as workspace:
        grouped_leaks = union_all(
            map(scan_corpus, batched(range(num_blocks), BLOCKS_PER_SCAN))
        ).groupBy(*DOC_KEY, "item_id")
        return materialize(
            grouped_leaks.agg(
                *(F.max(c).alias(c) for c in ("cosine", "overlap", "answered"))
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``overlap`` for each row."""
    leaks = find_leaks(docs, benchmark, config).groupBy(*DOC_KEY)
    leaks = leaks.agg(
        F.expr("sort_array(collect_list(item_id)) AS items"), F.max("overlap")
    )
    joined = select_with_key(docs, "doc_id").join(
        leaks.toDF(*DOC_KEY, "items", "best"), DOC_KEY, "left"
    )
    return joined.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
        "coalesce(best, 0) AS overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a benchmark item, keeping all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def longest_common_subsequence(first: list[int], second: list[int]) -> int:
    """Return the LCS length, using one bit per element of ``first`` (Crochemore et al., 2001)."""
    match_masks: dict[int, int] = {}
    for position, element in enumerate(first):
        match_masks[element] = match_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(match_masks.get, second)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _compute_term_vectors(
    items: DataFrame,
    texts: DataFrame,
    num_corpus_passages: int,
    idf: np.ndarray,
    rank: int,
) -> np.ndarray:
    """Return IDF-weighted term vectors in the latent space shared by the items and the corpus."""

    def count_passages(batches, total):
        total += sum(
            len(Passages(batch["text"])) for batch in tasks.split_batches(batches)
        )

    num_item_passages = tasks.tree_sum_arrays(
        items.select("text"), count_passages, 1, np.int64
    ).item()
    # Cap the corpus's total weight at that of the items so it can't dominate the latent space.
    corpus_weight = min(1.0, num_item_passages / max(num_corpus_passages, 1))
    weighted_texts = _repartition_texts(items, num_item_passages, 1.0).union(
        _repartition_texts(texts, num_corpus_passages, corpus_weight)
    )
    singular_values, components = randomised_svd(weighted_texts, idf, rank)
    damping = np.minimum(1, _MAX_SINGULAR_VALUE / singular_values)
    return np.ascontiguousarray(idf[:, None] * components * damping)


def _repartition_texts(texts: DataFrame, num_passages: int, weight: float) -> DataFrame:
    """Add a ``weight`` column and coalesce to full task waves, or fewer tasks for small inputs."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_waves = num_passages // (parallelism * _MAX_TASK_PASSAGES) + 1
    num_partitions = min(
        num_waves * parallelism, num_passages // _MIN_TASK_PASSAGES + 1
    )
    return texts.select("text", F.lit(weight).alias("weight")).coalesce(num_partitions)


class _BenchmarkIndex:
    """Latent-space search index over one block of benchmark items."""

    def __init__(
        self,
        items: DataFrame,
        term_vectors: np.ndarray,
        idf: np.ndarray,
        config: LeakSearchConfig,
    ):
        self.ids, texts, answers = (
            column.combine_chunks() for column in items.toArrow().columns
        )
        self.items = Passages(texts)
        self.answers = Passages(answers)
        self.term_vectors = term_vectors
        self.idf = idf
        self.search = config
        # Normalise so that a passage scores 1 against itself, however lossy its projection is.
        projected = self._project(self.items)
        self.queries = projected / np.maximum(
            (projected**2).sum(1, keepdims=True), 1e-12
        )
        remaining_words = (
            self.items.words.counts[self.items.owners] - self.items.offsets
        )
        fill_ratio = np.minimum(remaining_words / PASSAGE_WORDS, 1, dtype=np.float32)
        self.thresholds = config.min_cosine * np.sqrt(fill_ratio)
        self.cuts = config.candidate_cosine * np.sqrt(fill_ratio)
        self._index_sections()

    def leaks(self, batch: pa.RecordBatch, passages: Passages) -> pa.RecordBatch:
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for passage, query in self._candidates(passages):
            if verified := self._verify(passages, passage, query):
                cosine = self._cosine(passages.terms[passage], query)
                pair = passages.owners[passage], self.items.owners[query]
                best_matches[pair] = max(
                    best_matches.get(pair, ()), (*verified, cosine)
                )
        row_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        overlap, answered, cosine = (
            np.array(list(best_matches.values()), np.float64).reshape(-1, 3).T
        )
        return pa.record_batch(
            {
                **{column: batch[column].take(row_indices) for column in DOC_KEY},
                "item_id": self.ids.take(item_indices),
                "cosine": np.minimum(cosine, 1),
                "overlap": overlap,
                "answered": answered > 0,
            }
        )

    def _project(self, passages: Passages) -> np.ndarray:
        return (
            passages.counts_times(self.term_vectors) / passages.norms(self.idf)[:, None]
        )

    def _cosine(self, terms: np.ndarray, query: int) -> float:
        unique_terms, counts = np.unique(terms, return_counts=True)
        norm = np.linalg.norm(counts * self.idf[unique_terms])
        return self.term_vectors[terms].sum(0) @ self.queries[query] / norm

    def _section(self, query: int) -> tuple[list[int], int, list[int]]:
        """Return the item's words around a query passage, its offset in them, and the answer."""
        item = self.items.owners[query]
        offset = self.items.offsets[query]
        section_start = max(offset - _SECTION_WINDOW_WORDS, 0)
        section = self.items.words_of(
            item, section_start, offset + PASSAGE_WORDS + _SECTION_WINDOW_WORDS
        )
        trailing_start = self.items.words.counts[item] - _TRAILING_WORDS
        answer = self.answers.words_of(item) or self.items.words_of(
            item, trailing_start
        )
        return section, offset - section_start, answer

    def _index_sections(self) -> None:
        """Precompute each query's minimum LCS length and search window, as used by ``_verify``."""
        min_fraction = min(self.search.min_overlap, self.search.min_overlap_with_answer)
        sections, requirements = [], []
        for query in range(len(self.items)):
            section, lead, _ = self._section(query)
            min_words = max(
                _min_matching_words(min_fraction, section),
                min(_MIN_COMMON_WORDS, len(section)),
            )
            window_offsets = (-lead - STRIDE, len(section) - lead + PASSAGE_WORDS)
            sections.append(np.array(section, np.uint64))
            requirements.append((min(min_words, PASSAGE_WORDS), *window_offsets))
        self.demands = np.array(requirements, np.int64).reshape(-1, 3)
        self.subsequences = SubsequenceMatcher(sections)

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (passage, query) pairs that pass the cosine threshold and the LCS prefilter."""
        vectors = self._project(passages)
        bounds = passages.words.bounds
        chunk_size = _COSINES_PER_STEP // max(len(self.queries), 1) + 1
        for chunk_start in range(0, len(vectors), chunk_size):
            rows, queries = np.nonzero(
                vectors[chunk_start : chunk_start + chunk_size] @ self.queries.T
                >= self.cuts
            )
            if len(rows):
                rows, (min_words, start_offsets, stop_offsets) = (
                    chunk_start + rows,
                    self.demands[queries].T,
                )
                text_indices = passages.owners[rows]
                offsets = passages.offsets[rows]
                starts = bounds[text_indices] + np.maximum(offsets + start_offsets, 0)
                stops = np.minimum(
                    bounds[text_indices] + offsets + stop_offsets,
                    bounds[text_indices + 1],
                )
                lcs_bounds = self.subsequences.at_most(
                    queries, passages.word_hashes, starts, stops
                )
                yield from zip(
                    rows[lcs_bounds >= min_words].tolist(),
                    queries[lcs_bounds >= min_words].tolist(),
                )

    def _verify(
        self, passages: Passages, passage: int, query: int
    ) -> tuple[float, bool] | None:
        """Return the overlap and whether the answer is present, or ``None`` if not a match."""
        section, lead, answer = self._section(query)
        text_index = passages.owners[passage]
        start = passages.offsets[passage] - lead
        stop = start + len(section) + PASSAGE_WORDS
        window = passages.words_of(text_index, start - STRIDE, stop)
        lcs_length = longest_common_subsequence(section, window)
        if lcs_length < _MIN_COMMON_WORDS and not _contains_phrase(window, section):
            return None
        answer_window = passages.words_of(
            text_index, start - STRIDE, stop + PASSAGE_WORDS + len(answer)
        )
        has_answer = _contains_phrase(answer_window, answer)
        min_fraction = (
            self.search.min_overlap_with_answer
            if has_answer
            else self.search.min_overlap
        )
        min_words = _min_matching_words(min_fraction, section)
        is_match = lcs_length >= min_words and (
            has_answer
            or self._cosine(passages.terms[passage], query) >= self.thresholds[query]
            or _has_local_overlap(window, section, min_words)
        )
        is_match = (
            is_match
            or lcs_length >= PASSAGE_WORDS
            and _has_common_run(window, section, lead)
        )
        return (lcs_length / len(section), has_answer) if is_match else None


def _min_matching_words(fraction: float, section: list[int]) -> int:
    return math.ceil(round(fraction * len(section), 9))


def _has_local_overlap(words: list[int], section: list[int], min_words: int) -> bool:
    window_size = len(section) + STRIDE
    windows = (
        words[start : start + window_size]
        for start in range(max(len(words) - window_size, 0) + 1)
    )
    return any(
        longest_common_subsequence(section, window) >= min_words for window in windows
    )


def _has_common_run(words: list[int], section: list[int], lead: int) -> bool:
    """Check for a passage-length exact match covering the half passage that starts at ``lead``."""
    starts = range(max(lead - STRIDE, 0), min(lead, len(section) - PASSAGE_WORDS) + 1)
    return any(
        _contains_phrase(words, section[start : start + PASSAGE_WORDS])
        for start in starts
    )


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    starts = (position for position, word in enumerate(words) if word == phrase[0])
    return any(words[start : start + len(phrase)] == phrase for start in starts)
