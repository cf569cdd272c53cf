"""Detect periodic runs (consecutive repeats of a phrase) and collapse each to a single copy.

In a run of period ``q``, many consecutive words equal the word ``q`` positions later. A grid
spaced by that number of words therefore hits every such run, and the grids for all periods total
about ``n log n`` points. At each point, ``LongestCommonExtensions`` finds in constant time how far
the repetition extends in each direction. Texts are processed independently, so there is no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm import tasks
from skyledger.llm.corpus import sanitized_text
from skyledger.llm.extensions import LongestCommonExtensions
from skyledger.llm.text import (
    Spans,
    TextBuffer,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

POINTS_PER_STEP = 1 << 18

_RUNS_RESULT_SCHEMA = """struct<
    n_words: bigint,
    runs: array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed: string>"""


def find_runs(docs: DataFrame, min_words: int = 24, min_copies: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span whose
    length is at least ``min_words`` words and at least ``min_copies`` times its smallest
    ``period``. Runs may overlap and are sorted by ``start`` (a zero-based word index), then by
    period. ``collapsed`` omits every word after the first period of a run, along with the
    whitespace preceding it.

    Null texts are treated as empty and have no runs. Duplicate rows are preserved and long texts
    are not truncated. Extra columns are ignored regardless of name, and empty input produces empty
    output.
    """
    if min_copies < 2:
        raise ValueError("a run has at least two copies")
    search_udf = tasks.make_text_udf(
        partial(_search_batch, min_words=min_words, min_copies=min_copies),
        _RUNS_RESULT_SCHEMA,
    )
    input_df = tasks.prepare_for_python_tasks(
        docs.select("doc_id", sanitized_text().alias("text"))
    )
    return input_df.select("doc_id", search_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def with_strongest_run(runs_df: DataFrame) -> DataFrame:
    """Add a ``strongest`` column holding the run with the highest length-to-period ratio.

    Ratios are compared exactly and ties go to the first run. The value is null if there are no runs.
    """
    is_stronger = "best IS NULL OR run.length * best.period > best.length * run.period"
    strongest = (
        f"aggregate(runs, get(runs, 0), (best, run) -> IF({is_stronger}, run, best))"
    )
    return runs_df.selectExpr("*", f"{strongest} AS strongest")


def _search_batch(batch: pa.Array, min_words: int, min_copies: int) -> pa.Array:
    texts = TextBuffer(batch)
    word_mask = texts.in_words()
    words = texts.runs(word_mask)
    word_bytes = tasks.packed(
        sizes_to_offsets(words.ends - words.starts), texts.data[word_mask]
    )
    word_ids = word_bytes.dictionary_encode().indices.to_numpy()
    # Append a unique sentinel to each text so that runs cannot cross text boundaries.
    symbols = np.insert(word_ids, words.bounds[1:], -1 - np.arange(len(texts)))
    text_offsets = words.bounds + np.arange(len(words.bounds))
    starts, lengths, periods = _find_runs(symbols, text_offsets, min_words, min_copies)
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    runs = tasks.record(
        start=starts - text_offsets[text_indices], length=lengths, period=periods
    )
    return tasks.record(
        n_words=words.counts,
        runs=tasks.to_list_array(np.searchsorted(starts, text_offsets), runs),
        collapsed=_remove_word_ranges(
            words, starts - text_indices + periods, starts - text_indices + lengths
        ),
    )


def _find_runs(
    symbols: np.ndarray, text_offsets: np.ndarray, min_words: int, min_copies: int
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start and then period."""
    forward_lce = LongestCommonExtensions(symbols)
    backward_lce = LongestCommonExtensions(symbols[::-1])
    last = len(symbols) - 1
    chunks = [np.zeros((3, 0), np.int64)]
    for points, periods, spacings in _iter_grid_points(
        text_offsets, min_words, min_copies
    ):
        matches = np.flatnonzero(symbols[points] == symbols[points + periods])
        points = points[matches]
        periods = periods[matches]
        spacings = spacings[matches]
        right_ext = forward_lce.lengths(points, points + periods)
        left_ext = backward_lce.lengths(last - points, last - points - periods) - 1
        is_first_point = (left_ext < spacings) & (left_ext + right_ext >= spacings)
        candidates = np.array(
            [points - left_ext, left_ext + right_ext + periods, periods]
        )
        chunks.append(candidates[:, is_first_point])
    # Deduplicate: the same span is also detected at multiples of its smallest period.
    candidates = np.concatenate(chunks, axis=1)
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    runs = candidates[:, run_start_mask(*candidates[:2])]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _iter_grid_points(
    text_offsets: np.ndarray, min_words: int, min_copies: int
) -> Iterator[list[np.ndarray]]:
    """Yield grid points, periods and spacings for every text and period, in bounded chunks."""
    text_lengths = np.diff(text_offsets) - 1
    max_periods = np.where(text_lengths >= min_words, text_lengths // min_copies, 0)
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    spacings = np.maximum(min_words, min_copies * periods) - periods
    point_counts = (np.repeat(text_lengths, max_periods) - periods) // spacings
    base_offsets = np.repeat(text_offsets[:-1] - 1, max_periods)
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(point_counts) // POINTS_PER_STEP)) + 1
    )
    for grids in np.split(np.arange(len(point_counts)), split_indices):
        ordinals = concat_ranges(np.ones_like(grids), point_counts[grids])
        grid_ids = np.repeat(grids, point_counts[grids])
        yield [
            base_offsets[grid_ids] + ordinals * spacings[grid_ids],
            periods[grid_ids],
            spacings[grid_ids],
        ]


def _remove_word_ranges(
    words: Spans, starts: np.ndarray, stops: np.ndarray
) -> pa.StringArray:
    """Return the texts with the words in each ``[start, stop)`` range removed."""
    texts = words.texts
    deltas = np.zeros(len(texts.data), np.int32)
    np.add.at(deltas, words.ends[starts - 1], 1)
    np.add.at(deltas, words.ends[stops - 1], -1)
    keep_mask = np.cumsum(deltas, out=deltas) == 0
    keep_mask[texts.bounds[1:] - 1] = False
    return tasks.packed(
        sizes_to_offsets(texts.count(keep_mask)), texts.data[keep_mask]
    ).cast(pa.string())
