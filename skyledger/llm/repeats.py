"""Find and remove long repeated substrings in a corpus, using suffix arrays.

A suffix array of the whole corpus is too large for one task, so suffixes are sharded by content.
Each window of ``min_length`` bytes has an *anchor*, its minimizer (lowest-hash substring), so equal
windows have equal anchors. A *fragment* is a run of consecutive windows with the same anchor.
Fragments whose anchor occurs once are dropped, and the rest are deduplicated and sharded by anchor.
Each shard builds an enhanced suffix array and scans it for maximal repeats. This finds every
repeated byte and the start of every maximal repeat. ``repeat_tree`` extends those repeats past
their fragment boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import (
    DOC_KEY,
    MAX_DOC_ID,
    Workspace,
    select_with_key,
    select_keyed_texts,
    materialize,
    sanitized_text,
    join_doc_results,
)
from skyledger.llm.frequencies import map_with_frequencies
from skyledger.llm.repeat_tree import maximal_repeats
from skyledger.llm.suffix_array import EnhancedSuffixArray
from skyledger.llm.text import (
    Spans,
    TextBuffer,
    splitmix64,
    concat_ranges,
    run_start_mask,
)
from skyledger.operators.joins import broadcast_if_small, lookup_join

# Target number of distinct fragments per shard. An anchor with more is skewed and is split by window.
SHARD_FRAGMENTS = 4096

_WINDOWS_PER_STEP = 1 << 15
_MEMBER_SCHEMA = "fragment binary, offset int, length int"


def find_repeat_groups(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return all maximal repeats of at least ``min_length`` bytes, one row per occurrence.

    Columns: ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. A repeat is
    maximal if it can't be extended to either side without losing an occurrence. Repeats nest, so
    the row count can be quadratic in the size of a near-duplicate cluster or a periodic text. Edge
    cases are handled as in ``remove_repeats``.
    """
    with Workspace(docs.sparkSession) as workspace:
        occurrences, fragment_repeats = _find_maximal_repeats(
            workspace, docs, min_length
        )
        starts = lookup_join(occurrences, fragment_repeats, ["fragment"])
        starts = workspace.keep(starts.selectExpr(*DOC_KEY, "start + offset AS start"))
        doc_keys_and_count = workspace.keep_counted(starts.select(*DOC_KEY).distinct())
        texts = select_with_key(docs, sanitized_text().cast("binary").alias("bytes"))
        texts = workspace.keep(
            join_doc_results(texts, *doc_keys_and_count, "inner").dropDuplicates(
                DOC_KEY
            )
        )
        return materialize(
            maximal_repeats(workspace, starts, texts, min_length).selectExpr(
                "lower(hex(repeat_id)) AS repeat_id",
                "length",
                "n_occurrences",
                f"nullif(id, {MAX_DOC_ID}) AS doc_id",
                "start",
            )
        )


def find_repeated_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Return the key and merged span ``starts`` and ``ends`` of each document with a repeat."""
    with Workspace(docs.sparkSession) as workspace:
        occurrences, fragment_repeats = _find_maximal_repeats(
            workspace, docs, min_length
        )
        # A fragment is too short to hold two non-overlapping repeats.
        fragment_spans = fragment_repeats.groupBy("fragment").agg(
            F.expr("min(offset) AS low"), F.expr("max(offset + length) AS high")
        )
        doc_spans = lookup_join(occurrences, fragment_spans, ["fragment"]).groupBy(
            *DOC_KEY
        )
        doc_spans = doc_spans.agg(
            F.expr("sort_array(collect_list(start + low)) AS lows"),
            F.expr("sort_array(collect_list(start + high)) AS highs"),
        )
        return materialize(
            doc_spans.selectExpr(
                *DOC_KEY,
                "filter(lows, (low, n) -> coalesce(get(highs, n - 1) < low, TRUE)) AS starts",
                "filter(highs, (high, n) -> coalesce(high < get(lows, n + 1), TRUE)) AS ends",
            )
        )


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove repeated substrings from every row.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at
    another position, in any document. All occurrences are removed, which may split a multi-byte
    character. Null text is treated as empty. Duplicate rows count as one document and don't match
    each other. Long texts are not truncated. Other columns are ignored regardless of name, and
    empty input gives empty output.
    """
    spans = find_repeated_spans(docs, min_length)
    n_spans = spans.agg(F.expr("coalesce(sum(size(starts)), 0)")).first()[0]
    texts = select_with_key(
        docs, "doc_id", sanitized_text().cast("binary").alias("bytes")
    )
    between_spans = """
        zip_with(array_prepend(ends, 0), array_append(starts, length(bytes)),
                 (after, before) -> string(substring(bytes, after + 1, before - after)))"""
    cleaned = join_doc_results(texts, spans, n_spans).selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "bigint(coalesce(array_size(starts), 0)) AS n_spans",
        f"coalesce(binary(array_join({between_spans}, '')), bytes) AS kept",
    )
    n_removed_expr = "n_bytes - length(kept) AS n_removed"
    return cleaned.selectExpr("doc_id", "n_bytes", n_removed_expr, "n_spans", "kept")


@dataclass(frozen=True)
class Fragments:
    """The fragments of a batch of texts, and the ``hashes`` of their anchors."""

    spans: Spans
    hashes: np.ndarray

    @classmethod
    def of(cls, array: pa.ChunkedArray, min_length: int) -> "Fragments":
        texts = TextBuffer(array)
        anchor_length = -(-min_length // 3)
        anchors = _minimizer_positions(texts, min_length, anchor_length)
        tail_lengths = np.minimum(np.diff(texts.bounds), min_length)
        anchors[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = -1
        run_starts = np.flatnonzero(run_start_mask(anchors))
        valid_runs = np.flatnonzero(anchors[run_starts] >= 0)
        starts = run_starts[valid_runs]
        anchor_starts = anchors[run_starts[valid_runs]].astype(np.int64)
        # Hash in chunks: a text of one repeated byte has an anchor at every position.
        chunks = np.array_split(
            anchor_starts, len(anchor_starts) // _WINDOWS_PER_STEP + 1
        )
        return cls(
            Spans(texts, starts, run_starts[valid_runs + 1] - 1 + min_length),
            np.concatenate(
                [
                    Spans(texts, chunk, chunk + anchor_length).hashes()
                    for chunk in chunks
                ]
            ),
        )


def _minimizer_positions(
    texts: TextBuffer, min_length: int, anchor_length: int
) -> np.ndarray:
    """Return the leftmost lowest-hash position in the window starting at each byte."""
    n_candidates = min_length - anchor_length + 1
    positions = np.zeros(len(texts.data), np.int32)
    for start in range(0, len(positions), _WINDOWS_PER_STEP):
        prefixes = texts.eights[start : start + _WINDOWS_PER_STEP + n_candidates - 1]
        min_keys = splitmix64(prefixes << 64 - 8 * min(anchor_length, 8)) << 32
        min_keys |= np.arange(start, start + len(prefixes), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        positions[start : start + len(min_keys)] = min_keys.astype(np.int32)
    return positions


def _find_maximal_repeats(
    workspace: Workspace, docs: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fragment's occurrences, and the longest maximal repeat at each of its offsets."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    occurrences = workspace.keep(
        map_with_frequencies(
            select_keyed_texts(docs),
            lambda block: Fragments.of(block["text"], min_length),
            _find_shared_fragments,
            "id long, variant long, start int, anchor long, fragment binary, content binary",
            bytes_per_item=-(-min_length // 3),
        )
    )
    fragments = workspace.keep(
        occurrences.groupBy("anchor", "fragment").agg(
            F.expr("count(*) AS copies"), F.expr("any_value(content, TRUE) AS content")
        )
    )
    anchor_counts = fragments.groupBy("anchor").count()
    skewed_anchors = workspace.keep(
        anchor_counts.filter(F.col("count") > SHARD_FRAGMENTS).select("anchor")
    )
    skewed_anchors = broadcast_if_small(skewed_anchors, skewed_anchors.count())
    shard_id = F.pmod("anchor", fragments.count() // SHARD_FRAGMENTS + 1)
    sharded = fragments.join(skewed_anchors, "anchor", "left_anti").withColumn(
        "shard", shard_id
    )
    shard_repeats = sharded.groupBy("shard").applyInArrow(
        lambda shard: _scan_shard(shard, min_length), _MEMBER_SCHEMA
    )
    skewed_repeats = _split_skewed_anchors(
        fragments.join(skewed_anchors, "anchor", "left_semi"), min_length
    )
    return occurrences.select(*DOC_KEY, "start", "fragment"), shard_repeats.unionByName(
        skewed_repeats
    )


def _find_shared_fragments(
    block: pa.Table, fragments: Fragments, classes: np.ndarray
) -> pa.Table:
    """Return fragments whose anchor recurs. Only the first copy in each block carries ``content``."""
    shared = np.flatnonzero(classes)
    texts = fragments.spans.texts
    starts = fragments.spans.starts[shared]
    ends = fragments.spans.ends[shared]
    doc_indices = fragments.spans.owners[shared]
    data = texts.data.tobytes()
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)),
        "V16",
    )
    contents = [None] * len(shared)
    for first in np.unique(digests, return_index=True)[1]:
        contents[first] = data[starts[first] : ends[first]]
    return pa.table(
        {
            **{column: block[column].take(doc_indices) for column in DOC_KEY},
            "start": (starts - texts.bounds[doc_indices]).astype(np.int32),
            "anchor": fragments.hashes[shared].view(np.int64),
            "fragment": tasks.packed(np.arange(len(shared) + 1), digests),
            "content": pa.array(contents, pa.binary()),
        }
    )


def _scan_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Return one row per suffix that starts with a maximal repeat, with the longest one's length."""
    # A fragment with multiple copies is added twice to register as a repeat, but reported once.
    row_indices = np.append(
        np.arange(len(shard)), np.flatnonzero(shard["copies"].to_numpy() > 1)
    )
    esa = EnhancedSuffixArray.of(
        TextBuffer(shard["content"].take(row_indices)), min_length
    )
    max_lengths = np.zeros(len(esa.suffixes), np.int32)
    for length, start, stop in reversed(list(esa.maximal_repeats(min_length))):
        max_lengths[start:stop] = length
    ranks = np.flatnonzero((max_lengths > 0) & (esa.owners < len(shard)))
    return pa.table(
        {
            "fragment": shard["fragment"].take(esa.owners[ranks]),
            "offset": esa.offsets[ranks].astype(np.int32),
            "length": max_lengths[ranks],
        }
    )


def _split_skewed_anchors(fragments: DataFrame, min_length: int) -> DataFrame:
    """Find repeated windows for anchors too large for one shard.

    Each window is the root of its own LCP interval tree.
    """
    windows = fragments.selectExpr(
        "*", f"explode(sequence(0, length(content) - {min_length})) AS offset"
    ).selectExpr(
        f"unhex(md5(substring(content, offset + 1, {min_length}))) AS root",
        f"{min_length} AS length",
        "fragment",
        "offset",
        "copies",
    )
    counts = windows.groupBy("root").agg(F.sum("copies").alias("n_occurrences"))
    repeated = lookup_join(
        windows.drop("copies"), counts.filter("n_occurrences > 1"), ["root"]
    )
    return repeated.select("fragment", "offset", "length")
