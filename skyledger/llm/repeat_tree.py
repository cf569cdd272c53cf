"""Find all maximal repeats, of any length, that start at the given positions.

Suffixes are sorted with an MSD radix sort. Those with the same prefix so far form a *bucket*, and
each pass reads their next ``width`` bytes. Identical chunks are merged into one *branch*, and each
bucket's branches are sorted and scanned for LCP intervals. A full-width branch shared by several
suffixes becomes a bucket in the next pass, which reads further, but only if it is left-diverse.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import DOC_KEY, Workspace
from skyledger.llm.suffix_array import (
    LEFT_DIVERSE,
    EnhancedSuffixArray,
    common_prefix_length,
)
from skyledger.llm.text import concat_ranges
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join

# A bucket over these branch or byte limits is retried with a smaller width until its branches merge.
SHARD_BRANCHES = 4096
SHARD_BYTES = 1 << 24

_GROWTH_FACTOR = 8
_SUFFIX_KEY = [*DOC_KEY, "start"]
_INTERVAL_SCHEMA = "repeat_id binary, length int, n_occurrences long, branch binary"


def maximal_repeats(
    workspace: Workspace, starts: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Return one row per occurrence, with the repeat's ``repeat_id``, ``length`` and ``n_occurrences``.

    ``starts`` holds a document key and a ``start``. If it includes a position, it must include all
    others with the same first ``min_length`` bytes. ``texts`` holds those documents' ``bytes``.
    """
    initial_cols = (
        "binary(NULL) AS bucket",
        f"{min_length} AS depth",
        f"{min_length} AS width",
    )
    suffixes = starts.selectExpr(*_SUFFIX_KEY, *initial_cols)
    results = []
    while not results or not suffixes.isEmpty():
        extended = workspace.keep(_extend_suffixes(suffixes, texts))
        branches = workspace.keep(
            extended.groupBy("bucket", "branch", "depth", "width").agg(
                F.expr("any_value(chunk) AS chunk"),
                F.expr("count(*) AS copies"),
                F.expr(
                    f"IF(min(before) = max(before), min(before), {LEFT_DIVERSE}) AS before"
                ),
            )
        )
        load_expr = (
            f"sum(greatest(1 / {SHARD_BRANCHES}, length(chunk) / {SHARD_BYTES}))"
        )
        bucket_loads = (
            branches.filter("width > 1")
            .groupBy("bucket")
            .agg(F.expr(f"{load_expr} AS load"))
        )
        skewed_buckets = workspace.keep(
            bucket_loads.filter("load > 1").select("bucket")
        )
        n_shards = branches.selectExpr(f"int(coalesce({load_expr}, 0)) + 1").first()[0]
        unskewed = lookup_join(branches, skewed_buckets, ["bucket"], "left_anti")
        sharded = unskewed.withColumn(
            "shard", F.pmod(F.xxhash64("bucket"), n_shards)
        ).groupBy("shard")
        intervals = sharded.applyInArrow(
            lambda shard: _scan(shard, min_length), _INTERVAL_SCHEMA
        )
        positions = extended.select(*_SUFFIX_KEY, "bucket", "branch", "depth", "width")
        results.append(lookup_join(positions, workspace.keep(intervals), ["branch"]))
        unfinished = branches.filter(
            f"length(chunk) = width AND copies > 1 AND before = {LEFT_DIVERSE}"
        )
        to_extend = lookup_join(
            positions, unfinished.select("branch"), ["branch"]
        ).selectExpr(
            *_SUFFIX_KEY,
            "branch AS bucket",
            "depth + width AS depth",
            f"width * {_GROWTH_FACTOR} AS width",
        )
        to_retry = lookup_join(positions, skewed_buckets, ["bucket"]).selectExpr(
            *_SUFFIX_KEY, "bucket", "depth", f"int(ceil(width / {_GROWTH_FACTOR**2}))"
        )
        suffixes = workspace.keep(to_extend.union(to_retry))
    return union_all(results).select(
        "repeat_id", "length", "n_occurrences", *_SUFFIX_KEY
    )


def _extend_suffixes(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each suffix's next ``chunk``, its ``branch`` hash and its preceding byte, ``before``."""
    suffix_list = F.collect_list(F.struct("start", "bucket", "depth", "width")).alias(
        "wanted"
    )
    prev_byte_expr = "int(conv(hex(substring(bytes, s.start, 1)), 16, 10))"
    chunk_expr = f"""struct(
        s.start AS start, s.depth AS depth, s.width AS width,
        coalesce(s.bucket, unhex(md5(substring(bytes, s.start + 1, s.depth)))) AS bucket,
        substring(bytes, s.start + s.depth + 1, s.width) AS chunk,
        IF(s.start = 0, {LEFT_DIVERSE}, {prev_byte_expr}) AS before)"""
    documents = suffixes.groupBy(*DOC_KEY).agg(suffix_list).join(texts, DOC_KEY)
    chunks = documents.selectExpr(
        *DOC_KEY, f"inline(transform(wanted, s -> {chunk_expr}))"
    )
    return chunks.selectExpr("*", "unhex(md5(concat(bucket, chunk))) AS branch")


def _scan(shard: pa.Table, min_length: int) -> pa.Table:
    """Return one row per branch of each LCP interval that closes within its bucket's chunks."""
    shard = shard.sort_by([("bucket", "ascending"), ("chunk", "ascending")])
    buckets = shard["bucket"].to_pylist()
    chunks = shard["chunk"].to_pylist()
    depths, widths, copies = (
        shard[name].to_numpy() for name in ("depth", "width", "copies")
    )
    # Identical suffixes ending in this chunk are added twice to register as a repeat, but counted once.
    add_twice = (copies > 1) & (np.fromiter(map(len, chunks), int) < widths)
    row_indices = np.repeat(np.arange(len(shard)), 1 + add_twice)
    lcp = [
        (
            int(depths[a]) + common_prefix_length(chunks[a], chunks[b])
            if buckets[a] == buckets[b]
            else 0
        )
        for a, b in zip(row_indices, row_indices[1:])
    ]
    prev_bytes = shard["before"].take(row_indices).to_pylist()
    esa = EnhancedSuffixArray(
        [chunks[i] for i in row_indices], row_indices, depths, prev_bytes, [*lcp, 0]
    )
    intervals = np.array(list(esa.maximal_repeats(min_length)), np.int64).reshape(-1, 3)
    lengths = intervals[:, 0]
    starts = row_indices[intervals[:, 1]]
    stops = row_indices[intervals[:, 2] - 1] + 1
    repeat_ids = [
        xxhash.xxh3_128_digest(buckets[start] + chunks[start][: length - depths[start]])
        for length, start in zip(lengths, starts)
    ]
    cum_copies = np.append(0, np.cumsum(copies))
    repeat_indices = np.repeat(np.arange(len(repeat_ids)), stops - starts)
    return pa.table(
        {
            "repeat_id": pa.array(repeat_ids, pa.binary()).take(repeat_indices),
            "length": lengths[repeat_indices].astype(np.int32),
            "n_occurrences": (cum_copies[stops] - cum_copies[starts])[repeat_indices],
            "branch": shard["branch"].take(concat_ranges(starts, stops - starts)),
        }
    )
