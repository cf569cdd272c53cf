"""Compute document offsets and lengths in flat token files that have no index.

Each file is a single array of token ids with a separator id after each document. Tasks read it in
blocks and locate separators with one vectorized comparison. A prefix scan over per-block summaries
then gives each block the number of preceding documents and the start offset of its first document.
"""

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import materialize
from skyledger.operators.ordered import over_clause

_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` path and ``size`` in bytes of each file in a directory or glob."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length AS size")
    )


def find_document_spans(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document: ``file``, ``ordinal``, ``start``, ``n_tokens``, ``terminated``.

    ``files`` comes from ``list_token_files``, and ``dtype`` is the NumPy type of a token id.
    Ordinals and start offsets are zero-based per file, and ``n_tokens`` excludes the separator.

    Adjacent separators produce an empty document. Tokens after a file's last separator form an
    unterminated document, and trailing bytes after the last complete token are ignored. Empty files
    and rows with nulls produce no documents. Duplicate file entries are read only once.
    """
    spark = tasks.prepare(files.sparkSession)
    token_bytes = np.dtype(dtype).itemsize

    def find_end_offsets(batches):
        for block in (row for batch in batches for row in batch.to_pylist()):
            num_tokens = min(block_tokens, block["tokens"] - block["first"])
            data = _read(
                block["file"], token_bytes * block["first"], token_bytes * num_tokens
            )
            is_end = np.frombuffer(data, dtype, num_tokens) == separator
            if block["first"] + num_tokens == block["tokens"]:
                is_end = np.append(is_end, not is_end[-1])
            end_offsets = block["first"] + np.flatnonzero(is_end)
            yield pa.RecordBatch.from_pylist([{**block, "ends": end_offsets}])

    file_lengths = files.selectExpr(
        "file", f"size DIV {token_bytes} AS tokens"
    ).distinct()
    blocks = file_lengths.filter("file IS NOT NULL AND tokens > 0").selectExpr(
        "*", f"explode(sequence(0, tokens - 1, {block_tokens})) AS first"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    block_ends = materialize(
        blocks.repartition(num_partitions).mapInArrow(
            find_end_offsets, "file string, tokens long, first long, ends array<long>"
        )
    )
    prefix_window = over_clause(
        ["file"], ["first"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    summaries = block_ends.selectExpr(
        "file", "first", "size(ends) AS n", "array_max(ends) AS last"
    )
    prefix_stats = summaries.selectExpr(
        "file",
        "first",
        f"coalesce(sum(n) {prefix_window}, 0) AS documents_before",
        f"coalesce(max(last) {prefix_window}, -1) AS end_before",
    )
    boundaries = block_ends.join(prefix_stats, ["file", "first"]).withColumn(
        "previous", F.expr("slice(array_prepend(ends, end_before), 1, size(ends))")
    )
    spans = boundaries.selectExpr(
        "file",
        "tokens",
        "documents_before",
        "posexplode(arrays_zip(previous, ends)) AS (n, span)",
    )
    return spans.selectExpr(
        "file",
        "documents_before + n AS ordinal",
        "span.previous + 1 AS start",
        "span.ends - span.previous - 1 AS n_tokens",
        "span.ends < tokens AS terminated",
    )


def _read(file: str, offset: int, length: int) -> bytes:
    filesystem, path = FileSystem.from_uri(quote(file, safe=":/@"))
    with filesystem.open_input_file(path) as stream:
        return stream.read_at(length, offset)
