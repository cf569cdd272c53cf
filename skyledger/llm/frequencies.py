"""Compute corpus-wide frequencies of words, shingles and other items extracted from text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import DOC_KEY

# Target sizes per UDF call: bytes of text per lookup block, and items per counting bucket.
BLOCK_BYTES = 2 << 20
BUCKET_ITEMS = 1 << 19

_MIN_BLOCK_BYTES = 1 << 16
_ITEMS_PER_FLUSH = 1 << 18


def sum_counts(
    texts: DataFrame,
    count_fn: Callable[[pa.Array], tuple[pa.Array | np.ndarray, np.ndarray]],
    item_type: str,
    batch_bytes: int = tasks.BATCH_BYTES,
) -> DataFrame:
    """Apply ``count_fn`` to batches of ``text`` and return the total ``count`` per ``item``."""

    def merge_counts(tables):
        grouped = pa.concat_tables(tables).group_by("item", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["item", "count"])
            .to_batches()
        )

    def count_batches(batches):
        buffer = []
        for batch in tasks.split_batches(batches, batch_bytes):
            buffer.append(
                pa.table(list(count_fn(batch["text"])), names=["item", "count"])
            )
            if sum(map(len, buffer)) >= _ITEMS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_batches, f"item {item_type}, count long"
    )
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of a materialized ``sum_counts`` result, breaking ties by item.

    A log2 histogram of the counts filters out rare items first, so few rows end up in one task.
    """
    histogram = counts.groupBy(F.length(F.bin("count"))).count().collect()
    min_count, num_selected = 0, 0
    for bit_length, num_items in sorted(histogram, reverse=True):
        if num_selected < limit:
            min_count = 1 << bit_length - 1
            num_selected = num_selected + num_items
    return (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "item")
        .limit(limit)
    )


def map_with_frequencies[Items](
    texts: DataFrame,
    extract_fn: Callable[[pa.Table], Items],
    map_fn: Callable[[pa.Table, Items, np.ndarray], pa.Table],
    schema: str,
    bytes_per_item: int,
) -> DataFrame:
    """Map over blocks of keyed texts, supplying the corpus-wide frequencies of their items.

    ``extract_fn`` returns a block's items as an object with 64-bit ``hashes``. ``map_fn`` receives
    the block, its items and their frequency classes, and returns rows matching ``schema``. The
    class is ``ceil(log2(occurrences))``, so class 0 items are unique in the corpus. Equal items
    always share a class. Items are counted by short fingerprints, so collisions can overestimate a
    class but never underestimate it.

    Each block sends one packed row of distinct fingerprints to each counting bucket and receives
    one row in response. The shuffle therefore costs about five bytes per item, and a hot key adds
    only one entry per block.
    """
    spark = tasks.prepare(texts.sparkSession)
    total_bytes = texts.agg(
        F.expr("coalesce(sum(octet_length(text) + 16), 1)")
    ).first()[0]
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(
        -(-total_bytes // BLOCK_BYTES),
        min(4 * parallelism, -(-total_bytes // _MIN_BLOCK_BYTES)),
    )
    num_buckets = -(-total_bytes // (bytes_per_item * BUCKET_ITEMS))

    def encode_keys(items):
        """Pack each item's bucket into the high 32 bits and its fingerprint into the low 32."""
        return (items.hashes >> 32) * np.uint64(
            num_buckets
        ) >> 32 << 32 | items.hashes & 0xFFFFFFFF

    def build_requests(block):
        tasks.release_memory()
        unique_keys, counts = np.unique(
            encode_keys(extract_fn(block)), return_counts=True
        )
        bucket_ids, starts = np.unique(unique_keys >> 32, return_index=True)
        bounds = np.append(starts, len(unique_keys))
        return pa.table(
            {
                "bucket": bucket_ids.astype(np.int64),
                "asker": np.full(len(bucket_ids), block["block"][0].as_py()),
                "fingerprints": tasks.packed(bounds, unique_keys.astype(np.uint32)),
                "counts": tasks.packed(
                    bounds, np.minimum(counts, 0xFFFF).astype(np.uint16)
                ),
            }
        )

    def compute_frequency_classes(requests):
        bounds, fingerprints = tasks.unpack_column(requests["fingerprints"], np.uint32)
        inverse_indices = np.unique(fingerprints, return_inverse=True)[1]
        totals = np.bincount(
            inverse_indices, tasks.unpack_column(requests["counts"], np.uint16)[1]
        )
        classes = np.frexp(totals - 1)[1].astype(np.uint8)[inverse_indices]
        routing_keys = requests.select(["bucket", "asker"])
        return routing_keys.append_column("classes", tasks.packed(bounds, classes))

    def map_block(block, responses):
        tasks.release_memory()
        items = extract_fn(block)
        classes = tasks.unpack_column(responses.sort_by("bucket")["classes"], np.uint8)[
            1
        ]
        return map_fn(
            block, items, classes[np.unique(encode_keys(items), return_inverse=True)[1]]
        )

    partitioned = texts.withColumn(
        "block", F.pmod(F.xxhash64(*DOC_KEY), num_blocks)
    ).repartition("block")
    by_block = partitioned.dropDuplicates(["block", *DOC_KEY]).groupBy("block")
    requests = by_block.applyInArrow(
        build_requests, "bucket long, asker long, fingerprints binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        compute_frequency_classes, "bucket long, asker long, classes binary"
    )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(map_block, schema)
