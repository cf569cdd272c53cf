"""Rank documents for each query in a table, using integer BM25 scores.

The index has one row per document, holding its exact term impacts and their max-sketch. It is built
with scans only and is never shuffled. Queries are broadcast in blocks of bounded size. Each task
keeps a running top-k per query, and computes exact scores only for documents whose sketch upper
bound could enter it. Only each task's top-k is shuffled, so neither a frequent term nor a large
group of duplicates becomes a hot key.

A term is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Terms are
identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import sketches, tasks
from skyledger.llm.corpus import MAX_DOC_ID, Workspace, materialize, sanitized_text
from skyledger.llm.text import Spans, TextBuffer, run_start_mask
from skyledger.operators.frames import union_all
from skyledger.operators.ordered import over_clause, with_running_aggregate

# Limit on total query terms and results per index scan. A block may exceed it by at most one query.
BLOCK_ENTRIES = 1 << 21
# Approximate number of query terms looked up in one batch.
BATCH_TERMS = 1 << 13

_TASKS_PER_MERGE = 1024
_RESULT_COLUMNS = ["item_id", "doc_id", "score"]


@dataclass(frozen=True)
class SearchIndex:
    """The materialized index ``rows`` and the count of documents with at least one term."""

    rows: DataFrame
    n_documents: int


def build_index(
    docs: DataFrame, k1_tenths: int = 20, b_percent: int = 50
) -> SearchIndex:
    """Index every row with at least one term, including duplicate and very long rows.

    Given ``N`` such rows with ``L`` terms in total, a term with frequency ``tf`` in a document of
    ``n`` terms has the impact ``10^9 * tf div (1000 * tf + k1_tenths * m)``, where ``m`` is
    ``100 - b_percent + b_percent * n * N div L``. Null text has no terms, and other columns are
    ignored regardless of name.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must be from 0 to 100"
        )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    texts = tasks.prepare_for_python_tasks(texts)
    doc_lengths = texts.select(
        tasks.make_text_udf(lambda t: pa.array(_terms(t).counts), "long")("text")
    )
    n_documents, n_terms = (
        doc_lengths.toDF("n").selectExpr("count_if(n > 0)", "sum(n)").first()
    )

    def build_entries(batch: pa.Array) -> pa.Array:
        spans = _terms(batch)
        bounds, terms, term_freqs = _counted(spans)
        scaled_lengths = [
            b_percent * n * n_documents // (n_terms or 1) for n in spans.counts.tolist()
        ]
        length_norms = np.repeat(
            k1_tenths * (100 - b_percent + np.array(scaled_lengths)), np.diff(bounds)
        )
        impacts = (
            1000
            * sketches.MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + length_norms)
        )
        return tasks.record(
            terms=tasks.packed(bounds, terms),
            impacts=tasks.packed(bounds, impacts.astype(np.int32)),
            sketch=sketches.build_sketches(bounds, terms, impacts),
        )

    return_type = "struct<terms: binary, impacts: binary, sketch: binary>"
    entry = tasks.make_text_udf(
        build_entries, return_type, max_rows=sketches.MAX_DOCUMENTS
    )("text")
    rows = texts.select("doc_id", entry.alias("entry")).select("doc_id", "entry.*")
    return SearchIndex(materialize(rows.filter("length(terms) > 0")), n_documents)


def search(index: SearchIndex, queries: DataFrame, depth: int = 50) -> DataFrame:
    """Return the top ``depth`` documents with a positive score per ``item_id``, ranked from 1.

    ``score`` is the sum, over the distinct terms of the item's ``text``, of impact times the IDF
    weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where ``df`` is the document frequency.
    Ties are broken by ``doc_id``, nulls last. Rows with the same ``item_id``, including null, form
    one query. A query with no indexed terms returns no rows, and the result is empty if either
    table is empty.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    with Workspace(tasks.prepare(queries.sparkSession)) as workspace:
        items = workspace.keep(_assign_query_blocks(queries, depth), "block")
        block_ids = [
            row.block for row in items.select("block").distinct().collect()
        ] or [0]
        blocks = (
            items.filter(F.col("block") == block_id) for block_id in sorted(block_ids)
        )
        return materialize(
            union_all(_search_block(workspace, index, block, depth) for block in blocks)
        )


def _terms(batch: pa.Array) -> Spans:
    texts = TextBuffer(pc.ascii_lower(batch))
    return texts.runs(
        texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80)
    )


def _counted(spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds, sorted hashes and frequencies of each text's distinct terms."""
    hashes = spans.hashes()
    hashes = hashes[np.argsort(sketches.sort_keys(spans.owners, hashes))]
    run_starts = np.flatnonzero(run_start_mask(spans.owners, hashes))
    return (
        np.searchsorted(run_starts, spans.bounds),
        hashes[run_starts],
        np.diff(run_starts, append=len(spans)),
    )


def _assign_query_blocks(queries: DataFrame, depth: int) -> DataFrame:
    """Return each item's distinct ``terms`` and its ``block`` id."""

    def hash_terms(batch: pa.Array) -> pa.Array:
        bounds, terms, _ = _counted(_terms(batch))
        return tasks.to_list_array(bounds, terms.view(np.int64))

    terms = tasks.make_text_udf(
        hash_terms, "array<bigint>", max_rows=sketches.MAX_DOCUMENTS
    )(sanitized_text())
    tokenized = queries.select("item_id", terms.alias("terms"))
    items = tokenized.selectExpr("item_id", "explode(terms) AS term").groupBy("item_id")
    items = items.agg(F.collect_set("term").alias("terms"))
    with_offsets = with_running_aggregate(
        items, [], ["item_id"], None, "sum", f"size(terms) + {depth}"
    )
    return with_offsets.selectExpr(
        "item_id", "terms", f"int(preceding DIV {BLOCK_ENTRIES}) AS block"
    )


def _compute_term_weights(index: SearchIndex, terms: np.ndarray) -> np.ndarray:
    """Compute each term's IDF weight by scanning the index's ``terms`` column."""
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    terms_bc = index.rows.sparkSession.sparkContext.broadcast(unique_terms)

    def count_doc_freqs(batches, totals):
        for batch in batches if len(totals) else ():
            doc_terms = np.sort(tasks.unpack_column(batch["terms"], np.uint64)[1])
            totals += doc_terms.searchsorted(
                terms_bc.value, "right"
            ) - doc_terms.searchsorted(terms_bc.value)

    doc_freqs = tasks.tree_sum_arrays(
        index.rows.select("terms"), count_doc_freqs, len(unique_terms), np.int64
    )
    terms_bc.destroy()
    ratios = (
        (2 * index.n_documents + 2) / (2 * doc_freq + 1)
        for doc_freq in doc_freqs.tolist()
    )
    return np.fromiter(
        (math.floor(1000 * math.log(ratio)) for ratio in ratios), np.int64
    )[inverse]


def _search_block(
    workspace: Workspace, index: SearchIndex, items: DataFrame, depth: int
) -> DataFrame:
    item_ids, term_lists = (
        c.combine_chunks() for c in items.drop("block").toArrow().columns
    )
    bounds = term_lists.offsets.to_numpy()
    terms = term_lists.flatten().to_numpy().view(np.uint64)
    block_bc = items.sparkSession.sparkContext.broadcast(
        (item_ids, bounds, terms, _compute_term_weights(index, terms))
    )

    def search_partition(batches):
        item_ids, bounds, terms, weights = block_bc.value
        rankings = [
            sketches.QueryRanking(terms[a:b], weights[a:b], depth)
            for a, b in pairwise(bounds)
        ]
        batch_starts = np.flatnonzero(run_start_mask(bounds[:-1] // BATCH_TERMS))
        query_batches = [
            sketches.QueryBatch(rankings[a:b])
            for a, b in pairwise([*batch_starts, len(rankings)])
        ]
        for batch in batches:
            for start in range(0, len(batch), sketches.MAX_DOCUMENTS):
                shard = sketches.Shard(batch.slice(start, sketches.MAX_DOCUMENTS))
                for query_batch in query_batches:
                    query_batch.search(shard)
        if rankings:
            query_indices = np.repeat(
                np.arange(len(rankings)), [len(ranking.ids) for ranking in rankings]
            )
            doc_ids, scores = np.hstack(
                [[ranking.ids, ranking.scores] for ranking in rankings]
            )
            yield pa.record_batch(
                [item_ids.take(query_indices), doc_ids, scores], names=_RESULT_COLUMNS
            )

    id_type = items.schema["item_id"].dataType.simpleString()
    hits = index.rows.mapInArrow(
        search_partition, f"item_id {id_type}, doc_id long, score long"
    )
    hits = hits.selectExpr(
        "*", f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS branch"
    )
    for partition_cols in (["item_id", "branch"], ["item_id"]):
        rank = F.expr(
            f"row_number() {over_clause(partition_cols, ['score DESC', 'doc_id'])}"
        )
        hits = hits.withColumn("rank", rank).filter(f"rank <= {depth}")
    columns = ("item_id", "rank", f"nullif(doc_id, {MAX_DOC_ID}) AS doc_id", "score")
    ranked = workspace.keep(hits.selectExpr(*columns))
    block_bc.destroy()
    return ranked
