import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm import queries, search, sketches, specs, tasks
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, sample_zipf_words, words
from tests.support import assert_equals_sql, make_df, sort_rows, rows

DOCUMENTS = "doc_id bigint, text string"
ITEMS = "item_id string, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    documents: list[tuple], items: list[tuple], depth: int, k1: int, b: int
) -> list:
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def bm25_score(query_terms: set, term_freqs: Counter) -> int:
        length_norm = k1 * (100 - b + b * term_freqs.total() * num_docs // total_terms)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms & term_freqs.keys()
        )

    result = []
    for item_id, query_terms in terms_by_item.items():
        top_docs = sort_rows(
            (-bm25_score(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:depth]
        result += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sort_rows(result)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    vocabulary = words(rng, 3000, "abcdeABÉé1")
    samples = (
        sample_zipf_words(rng, vocabulary, int(300 ** rng.random()))
        for _ in range(3000)
    )
    return [rng.choice(" -_,").join(["the", *doc_words]) for doc_words in samples]


@pytest.mark.parametrize(
    ("depth", "k1", "b", "entries"), [(50, 20, 50, 2**21), (3, 9, 100, 300)]
)
def test_rankings_match_brute_force(spark, monkeypatch, texts, depth, k1, b, entries):
    monkeypatch.setattr(search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(search, "BATCH_TERMS", entries // 5)
    documents = list(enumerate([*EDGE_CASE_TEXTS, *texts[40:], *[texts[7]] * 120]))[
        ::-1
    ]
    documents += [(None, texts[8]), (-4, texts[8]), (-4, texts[8])]
    items = [
        (f"item {n}", text)
        for n, text in enumerate([*texts[:40], *EDGE_CASE_TEXTS, "unheard"])
    ]
    items += [items[0], ("item 1", texts[2]), (None, texts[3])]
    index = search.build_index(make_df(spark, documents, DOCUMENTS), k1, b)
    result = search.search(
        index, make_df(spark, items, ITEMS).selectExpr("*", "1 AS terms"), depth
    )
    assert rows(result) == brute_force(documents, items, depth, k1, b)


def test_sketches_upper_bound_scores_and_prune_most_documents(spark, texts):
    index_table = (
        search.build_index(make_corpus(spark, texts)).rows.toArrow().combine_chunks()
    )
    shard = sketches.Shard(index_table.to_batches()[0])
    query_terms = np.unique(tasks.unpack_column(index_table["terms"], np.uint64)[1])[
        ::100
    ]
    exact_impacts = shard.impacts(query_terms, shard.by_width)
    assert (
        shard.ceilings(query_terms, shard.by_width).T * np.int64(3922) >= exact_impacts
    ).all()
    ranking = sketches.QueryRanking(
        query_terms, np.ones(len(query_terms), np.int64), 10
    )
    sketches.QueryBatch([ranking]).search(shard)
    assert (
        ranking.scores.tolist() == sorted(exact_impacts.sum(axis=1), reverse=True)[:10]
    )
    assert ranking.rescored < len(texts) / 5


@pytest.mark.parametrize(
    ("documents", "items"), [([], ["a"]), (["a", "b"], []), ([None], ["a"])]
)
def test_search_returns_no_rows_without_documents_or_queries(spark, documents, items):
    queries_df = make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    result = search.search(
        search.build_index(make_corpus(spark, documents)), queries_df
    )
    assert (result.columns, result.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_best_matches_query_matches_reference_sql(spark, data_root):
    folder = data_root / "sf0.01"
    result = queries.best_matches(spark, str(folder))
    assert [type_ for _, type_ in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_equals_sql(result, folder, specs.BEST_MATCHES_SQL)
