import math
import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import decontamination, latent
from skyledger.llm.decontamination import (
    LeakSearchConfig,
    flag_contaminated,
    longest_common_subsequence,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    sample_zipf_words,
    words,
)
from tests.support import make_df, rows

VOCABULARY = words(random.Random(0), 5000)
EXHAUSTIVE_SEARCH = LeakSearchConfig(candidate_cosine=-math.inf)


def benchmark(spark, texts):
    return make_df(spark, enumerate(texts), "item_id bigint, text string")


def reference_lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], (
                diagonal + 1 if x == y else max(row[j], row[j - 1])
            )
    return row[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices(range(6), k=rng.randrange(90)) for _ in "ab")
        assert longest_common_subsequence(a, b) == reference_lcs_length(a, b)


def test_distributed_svd_finds_top_singular_vectors(spark):
    rng = random.Random(2)
    topics = [VOCABULARY[start : start + 12] for start in (0, 12, 24)]
    texts = [" ".join(rng.choices(topics[n], k=45)) for n in (0, 0, 0, 1, 1, 2) * 10]
    corpus_df = (
        make_corpus(spark, texts).selectExpr("text", "1D AS weight").repartition(3)
    )
    idf, num_passages = latent.compute_idf(corpus_df)
    passages = latent.Passages(pa.array(texts))
    matrix = idf * [
        np.bincount(terms, minlength=latent.NUM_TERMS) for terms in passages.terms
    ]
    assert num_passages == len(matrix) == 120
    assert passages.norms(idf) == pytest.approx(
        np.linalg.norm(matrix, axis=1), rel=1e-5
    )
    exact_svd = np.linalg.svd(
        matrix / passages.norms(idf)[:, None], full_matrices=False
    )
    singular_values, singular_vectors = latent.randomised_svd(
        corpus_df, idf, rank=3, power_steps=2
    )
    assert singular_values == pytest.approx(exact_svd.S[:3], rel=0.01)
    assert np.linalg.norm(exact_svd.Vh[:3] @ singular_vectors, axis=0) == pytest.approx(
        1, abs=0.01
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 30_000])
def test_paraphrase_recall_against_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCAN", 2)
    rng = random.Random(3)
    items = [
        sample_zipf_words(rng, VOCABULARY, rng.randint(15, 60)) for _ in range(300)
    ]
    documents = [
        sample_zipf_words(rng, VOCABULARY, rng.randint(0, 150)) for _ in range(450)
    ]
    for i, item in enumerate(items):
        leak = apply_random_edits(rng, item, i % 5 * len(item) // 10, VOCABULARY)
        position = rng.randint(0, len(documents[i]))
        documents[i][position:position] = leak

    def contains_item(document, item):
        min_lcs = 0.6 * len(item)
        window_size = len(item) + latent.STRIDE
        windows = (
            document[start : start + window_size] for start in range(len(document))
        )
        return longest_common_subsequence(item, document) >= min_lcs and any(
            longest_common_subsequence(item, window) >= min_lcs for window in windows
        )

    expected = {
        (doc_id, item_id)
        for doc_id, document in enumerate(documents)
        for item_id, item in enumerate(items)
        if contains_item(document, item)
    }
    result = flag_contaminated(
        make_corpus(spark, map(" ".join, documents)),
        benchmark(spark, map(" ".join, items)),
    )
    actual = set(rows(result, "doc_id", "explode(item_ids)"))
    assert len(expected) > 290 and len(actual & expected) >= 0.97 * len(expected)
    assert {(i, i) for i in range(0, 300, 5)} <= actual
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = VOCABULARY[100:124]
    filler = VOCABULARY[200:208]
    paraphrase = " ".join(word if n % 2 else "so" for n, word in enumerate(question))
    item = ("q1", " ".join(question), "Forty-two")
    benchmark_df = make_df(spark, [item], "item_id string, text string, answer string")
    clean_texts = [
        f"so {' '.join(sample_zipf_words(random.Random(n), VOCABULARY, 20))}"
        for n in range(30)
    ]
    texts = [
        f"{paraphrase} {' '.join(filler)} FORTY TWO!",
        f"{paraphrase} forty-one",
        "forty two",
        *clean_texts,
    ]
    result = flag_contaminated(make_corpus(spark, texts), benchmark_df).filter(
        "contaminated"
    )
    assert rows(result) == [(0, True, ["q1"], 0.5)]


def test_handles_case_punctuation_cjk_and_long_empty_or_duplicate_items(spark):
    long_item = VOCABULARY[1000:1600]
    items = [
        "“What’s the capital—of France?”",
        "東京は日本の首都であり最大の都市です。",
        " ".join(long_item),
        None,
        "...",
    ]
    texts = [
        "Quiz: WHAT'S THE CAPITAL OF FRANCE",
        "ところで、東京は日本の首都であり最大の都市です",
        " ".join(long_item[200:400]),
        "the capital of France is what s missing",
        *EDGE_CASE_TEXTS,
    ]
    duplicated_df = benchmark(spark, items).union(benchmark(spark, items))
    result = flag_contaminated(
        make_corpus(spark, texts), duplicated_df, LeakSearchConfig(rank=16)
    )
    flagged = rows(result.filter("contaminated"), "doc_id", "item_ids")
    assert flagged == [(0, [0]), (1, [1]), (2, [2])]


def test_empty_benchmark_flags_no_documents(spark):
    result = flag_contaminated(
        make_corpus(spark, ["some words"]),
        benchmark(spark, []),
        LeakSearchConfig(rank=4),
    )
    assert rows(result) == [(0, False, [], 0.0)]


def test_finds_paraphrases_missing_rare_words_in_full_block(spark):
    rng = random.Random(8)
    items = [
        sample_zipf_words(rng, VOCABULARY, rng.randint(20, 60)) for _ in range(2100)
    ]
    total_bytes = sum(len(" ".join(item).encode()) + 16 for item in items)
    while total_bytes > decontamination.BLOCK_BYTES:
        total_bytes -= len(" ".join(items.pop()).encode()) + 16
    assert total_bytes > 0.9 * decontamination.BLOCK_BYTES
    documents = []
    # Synthetic paraphrases keep 40% or 50% of the words including the answer, or any 60%.
    # The rarest words are replaced first.
    for i, item in enumerate(items[:240]):
        keep_percent = (40, 50, 60)[i % 3]
        replaceable = range(len(item) - (5 if keep_percent < 60 else 0))
        rarest_first = sorted(replaceable, key=lambda n: -VOCABULARY.index(item[n]))
        replaced = rarest_first[: len(item) * (100 - keep_percent) // 100]
        leak = [f"{word}x" if n in replaced else word for n, word in enumerate(item)]
        prefix, suffix = (
            sample_zipf_words(rng, VOCABULARY, rng.randrange(60)) for _ in "ab"
        )
        documents.append(" ".join(prefix + leak + suffix))
    input_dfs = (make_corpus(spark, documents), benchmark(spark, map(" ".join, items)))
    expected, actual = (
        set(rows(flag_contaminated(*input_dfs, config), "doc_id", "explode(item_ids)"))
        for config in (EXHAUSTIVE_SEARCH, LeakSearchConfig())
    )
    assert sum((i, i) in expected for i in range(240)) == 240
    assert len(actual & expected) >= 0.97 * len(expected)


def test_verbatim_quote_is_not_retrieved_with_zeroed_latent_space(spark, monkeypatch):
    zero_svd = (np.ones(4), np.zeros((latent.NUM_TERMS, 4), np.float32))
    monkeypatch.setattr(decontamination, "randomised_svd", lambda *_: zero_svd)
    quote = " ".join(VOCABULARY[:30])
    result = flag_contaminated(make_corpus(spark, [quote]), benchmark(spark, [quote]))
    assert rows(result, "contaminated") == [(False,)]


def test_exhaustive_candidates_include_all_verified_passage_pairs(spark):
    rng = random.Random(9)
    small_vocab = VOCABULARY[:150]
    items = [
        sample_zipf_words(rng, small_vocab, count)
        for count in (1, 3, 7, 8, 15, 16, 33, 48, 59, 70, 140, 250)
    ]
    texts = []
    for item in items * 12:
        excerpt = item[rng.choice([0, rng.randrange(len(item))]) :][
            : rng.choice([36, 250])
        ]
        leak = apply_random_edits(
            rng, excerpt, rng.choice([0, rng.randrange(len(excerpt))]), small_vocab
        )
        prefix, suffix = (
            sample_zipf_words(rng, small_vocab, rng.randrange(50)) for _ in "ab"
        )
        texts.append(" ".join(prefix + leak + suffix))
    benchmark_df = benchmark(spark, map(" ".join, items))
    benchmark_df = benchmark_df.selectExpr(
        "*", f"IF(item_id % 2 = 0, '', '{small_vocab[5]}') AS answer"
    )
    corpus_df = make_corpus(spark, texts).select("text")
    idf, num_passages = latent.compute_idf(corpus_df)
    term_vectors = decontamination._compute_term_vectors(
        benchmark_df, corpus_df, num_passages, idf, rank=4
    )
    index = decontamination._BenchmarkIndex(
        benchmark_df, term_vectors, idf, EXHAUSTIVE_SEARCH
    )
    passages = latent.Passages(pa.array(["", *texts, "..."]))
    pairs = np.ndindex(len(passages), len(index.items))
    verified = {pair for pair in pairs if index._verify(passages, *pair)}
    assert len(verified) > 500 and verified <= {
        pair[:2] for pair in index._candidates(passages)
    }


def test_verbatim_passage_is_flagged_regardless_of_item_length(spark):
    item = VOCABULARY[1000:1600]
    filler = VOCABULARY[2000:2100]
    quotes = [item[start : start + 32] for start in (0, 568, *range(200, 217))]
    quotes += [item[300:360], item[300:331], item[300:400:2]]
    texts = [
        " ".join(filler[: 3 * n] + quote + filler[: n // 2])
        for n, quote in enumerate(quotes)
    ]
    benchmark_df = benchmark(spark, [" ".join(item)])
    result = flag_contaminated(
        make_corpus(spark, texts), benchmark_df, LeakSearchConfig(rank=16)
    )
    assert rows(result.filter("contaminated"), "doc_id") == [(n,) for n in range(20)]


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    passage_counts = []

    def spy_svd(texts_df, idf, rank):
        passage_counts.append(latent.compute_idf(texts_df)[1])
        return latent.randomised_svd(texts_df, idf, rank)

    monkeypatch.setattr(decontamination, "randomised_svd", spy_svd)
    rng = random.Random(10)
    quote = " ".join(VOCABULARY[:30])
    texts = [quote, *(" ".join(rng.choices(VOCABULARY, k=4)) for _ in range(50_000))]
    result = flag_contaminated(
        make_corpus(spark, texts), benchmark(spark, [quote]), LeakSearchConfig(rank=8)
    )
    assert passage_counts == [len(texts) + 1]
    assert rows(result.filter("contaminated"), "doc_id") == [(0,)]


def test_add_to_terms_matches_dense_matrix_product(monkeypatch):
    monkeypatch.setattr(latent, "_HALVES_PER_SORT", 7)
    rng = random.Random(11)
    texts = [
        " ".join(sample_zipf_words(rng, VOCABULARY, count))
        for count in (300, 0, 1, 16, 17, 32, 33)
    ]
    passages = latent.Passages(pa.array(texts))
    term_counts = np.array(
        [np.bincount(terms, minlength=latent.NUM_TERMS) for terms in passages.terms]
    )
    term_counts[:, 0] = 0
    matrix = (
        np.random.default_rng(0).integers(-9, 9, (len(passages), 3)).astype(np.float32)
    )
    product = np.ones((latent.NUM_TERMS, 3), np.float32)
    passages.add_to_terms(matrix, product)
    assert np.array_equal(product, 1 + term_counts.T @ matrix)
