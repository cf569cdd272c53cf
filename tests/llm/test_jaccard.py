import random

import pytest

from skyledger.llm import frequencies, jaccard, queries, specs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    split_words,
    words,
)
from tests.support import assert_equals_sql, make_df, rows


def brute_force(
    texts: list[str | None], shingle_size: int, percent: int
) -> list[tuple]:
    shingles = []
    for text in texts:
        tokens = split_words(text, lower=True)
        shingles.append(
            {
                tuple(tokens[n : n + shingle_size])
                for n in range(max(len(tokens) - shingle_size + 1, 1))
                if tokens
            }
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]
    components: dict[int, int] = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [
        (n, len(shingles[n]), components[n], len(neighbors[n]))
        for n in range(len(texts))
    ]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_and_link_counts_match_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard, "CELL_SETS", 6)
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(frequencies, "BUCKET_ITEMS", 5000)
    rng = random.Random(percent)
    vocabulary = words(rng, 3000)
    documents = [rng.choices(vocabulary, k=rng.randint(1, 150)) for _ in range(40)]
    for _ in range(200):
        original = rng.choice([rng.choice(documents), max(documents[:40], key=len)])
        documents.append(
            apply_random_edits(rng, original, rng.randrange(3), vocabulary[:30])
        )
    documents += [rng.choices(vocabulary[:3], k=rng.randint(1, 9)) for _ in range(60)]
    texts = [*map(" ".join, documents), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    result = jaccard.similarity_groups(make_corpus(spark, texts), size, percent)
    assert rows(result) == brute_force(texts, size, percent)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    base = "a b c d e f g h i"
    other = "j k l m n o p q r"
    texts = [f"{base} x", f"{base} y", base, f"{other} v", f"{other} w"]
    assert rows(jaccard.similarity_groups(make_corpus(spark, texts), 1, 90)) == [
        (0, 10, 0, 1),
        (1, 10, 0, 1),
        (2, 9, 0, 2),
        (3, 10, 3, 0),
        (4, 10, 4, 0),
    ]


def test_keeps_one_row_per_group_for_very_long_texts(spark):
    long_text = " ".join(words(random.Random(0), 30_000))
    records = [
        (7, f"{long_text} end"),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, None),
        (5, None),
    ]
    deduped_df = jaccard.drop_near_duplicates(
        make_df(spark, records, "doc_id bigint, text string")
    )
    assert rows(deduped_df) == [(3, long_text), (4, None), (5, None)]


def test_similar_documents_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    result = queries.similar_documents(spark, str(data_dir))
    assert_equals_sql(result, data_dir, specs.SIMILAR_DOCUMENTS_SQL)
