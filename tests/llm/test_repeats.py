import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from skyledger.llm import frequencies, repeat_tree, repeats
from skyledger.llm.suffix_array import EnhancedSuffixArray
from skyledger.llm.text import TextBuffer
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, apply_random_edits, words
from tests.support import rows


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    documents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        d[n : n + length] for d in documents for n in range(len(d) - length + 1)
    )
    result = []
    for doc_id, data in enumerate(documents):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                removal_mask.count(b"x"),
                len(re.findall(b"x+", removal_mask)),
                remaining,
            )
        )
    return result


def make_overlapping_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    documents = [words(rng, rng.randint(1, 300)) for _ in range(15)]
    for _ in range(60):
        first, second = rng.choices(documents, k=2)
        spliced = first[: rng.randrange(200)] + second[rng.randrange(100) :]
        documents.append(
            apply_random_edits(rng, spliced, rng.randrange(4), ["x", "é", "è"])
        )
    return [*map(" ".join, documents + documents[:3]), *EDGE_CASE_TEXTS]


def test_interval_scan_finds_exactly_the_maximal_repeats():
    for seed in range(60):
        rng = random.Random(seed)
        strings = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(4)]
        min_length = rng.randint(1, 10)
        occurrences_by_substring = defaultdict(set)
        for doc_id, string in enumerate(strings):
            for start in range(len(string)):
                for end in range(start + min_length, len(string) + 1):
                    occurrences_by_substring[string[start:end].encode()].add(
                        (doc_id, start)
                    )
        with_sentinels = [
            f"{doc_id}{string}{doc_id}" for doc_id, string in enumerate(strings)
        ]
        expected = [
            (repeat, occurrences)
            for repeat, occurrences in sorted(occurrences_by_substring.items())
            if len({with_sentinels[doc_id][offset] for doc_id, offset in occurrences})
            > 1
            and len(
                {
                    with_sentinels[doc_id][offset + len(repeat) + 1]
                    for doc_id, offset in occurrences
                }
            )
            > 1
        ]
        suffix_array = EnhancedSuffixArray.of(TextBuffer(pa.array(strings)), min_length)
        positions = list(zip(suffix_array.owners, suffix_array.offsets))
        intervals = suffix_array.maximal_repeats(min_length)
        assert (
            sorted(
                (suffix_array.suffixes[lo][:n], set(positions[lo:hi]))
                for n, lo, hi in intervals
            )
            == expected
        )


@pytest.mark.parametrize(
    ("length", "shard_fragments"), [(200, 4096), (200, 3), (30, 50), (2, 50)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, length, shard_fragments
):
    monkeypatch.setattr(repeats, "SHARD_FRAGMENTS", shard_fragments)
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 40_000)
    texts = make_overlapping_texts(shard_fragments)
    assert rows(
        repeats.remove_repeats(make_corpus(spark, texts), length)
    ) == brute_force(texts, length)


def test_repeat_must_reach_min_length_within_one_document(spark):
    letters = "".join(words(random.Random(0), 300, "abcdefghij"))
    a = letters[:200]
    b = letters[200:399]
    c = letters[400:600]
    texts = [
        f"1{a}2",
        f"3{a}4",
        f"5{b}6",
        f"7{b}8",
        c[:100],
        c[100:],
        c,
        f"{c[:100]}\n{c[100:]}",
    ]
    removed = rows(
        repeats.remove_repeats(make_corpus(spark, texts)), "doc_id", "n_removed"
    )
    assert [count for _, count in removed] == [200, 200, 0, 0, 0, 0, 0, 0]


def all_maximal_repeats(texts: list[str | None], min_length: int) -> list[tuple]:
    """Find all maximal repeats by extending each repeated substring one byte at a time."""
    with_sentinels = [
        [-1 - doc_id, *(text or "").encode(), -1 - doc_id]
        for doc_id, text in enumerate(texts)
    ]
    seeds, result = defaultdict(list), []
    for doc_id, data in enumerate(with_sentinels):
        for start in range(len(data) - min_length - 1):
            seeds[bytes(data[start + 1 : start + 1 + min_length])].append(
                (doc_id, start)
            )
    pending = [(min_length, occurrences) for occurrences in seeds.values()]
    while pending:
        length, occurrences = pending.pop()
        if len({with_sentinels[doc_id][start] for doc_id, start in occurrences}) > 1:
            by_next_byte = defaultdict(list)
            for doc_id, start in occurrences:
                by_next_byte[with_sentinels[doc_id][start + length + 1]].append(
                    (doc_id, start)
                )
            result += [(length, len(occurrences), occurrences)] * (
                len(by_next_byte) > 1
            )
            pending += [(length + 1, group) for group in by_next_byte.values()]
    return sorted(result)


@pytest.mark.parametrize("per_shard", [4096, 12])
def test_repeat_groups_contain_all_maximal_repeats_and_occurrences(
    spark, monkeypatch, per_shard
):
    monkeypatch.setattr(repeats, "SHARD_FRAGMENTS", per_shard // 6)
    monkeypatch.setattr(repeat_tree, "SHARD_BRANCHES", per_shard)
    passage = "".join(words(random.Random(2), 300, "abcdefghij"))[:1000]
    texts = [
        f"A{passage}A",
        f"B{passage}B",
        passage[:700],
        passage[300:],
        "ab " * 45,
        None,
        "",
    ]
    texts += [
        f"{delimiter}{passage[::-1][:100]}{delimiter}" for delimiter in "0123456789+-*/"
    ]
    texts += make_overlapping_texts(1)[: 78 if per_shard > 100 else 30]
    groups = defaultdict(list)
    for *group_key, doc_id, start in rows(
        repeats.find_repeat_groups(make_corpus(spark, texts), 100)
    ):
        groups[tuple(group_key)].append((doc_id, start))
    actual = sorted(
        (length, count, occurrences)
        for (_, length, count), occurrences in groups.items()
    )
    assert actual == all_maximal_repeats(texts, 100)
    assert (1000, 2, [(0, 1), (1, 1)]) in actual
