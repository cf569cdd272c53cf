import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import periodic
from skyledger.llm.extensions import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    LongestCommonExtensions,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    split_words,
)
from tests.support import rows


def brute_force(
    words: list[str], min_words: int = 24, min_copies: int = 3
) -> tuple[list, list]:
    """Return periodic runs and the collapsed word list by trying every period at every position."""
    runs, dropped_positions = [], set()
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        for is_match, matches in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(matches))
            if is_match and size + period >= max(min_words, min_copies * period):
                run = words[start : start + size + period]
                if all(
                    run[shorter_period:] != run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, len(run), period))
                    dropped_positions.update(range(start + period, start + len(run)))
            start += size
    retained_words = [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]
    return sorted(runs, key=lambda run: run[::2]), retained_words


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a synthetic word list with nested and overlapping repeated phrases."""
    if not depth:
        return rng.choices(["a", "A", "é", "bb"], k=rng.randint(1, 3))
    phrase = [
        w for _ in range(rng.randint(1, 2)) for w in make_nested_repeats(rng, depth - 1)
    ]
    return apply_random_edits(
        rng, phrase * rng.randint(1, 5), rng.randrange(2), ["a", "bb"]
    )[:700]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@pytest.mark.parametrize("length", [2, 30, 31, 32, 400, 3000])
def test_longest_common_extensions_match_brute_force(length):
    rng = random.Random(length)
    symbols = apply_random_edits(
        rng, [n % 37 % 3 for n in range(length + 3)], 3, [0, 1]
    )[:length]
    pairs = [rng.sample(range(length), 2) for _ in range(3000)]
    expected = [len(os.path.commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs]
    assert (
        LongestCommonExtensions(np.array(symbols)).lengths(*np.array(pairs).T).tolist()
        == expected
    )


@pytest.mark.parametrize(("min_words", "min_copies"), [(24, 3), (1, 2)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_words, min_copies):
    rng = random.Random(min_words)
    texts = [" ".join(make_nested_repeats(rng, i % 5)) for i in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a " * 23, "a " * 23, "a " * 24, *texts[:5]]
    result = rows(periodic.find_runs(make_corpus(spark, texts), min_words, min_copies))
    assert sum(len(runs) > 1 for _, _, runs, _ in result) > 30
    for text, (_, n_words, runs, collapsed) in zip(texts, result, strict=True):
        expected = brute_force(split_words(text), min_words, min_copies)
        assert (
            [tuple(run.values()) for run in runs],
            split_words(collapsed),
        ) == expected
        assert n_words == len(split_words(text))


def test_results_are_independent_of_step_size(monkeypatch):
    texts = pa.array(
        [" ".join(make_nested_repeats(random.Random(seed), 4)) for seed in range(20)]
    )
    expected = periodic._search_batch(texts, 24, 3)
    monkeypatch.setattr(periodic, "POINTS_PER_STEP", 7)
    assert periodic._search_batch(texts, 24, 3) == expected


def test_collapse_preserves_whitespace_and_strongest_run_is_first_on_ties(spark):
    texts = [
        "Title\n\n" + "ha  ho\t" * 12 + "and\n" + "hi he " * 12 + "\nEnd ",
        "no loop",
    ]
    runs_df = periodic.with_strongest_run(periodic.find_runs(make_corpus(spark, texts)))
    assert rows(runs_df, "doc_id", "size(runs)", "strongest.start", "collapsed") == [
        (0, 2, 1, "Title\n\nha  ho\tand\nhi he \nEnd "),
        (1, 0, None, "no loop"),
    ]


def test_very_long_runs_are_detected_in_full(spark):
    phrase = " ".join(map(str, range(50_000)))
    runs_df = periodic.find_runs(
        make_corpus(spark, ["x " * 200_000, " ".join([phrase] * 3)])
    )
    assert rows(runs_df, "doc_id", "runs.length", "runs.period", "collapsed") == [
        (0, [200_000], [1], "x "),
        (1, [150_000], [50_000], phrase),
    ]
