"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\v\f\r",
    "x",
    "Two Words",
    "two words",
    "12345 ... !!!",
    "é É   \x1c\x85 \x00 nul",
    "😀 naïve 日本語のテキスト 😀\r\n😀 naïve 日本語のテキスト 😀\r\n",
    "a" * 3000,
    "ab " * 400,
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def sample_zipf_words(
    rng: random.Random, vocabulary: list[str], count: int
) -> list[str]:
    """Sample words from the vocabulary with a Zipf distribution."""
    return [vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(count)]


def apply_random_edits[T](
    rng: random.Random, items: Iterable[T], num_edits: int, choices: list[T]
) -> list[T]:
    """Return a copy of the items with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_removed] = rng.choices(choices, k=num_added)
    return items


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace only. If ``lower`` is set, lowercase A-Z only."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]
