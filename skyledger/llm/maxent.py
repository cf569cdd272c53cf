"""A hashed maximum-entropy language model with a class-factored softmax.

Follows Goodman, "Classes for fast maximum entropy training" (2001) and the hashed features of
Mikolov et al., "Strategies for training large scale neural network language models" (2011).
Words are grouped into a hierarchy of classes whose root contains the whole vocabulary:

    P(word | history) = P(class | history) * P(subclass | class, history) * ...
                        * P(word | leaf class, history)

Every factor is a softmax over hashed n-gram and skip-gram features. With all weights at zero, the
model reduces to a unigram model with add-one smoothing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import (
    DOC_KEY,
    Workspace,
    select_with_key,
    select_keyed_texts,
    releasing_shuffles,
    materialize,
    sanitized_text,
)
from skyledger.llm.frequencies import most_frequent, sum_counts
from skyledger.llm.text import (
    TextBuffer,
    sizes_to_offsets,
    combine,
    splitmix64,
    concat_ranges,
    segmented_sum,
)
from skyledger.llm.word_classes import ClassTree
from skyledger.operators.joins import lookup_join

# Lags of the context words in each feature: a bigram, a trigram and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Hash of the end token, also used to pad the history at the start of a text.
_BOUNDARY = np.uint64(0)
_TOKENS_PER_STEP = 1 << 14
# Added to each weight's curvature so that rarely observed features get only small updates.
_DAMPING = 30


class Tokens:
    """Hashes of a batch's ASCII-lowercased words, with an end token appended to each text."""

    def __init__(self, texts: pa.Array):
        words = TextBuffer(pc.ascii_lower(texts)).words()
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY)
        self.counts = words.counts + 1
        self.bounds = sizes_to_offsets(self.counts)

    def contexts(self) -> np.ndarray:
        """Return the context hashes, with one row per feature template and one column per token."""
        lagged = {}
        for lag in {lag for template in FEATURE_TEMPLATES for lag in template}:
            lagged[lag] = np.roll(self.hashes, lag)
            pad_indices = concat_ranges(self.bounds[:-1], np.minimum(self.counts, lag))
            lagged[lag][pad_indices] = _BOUNDARY
        seeds = np.arange(1, len(FEATURE_TEMPLATES) + 1, dtype=np.uint64)[:, None]
        return np.stack(
            [
                reduce(combine, map(lagged.get, lags), seed)
                for lags, seed in zip(FEATURE_TEMPLATES, seeds)
            ]
        )


class Predictor:
    """The class tree and a weight table with one row per hashed (feature, class) pair."""

    def __init__(self, tree: ClassTree, table_bits: int):
        self.tree, self.table_bits = tree, table_bits
        self.weights = np.zeros((1 << table_bits, tree.log_priors.shape[1]), np.float32)

    def factors(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield token indices, weight rows, probabilities, outcomes and log priors per factor."""
        contexts = (tokens.contexts() >> 64 - self.table_bits).view(np.int64)
        ones = np.ones(self.weights.shape[1], np.float32)
        for start in range(0, len(tokens.hashes), _TOKENS_PER_STEP):
            chunk = slice(start, start + _TOKENS_PER_STEP)
            for indices, classes, outcomes in self.tree.choices(tokens.hashes[chunk]):
                salts = splitmix64(classes.astype(np.uint64)) >> 64 - self.table_bits
                rows = contexts[:, chunk].take(indices, axis=1) ^ salts.view(np.int64)
                scores = self.tree.log_priors.take(classes, axis=0)
                log_priors = scores.take(np.arange(len(scores)) * len(ones) + outcomes)
                for feature_rows in rows:
                    scores += self.weights.take(feature_rows, axis=0)
                np.exp(scores, out=scores)
                scores /= (scores @ ones)[:, None]
                yield start + indices, rows, scores, outcomes, log_priors

    def add_counts(
        self, texts: pa.Array, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate counts per weight. ``observed - expected`` is the log-likelihood gradient."""
        # Pack each pair of outcomes into one complex number to add both at once.
        expected_pairs = expected.view(np.complex64)
        for _, rows, probs, outcomes, _ in self.factors(Tokens(texts)):
            probs_by_pair = np.ascontiguousarray(probs.view(np.complex64).T)
            for row_offsets in rows * expected_pairs.shape[1]:
                np.add.at(observed.ravel(), 2 * row_offsets + outcomes, np.float32(1))
                for pair_index, pair_probs in enumerate(probs_by_pair):
                    np.add.at(
                        expected_pairs.ravel()[pair_index:], row_offsets, pair_probs
                    )

    def gains(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 ratio of each token's conditional to its unigram probability."""
        gains = np.zeros(len(tokens.hashes))
        for indices, _, probs, outcomes, log_priors in self.factors(tokens):
            gains[indices] += (
                np.log(probs[np.arange(len(indices)), outcomes]) - log_priors
            )
        return gains / math.log(10)


class FrequentWords:
    """Frequent word counts, broadcast so that most tokens skip a join. Results are unaffected."""

    def __init__(self, frequent: pa.Table):
        hashes = frequent["item"].to_numpy().view(np.uint64)
        counts = frequent["count"].to_numpy()
        order = np.argsort(hashes)
        # Append a sentinel so that every search terminates.
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.counts = np.append(counts[order], 0)
        self.shift = 63 - len(hashes).bit_length()
        bucket_starts = np.arange(1 << 64 - self.shift, dtype=np.uint64) << self.shift
        self.directory = np.searchsorted(self.hashes, bucket_starts).astype(np.int32)

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each token's count, returning 0 if it is not a frequent word."""
        positions = self.directory[(hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < hashes[pending]]
        return np.where(self.hashes[positions] == hashes, self.counts[positions], 0)

    def score(self, texts: pa.Array, predictor: Predictor) -> pa.StructArray:
        """Return each text's partial scores, along with its rare word hashes for a later join."""
        tokens = Tokens(texts)
        counts = self.counts_of(tokens.hashes)
        is_rare = counts == 0
        return tasks.record(
            n_tokens=tokens.counts,
            frequent_logs=segmented_sum(
                np.log10(counts + 1), tokens.bounds, np.float64
            ),
            gain=segmented_sum(predictor.gains(tokens), tokens.bounds, np.float64),
            rare=tasks.to_list_array(
                sizes_to_offsets(segmented_sum(is_rare, tokens.bounds)),
                tokens.hashes[is_rare].view(np.int64),
            ),
        )


@dataclass(frozen=True)
class MaxEntModel:
    """A trained maximum-entropy language model.

    ``counts`` covers the whole training vocabulary and stays distributed. ``mass`` is the
    denominator for add-one smoothing.
    """

    counts: DataFrame
    train_tokens: int
    mass: int
    frequent: FrequentWords
    predictor: Predictor


def train(
    docs: DataFrame,
    classes: int = 8,
    max_bits: int = 21,
    frequent_words: int = 1 << 18,
    epochs: int = 1,
) -> MaxEntModel:
    """Train a model on every token of every row. A null text contributes only an end token.

    ``classes`` is the branching factor of the class tree and must be even. Words are hashed into
    more cells than there are words, and colliding words share their cell's probability in
    proportion to their counts. The number of weight rows grows with the square root of the token
    count, and the number of updates with its logarithm. Cells and weight rows are broadcast, so
    each is capped at ``2 ** max_bits``.

    Each update aggregates the gradient and curvature over one mini-batch of documents across all
    tasks, then applies a damped Newton step to the weights.
    """
    if classes % 2:
        raise ValueError("classes must be even")
    spark = docs.sparkSession
    texts = tasks.prepare_for_python_tasks(select_keyed_texts(docs))

    def count_tokens(array):
        return np.unique(Tokens(array).hashes.view(np.int64), return_counts=True)

    counts = materialize(sum_counts(texts, count_tokens, "long"))
    num_tokens, vocab_size = counts.agg(
        F.expr("coalesce(sum(count), 0)"), F.count("*")
    ).first()
    tree = ClassTree(
        _smoothed_cell_counts(counts, min(vocab_size.bit_length() + 3, max_bits)),
        classes,
    )
    predictor = Predictor(tree, min(num_tokens.bit_length() // 2 + 5, max_bits))
    num_batches = max(num_tokens.bit_length() // 2 - 6, 4)
    with Workspace(spark) as workspace:
        batched = texts.select("text", F.pmod(F.hash("id"), num_batches).alias("batch"))
        batched = workspace.keep(batched, "batch")
        for step in range(num_batches * epochs):
            batch = batched.filter(F.col("batch") == step % num_batches).select("text")
            with releasing_shuffles(spark):
                observed, expected = _count_events(batch, predictor)
            # Features overlap, so each takes only a partial step. The decay averages out noise.
            learning_rate = 2.4 / len(FEATURE_TEMPLATES) / math.sqrt(1 + step / 2)
            predictor.weights += (
                learning_rate
                * (observed - expected)
                / ((observed + expected) / 2 + _DAMPING)
            )
            predictor.weights.clip(-5, 5, out=predictor.weights)
    frequent = FrequentWords(most_frequent(counts, frequent_words).toArrow())
    return MaxEntModel(
        counts, num_tokens, num_tokens + vocab_size + 1, frequent, predictor
    )


def score_texts(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Compute the log10 probability of each row's text, including duplicate rows.

    Output columns: ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (under the add-one unigram model), ``score`` and
    ``perplexity``. Null texts are treated as empty, and out-of-vocabulary words have a count of 0.
    Long texts are not truncated. Extra columns are ignored regardless of name, and empty input
    produces empty output.
    """
    input_df = tasks.prepare_for_python_tasks(
        select_with_key(docs, "doc_id", sanitized_text().alias("text"))
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent_bc = broadcast(model.frequent)
    predictor_bc = broadcast(model.predictor)
    score_udf = tasks.make_text_udf(
        lambda texts: frequent_bc.value.score(texts, predictor_bc.value),
        "n_tokens long, frequent_logs double, gain double, rare array<long>",
    )
    scored = input_df.select(*DOC_KEY, "doc_id", score_udf("text").alias("s"))
    scored = materialize(scored.select(*DOC_KEY, "doc_id", "s.*"))
    rare = scored.dropDuplicates(DOC_KEY).select(
        *DOC_KEY, F.explode("rare").alias("item")
    )
    rare = lookup_join(rare, model.counts, ["item"]).groupBy(*DOC_KEY)
    rare = rare.agg(
        F.count("*").alias("known"), F.expr("sum(log10(count + 1)) AS rare_logs")
    )
    base_scores = scored.join(rare, DOC_KEY, "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - size(rare) + coalesce(known, 0) AS n_known",
        f"{model.train_tokens}L AS train_tokens",
        f"frequent_logs + coalesce(rare_logs, 0) - n_tokens * log10({model.mass}) AS base_score",
        "gain",
    )
    return base_scores.selectExpr(
        "* EXCEPT (gain)",
        "base_score + gain AS score",
        "pow(10, -(base_score + gain) / n_tokens) AS perplexity",
    )


def _count_events(texts: DataFrame, predictor: Predictor) -> np.ndarray:
    predictor_bc = texts.sparkSession.sparkContext.broadcast(predictor)

    def accumulate(batches, totals):
        for batch in tasks.split_batches(batches):
            predictor_bc.value.add_counts(batch["text"], *totals)

    totals = tasks.tree_sum_arrays(texts, accumulate, (2, *predictor.weights.shape))
    predictor_bc.destroy()
    tasks.release_memory()
    return totals


def _smoothed_cell_counts(counts: DataFrame, bits: int) -> np.ndarray:
    """Sum add-one word counts per hash cell, spreading the unseen-word pseudocount uniformly."""

    def accumulate(batches, cell_counts):
        for batch in batches:
            cells = batch["item"].to_numpy().view(np.uint64) >> 64 - bits
            np.add.at(
                cell_counts, cells, batch["count"].to_numpy().astype(np.float32) + 1
            )

    return tasks.tree_sum_arrays(counts, accumulate, 1 << bits) + np.float32(2.0**-bits)
