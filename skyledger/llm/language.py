"""Identify languages with error-correcting output codes.

Each language is assigned a codeword, and each bit is learned by a logistic classifier on hashed
byte n-grams. A text is assigned to the nearest codeword by loss-weighted decoding (Escalera, Pujol
and Radeva, 2008): each bit's loss is weighted by its validation accuracy for that language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import Workspace, sanitized_text
from skyledger.llm.text import TextBuffer

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_TEXTS_PER_BATCH = 128
_DOCUMENTS_PER_SHARD = 500
_DOCUMENTS_PER_STEP = 16
_EPOCHS = 3
_LEARNING_RATE = 0.5
# Augment each training text with excerpts of these lengths, so the classifiers handle short texts.
_EXCERPT_LENGTHS = (20, 100)

_BYTES = np.arange(256, dtype=np.uint8)
_LETTER_OR_SPACE = np.where(
    (_BYTES - ord("a") < 26) | (_BYTES >= 0x80), _BYTES, ord(" ")
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language and large Hamming distances between rows.

    Up to seven languages use an exhaustive code, with one bit per two-way split. More languages use
    rows of a Hadamard matrix, which differ in half of their bits.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 7:
        bits = np.arange(1, max(2**num_languages // 2, 2)) >> rows & 1
    else:
        bits = (
            np.bitwise_count(rows & np.arange(1, 1 << (num_languages - 1).bit_length()))
            & 1
        )
    return 1 - 2 * bits.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        # Two extra columns act as placeholders for "undetermined" and for a missing runner-up.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            probabilities[:, 2:] = (
                self.decode(_extract_features(texts) @ self.weights)
                * has_letter[:, None]
            )
        second_best, best = np.sort(probabilities)[:, -2:].T
        return tasks.record(
            lang_pred=pa.array([UNDETERMINED] * 2 + self.languages).take(
                probabilities.argmax(1)
            ),
            score=best,
            ambiguous=(best > 0) & (best - second_best < min_margin),
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit classifier margins into per-language probabilities."""
        codewords = build_codewords(len(self.languages))
        bit_weights = self.reliability / self.reliability.sum(1, keepdims=True)
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (bit_weights * (codewords == sign)).T
            for sign in (1, -1)
        )
        # Scale the mean per-bit loss by the bits needed to encode a language, plus as many check bits.
        logits = -losses * 2 * np.log2(len(self.languages))
        likelihood = np.exp(logits - logits.max(1, keepdims=True))
        return likelihood / likelihood.sum(1, keepdims=True)

    def column(self, spark: SparkSession, min_margin: float = 0.1) -> Column:
        """Return a ``(lang_pred, score, ambiguous)`` struct column computed from ``text``.

        ``score`` is the probability of the nearest codeword, from 0 to 1. A text is ambiguous if
        the runner-up's probability is within ``min_margin`` of it. Texts that are null or have no
        letters are ``und`` with score 0, as are all texts if the model has no languages.
        """
        broadcast_model = tasks.prepare(spark).sparkContext.broadcast(self)
        return tasks.make_text_udf(
            lambda texts: broadcast_model.value.predict(texts, min_margin),
            "lang_pred string, score double, ambiguous boolean",
            max_rows=_TEXTS_PER_BATCH,
        )(sanitized_text())


def train_language_model(
    labelled_df: DataFrame, max_per_language: int = 1000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. Shards of the sample are fitted in parallel
    and their weights averaged. One eighth of the sample is held out to measure per-bit reliability.
    """
    spark = tasks.prepare(labelled_df.sparkSession)
    labelled_df = labelled_df.select(sanitized_text().alias("text"), "lang")
    labelled_df = labelled_df.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    lang_counts = dict(counts_df.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    codewords = build_codewords(len(lang_counts))
    shape = (_NUM_FEATURES, codewords.shape[1])
    if len(lang_counts) < 2:
        return LanguageModel(
            list(lang_counts), np.zeros(shape, np.float32), np.ones(codewords.shape)
        )

    def fit_shard(batches, weights):
        squared_gradients = np.full(shape, 1e-3, np.float32)
        for features, labels in _iter_training_batches(list(batches) * _EPOCHS):
            targets = codewords[labels]
            gradient = features.T @ (
                targets * (1 - np.tanh(targets * (features @ weights) / 2))
            )
            squared_gradients += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradients)

    def count_correct_bits(batches, counts):
        for features, labels in _iter_training_batches(batches):
            np.add.at(
                counts[0], labels, features @ mean_weights * codewords[labels] > 0
            )
            np.add.at(counts[1], labels, 1)

    with Workspace(spark) as workspace:
        sample = _sample_per_language(
            workspace, labelled_df, lang_counts, max_per_language
        )
        num_shards = sample.count() // _DOCUMENTS_PER_SHARD + 1
        train_df = (
            sample.filter("turn % 8 <> 0")
            .repartition(num_shards)
            .sortWithinPartitions("turn")
        )
        mean_weights = tasks.tree_sum_arrays(train_df, fit_shard, shape) / num_shards
        validation_df = sample.filter("turn % 8 = 0").coalesce(num_shards)
        correct, total = tasks.tree_sum_arrays(
            validation_df, count_correct_bits, (2, *codewords.shape)
        )
    return LanguageModel(list(lang_counts), mean_weights, (correct + 1) / (total + 2))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``model.column`` for every row, including duplicates.

    Ties go to the first language in code point order, and the text is flagged as ambiguous.
    Long texts are not truncated. Other columns are ignored regardless of their names, and empty
    input produces empty output.
    """
    prediction = model.column(docs.sparkSession, min_margin).alias("found")
    rows = tasks.prepare_for_python_tasks(docs.select("doc_id", "text"))
    return rows.select("doc_id", prediction).select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.column(docs.sparkSession, min_margin).alias("found")
    rows = tasks.prepare_for_python_tasks(docs).select(
        F.struct("*").alias("row"), prediction
    )
    identified = rows.filter(
        f"found.lang_pred <> '{UNDETERMINED}' AND NOT found.ambiguous"
    )
    return identified.select("row.*")


def _sample_per_language(
    workspace: Workspace,
    labelled_df: DataFrame,
    lang_counts: dict[str, int],
    max_per_language: int,
) -> DataFrame:
    """Sample each language's lowest-hash texts, adding a ``label`` and a random sort key ``turn``.

    ``lang_counts`` is used to filter out hashes too high to make the top ``max_per_language``
    before any shuffle.
    """
    sample_rates = F.lit(
        [1.2 * max_per_language / count for count in lang_counts.values()]
    )
    label = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast("int")
    hashed = labelled_df.select(
        label.alias("label"), "text", F.xxhash64("text").alias("draw")
    )
    candidates = workspace.keep(
        hashed.filter(
            F.col("draw") / 2.0**64 + 0.5 <= sample_rates[hashed.label]
        ).distinct()
    )
    max_sampled_hash = F.expr(
        f"array_max(slice(sort_array(collect_list(draw)), 1, {max_per_language}))"
    )
    thresholds = dict(candidates.groupBy("label").agg(max_sampled_hash).collect())
    threshold = F.array(
        *(F.lit(thresholds.get(label_id, 0)) for label_id in range(len(lang_counts)))
    )[candidates.label]
    return candidates.filter(candidates.draw <= threshold).selectExpr(
        "label", "text", "hash(draw) AS turn"
    )


def _iter_training_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in tasks.split_batches(batches, max_rows=_DOCUMENTS_PER_STEP):
        texts = batch["text"].to_pylist()
        texts += [
            text[max(len(text) - length, 0) // 2 :][:length]
            for length in _EXCERPT_LENGTHS
            for text in texts
        ]
        yield _extract_features(pa.array(texts)), np.tile(
            batch["label"].to_numpy(), 1 + len(_EXCERPT_LENGTHS)
        )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return L2-normalised square-root counts of hashed 2-, 3- and 4-byte grams of lowercased letters."""
    batch = TextBuffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "   ")
    )
    letters = _LETTER_OR_SPACE[np.append(batch.data, np.zeros(3, np.uint8))]
    four_grams = np.ndarray(len(batch.data), "<u4", letters, strides=(1,)).copy()
    row_offsets = np.repeat(
        np.arange(len(batch), dtype=np.uint32) << _FEATURE_BITS, np.diff(batch.bounds)
    )
    flat_indices = [
        row_offsets
        | (four_grams >> shift) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        for shift in (0, 8, 16)
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(batch) * _NUM_FEATURES
    )
    features = np.sqrt(counts.reshape(len(batch), _NUM_FEATURES), dtype=np.float32)
    return (
        features
        / np.sqrt(len(flat_indices) * np.diff(batch.bounds), dtype=np.float32)[:, None]
    )
