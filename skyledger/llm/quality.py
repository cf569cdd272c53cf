"""Evaluate document quality with two fixed rules and an isolation forest over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import materialize, sanitized_text
from skyledger.llm.isolation import IsolationForest
from skyledger.llm.text import Spans, TextBuffer, combine, segmented_sum, hash_ngrams

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Anomaly score threshold, used unless the labels include both good and bad documents.
DEFAULT_THRESHOLD = 0.65

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_odd_ends",
)

# Isolation forest features. These are ratios, so they don't depend on document length.
_FEATURE_EXPRESSIONS = (
    "word_chars / n_words",
    "n_symbols / word_chars",
    "n_capitals / word_chars",
    "n_non_letters / word_chars",
    "n_odd_ends / n_words",
    "n_dup_lines / n_lines",
    "n_repeat_words / n_words",
)
# Mild repetition, such as a heading repeated in a footer, is rare but harmless, so these ratios are
# clipped to a floor. The defaults apply unless the labels include both good and bad documents.
_DEFAULT_FLOORS = {"n_dup_lines / n_lines": 0.5, "n_repeat_words / n_words": 0.3}
_SCORE_STEPS = 1000
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the full-text ``STATISTICS`` and ``base_failed`` for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code
    points in words. ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a repeated trigram. ``n_odd_ends`` counts words that end in a non-letter
    ASCII character. A text fails the base rules if it is too short or too repetitive. Null texts
    are treated as empty and therefore fail.
    """
    stats_udf = tasks.make_text_udf(
        _compute_batch_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    input_df = tasks.prepare_for_python_tasks(docs.select("doc_id", "text"))
    statistics = input_df.select(
        "doc_id", stats_udf(sanitized_text()).alias("s")
    ).select("doc_id", "s.*")
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return statistics.selectExpr("*", f"{fail_condition} AS base_failed")


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, num_trees: int = 200, rows_per_tree: int = 256
) -> DataFrame:
    """Extend ``compute_rule_statistics`` with ``kept``, ``anomaly_score`` and ``threshold``.

    A row is kept if it passes the base rules and its score is at most the threshold. Rows that fail
    the base rules have a null score. Each tree is fitted on ``rows_per_tree`` rows sampled from all
    passing rows. ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored). The
    threshold and the floor for each repetition ratio are calibrated to minimize misclassified
    labels.

    Duplicate rows get identical results, null texts are treated as empty, and long texts are not
    truncated. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    statistics = materialize(compute_rule_statistics(docs))
    floors = fit_repetition_floors(statistics, labels)
    clipped_ratios = (
        f"greatest({ratio}, {floors.get(ratio, 0)}D)" for ratio in _FEATURE_EXPRESSIONS
    )
    features = F.expr(
        f"IF(base_failed, NULL, array({', '.join(clipped_ratios)}))"
    ).alias("features")
    passing = statistics.filter("NOT base_failed").select("doc_id", features)
    forest = IsolationForest.grow(
        _sample_features(passing, num_trees * rows_per_tree), num_trees, rows_per_tree
    )
    scored = statistics.withColumn("anomaly_score", _anomaly_score(forest, features))
    threshold = calibrate_threshold(scored, labels)
    return scored.selectExpr(
        *statistics.columns,
        f"NOT base_failed AND anomaly_score <= {threshold}D AS kept",
        "anomaly_score",
        f"{threshold}D AS threshold",
    )


def fit_repetition_floors(statistics: DataFrame, labels: DataFrame) -> dict[str, float]:
    """For each repetition ratio on its own, find the cutoff that best separates good and bad rows."""
    passing = statistics.filter("NOT base_failed")
    return {
        ratio: calibrate_threshold(
            passing.selectExpr("doc_id", f"{ratio} AS anomaly_score"), labels, default
        )
        for ratio, default in _DEFAULT_FLOORS.items()
    }


def calibrate_threshold(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> float:
    """Return the median of the ``anomaly_score`` thresholds that misclassify the fewest labels."""
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    labeled = scored.join(valid_labels, "doc_id").filter("anomaly_score IS NOT NULL")
    labeled = labeled.groupBy(
        labeled.quality.cast("int"), F.ceil(labeled.anomaly_score * _SCORE_STEPS)
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for quality, score_bin, count in labeled.count().collect():
        histogram[quality, score_bin] = count
    if not histogram.any(axis=1).all():
        return default
    bad_kept, good_kept = histogram.cumsum(axis=1)
    gain = good_kept - bad_kept
    best_bins = np.flatnonzero(gain == gain.max())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _sample_features(passing: DataFrame, size: int) -> np.ndarray:
    """Uniformly sample the features of ``size`` rows, filtering out most rows before the sort."""
    hashed = passing.selectExpr(
        "xxhash64(doc_id, features) / pow(2, 64) + 0.5 AS draw", "features"
    )
    candidates = hashed.filter(F.col("draw") * passing.count() <= 1.2 * size).distinct()
    features = (
        candidates.orderBy("draw").limit(size).toArrow()["features"].combine_chunks()
    )
    return features.flatten().to_numpy().reshape(-1, len(_FEATURE_EXPRESSIONS))


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def score_batch(rows: pa.Array) -> pa.Array:
        is_null = rows.is_null().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(rows))
        scores[~is_null] = forest.scores(
            rows.flatten().to_numpy().reshape(-1, len(_FEATURE_EXPRESSIONS))
        )
        return pa.array(scores, mask=is_null)

    return F.arrow_udf(score_batch, "double")(features)


def _compute_batch_statistics(array: pa.Array) -> pa.StructArray:
    texts = TextBuffer(array)
    word_mask = texts.in_words()
    words = texts.runs(word_mask)
    uppercase_mask = texts.between("A", "Z")
    non_letter_mask = (
        word_mask & (texts.data < 0x80) & ~uppercase_mask & ~texts.between("a", "z")
    )
    n_lines, n_distinct_lines = _count_lines(texts.lines(), words)
    return tasks.record(
        n_words=words.counts,
        word_chars=texts.count(word_mask & (texts.data & 0xC0 != 0x80)),
        n_symbols=texts.count(_IS_SYMBOL[texts.data]),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=segmented_sum(_repeated_window_mask(words), words.bounds),
        n_lines=n_lines,
        n_capitals=texts.count(uppercase_mask),
        n_non_letters=texts.count(non_letter_mask),
        n_odd_ends=segmented_sum(non_letter_mask[words.ends - 1], words.bounds),
    )


def _count_lines(lines: Spans, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_first = np.zeros(len(lines), bool)
    is_first[np.unique(combine(lines.hashes(), lines.owners), return_index=True)[1]] = (
        True
    )
    return segmented_sum(has_words, lines.bounds), segmented_sum(
        has_words & is_first, lines.bounds
    )


def _repeated_window_mask(words: Spans) -> np.ndarray:
    starts, hashes = hash_ngrams(words, words.hashes(), 3)
    per_text_hashes = combine(hashes, words.owners[starts])
    _, inverse, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(words), bool)
    covered[starts[counts[inverse] > 1, None] + np.arange(3)] = True
    return covered
