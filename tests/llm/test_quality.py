import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import quality, queries
from skyledger.llm.isolation import IsolationForest
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, split_words, words
from tests.support import make_df, rows

BASE_COLUMNS = ("doc_id", *quality.STATISTICS[:5], "base_failed")


def brute_force(doc_id: int, text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "longer than eight",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    numbers = [str(n) for n in range(100)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        *(numbers[:n] + numbers[:25] for n in (75, 74)),
    ]
    texts += [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases)]
    result = rows(
        quality.compute_rule_statistics(make_corpus(spark, texts)), *BASE_COLUMNS
    )
    assert result == [brute_force(*row) for row in enumerate(texts)]
    assert [row[-1] for row in result[-4:]] == [True, False, False, True]


def test_isolation_forest_scores_outliers_above_inliers():
    samples = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.grow(samples, trees=100, rows_per_tree=256)
    inlier_score, outlier_score = forest.scores(np.array([[0.0, 0, 0], [5, -5, 5]]))
    assert inlier_score < 0.45 and outlier_score > 0.7
    constant_data_forest = IsolationForest.grow(
        np.ones((40, 2)), trees=5, rows_per_tree=16
    )
    assert constant_data_forest.scores(np.ones((1, 2))) == pytest.approx([0.5])


def test_calibrated_threshold_separates_classes_or_falls_back_to_default(spark):
    score_rows = [
        (0, 0.3),
        (1, 0.5),
        (2, 0.7),
        (3, 0.9),
        (4, None),
        (5, 0.95),
        (6, 0.8),
    ]
    scores_df = make_df(spark, score_rows, "doc_id bigint, anomaly_score double")
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
        (5, 1),
        (5, 1),
        (6, None),
        (None, 0),
    ]
    labels_df = make_df(spark, label_rows, "doc_id bigint, quality int")
    assert quality.calibrate_threshold(scores_df, labels_df) == pytest.approx(
        0.6, abs=0.002
    )
    assert (
        quality.calibrate_threshold(scores_df, labels_df.filter("quality = 1"))
        == quality.DEFAULT_THRESHOLD
    )


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    docs = queries.read_table(spark, data_dir)
    evaluated_df = quality.evaluate_quality(docs, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = evaluated_df.filter("doc_id % 2 = 1 AND NOT base_failed").join(
        labels_df, "doc_id"
    )
    predictions_df = held_out_df.selectExpr("quality", "int(kept) AS kept")
    pass_rate_by_label = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


@pytest.mark.parametrize("repeated", ["lines", "words"])
def test_rejects_mild_repetition_when_labeled_low_quality(spark, repeated):
    rng, texts = random.Random(1), []
    for i in range(300):
        lines = [" ".join(words(rng, count)) for count in (1, 1, 1, 12, 30, 30, 30)]
        # Inject repetition: every 20th text repeats 30% of its lines or 20% of its words.
        if i % 20 == 0:
            lines += lines[2::-1] if repeated == "lines" else [f"{lines[3]} again"]
        texts.append("\n".join(lines))
    labels_df = make_df(
        spark, [(n, int(n % 20 > 0)) for n in range(200)], "doc_id bigint, quality int"
    )
    held_out_df = quality.evaluate_quality(make_corpus(spark, texts), labels_df).filter(
        "doc_id >= 200"
    )
    rejected_ids = {
        doc_id for (doc_id,) in rows(held_out_df.filter("NOT kept"), "doc_id")
    }
    assert set(range(200, 300, 20)) <= rejected_ids and len(rejected_ids) <= 8


def test_anomaly_scores_match_reference_path_lengths():
    rng = np.random.default_rng(1)
    train_rows = rng.normal(size=(40, 3)).round()
    eval_rows = rng.normal(size=(30, 3)) * 2
    forest = IsolationForest.grow(train_rows, trees=7, rows_per_tree=len(train_rows))

    def expected_path_length(size: int) -> float:
        return 2 * sum(1 / n for n in range(1, size)) - 2 * (size - 1) / size

    def path_length(
        row: np.ndarray, tree: int, node: int, samples: list[np.ndarray]
    ) -> float:
        if node >= 64 or len({tuple(sample) for sample in samples}) == 1:
            return expected_path_length(len(samples))
        feature = forest.features[tree, node]
        threshold = forest.thresholds[tree, node]
        child_samples = [
            sample
            for sample in samples
            if (sample[feature] > threshold) == (row[feature] > threshold)
        ]
        assert 0 < len(child_samples) < len(samples)
        return 1 + path_length(
            row, tree, 2 * node + int(row[feature] > threshold), child_samples
        )

    mean_lengths = [
        np.mean([path_length(row, tree, 1, list(train_rows)) for tree in range(7)])
        for row in eval_rows
    ]
    assert forest.scores(eval_rows) == pytest.approx(
        [2 ** (-mean / expected_path_length(40)) for mean in mean_lengths]
    )
