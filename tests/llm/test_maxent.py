import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import maxent, queries
from skyledger.llm.text import combine, splitmix64
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, split_words, words
from tests.support import rows

VOCABULARY = sorted(set(words(random.Random(0), 30)))


def make_repeated_pairs_text(rng: random.Random) -> str:
    """Generate doubled word pairs, so only a skip-gram feature can predict half of the words."""
    return " ".join(
        word for _ in range(25) for word in rng.choices(VOCABULARY[:12], k=2) * 2
    )


TRAINING_TEXTS = (
    [make_repeated_pairs_text(random.Random(n)) for n in range(300)]
    + VOCABULARY
    + EDGE_CASE_TEXTS
)


@pytest.fixture(scope="module")
def model(spark) -> maxent.MaxEntModel:
    return maxent.train(
        make_corpus(spark, TRAINING_TEXTS), classes=4, frequent_words=20
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text, True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    texts = [*TRAINING_TEXTS[290:], "never seen", f"{VOCABULARY[-1].upper()} TWO </s>"]
    for text, row in zip(
        texts, rows(maxent.score_texts(make_corpus(spark, texts), model)), strict=True
    ):
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row[4] == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts), rel=1e-12
        )


def reference_factors(predictor: maxent.Predictor, text: str):
    """Yield (active weight rows, softmax, priors, outcome) for each factor of each token."""
    hashes = maxent.Tokens(pa.array([text])).hashes
    padded = np.append(np.zeros(3, np.uint64), hashes)
    shift = 64 - predictor.table_bits
    for position in range(len(hashes)):
        for _, (parent,), (outcome,) in predictor.tree.choices(hashes[[position]]):
            active_rows = []
            for template_id, template in enumerate(maxent.FEATURE_TEMPLATES, 1):
                context = np.uint64([template_id])
                for distance in template:
                    context = combine(context, padded[[position + 3 - distance]])
                active_rows.append(
                    (context ^ splitmix64(np.uint64([parent]))).item() >> shift
                )
            priors = [math.exp(value) for value in predictor.tree.log_priors[parent]]
            exp_logits = [
                p * math.exp(predictor.weights[active_rows, n].sum())
                for n, p in enumerate(priors)
            ]
            yield active_rows, [
                value / sum(exp_logits) for value in exp_logits
            ], priors, outcome


def test_scores_and_gradients_match_reference_implementation(spark, model):
    texts = [TRAINING_TEXTS[0], "", f"never {VOCABULARY[3]} seen"]
    scores = (
        maxent.score_texts(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )
    gradient = np.zeros(model.predictor.weights.shape)
    for text, row in zip(texts, scores, strict=True):
        gain = 0
        for active_rows, softmax, priors, outcome in reference_factors(
            model.predictor, text
        ):
            gain += math.log10(softmax[outcome] / priors[outcome])
            for weight_row in active_rows:
                gradient[weight_row] += np.eye(4)[outcome] - softmax
        assert row.score == pytest.approx(row.base_score + gain, rel=1e-5)
    observed, expected = np.zeros((2, *gradient.shape), np.float32)
    model.predictor.add_counts(pa.array(texts), observed, expected)
    assert observed - expected == pytest.approx(gradient, abs=1e-4)


def test_next_word_probabilities_sum_to_one(model):
    counts = Counter(
        word for text in TRAINING_TEXTS for word in split_words(text, True)
    )
    counts[""] = len(TRAINING_TEXTS)
    tokens = maxent.Tokens(
        pa.array(f"{VOCABULARY[0]} {VOCABULARY[1]} {word}" for word in counts)
    )
    gains = model.predictor.gains(tokens)[tokens.bounds[:-1] + 2]
    probabilities = [
        (count + 1) / model.mass * 10**gain
        for count, gain in zip(counts.values(), gains)
    ]
    assert 0.999 < sum(probabilities) < 1.00001


def test_context_disambiguates_rare_words_of_equal_frequency(spark):
    rng = random.Random(5)
    common_words = words(rng, 600)
    texts = [" ".join(rng.choices(common_words, k=300)) for _ in range(300)]
    trained_model = maxent.train(
        make_corpus(spark, texts + ["strong coffee", "heavy rain"] * 60)
    )
    eval_df = make_corpus(
        spark, ["strong coffee", "strong rain", "heavy rain", "heavy coffee"]
    )
    scores = maxent.score_texts(eval_df, trained_model).orderBy("doc_id").collect()
    assert len({round(row.base_score, 9) for row in scores}) == 1
    assert (
        scores[0].score > scores[1].score + 0.2
        and scores[2].score > scores[3].score + 0.2
    )


def test_unseen_patterned_text_scores_above_unigram_baseline_and_shuffled_text(
    spark, model
):
    rng = random.Random(-1000)
    text = " ".join(make_repeated_pairs_text(rng) for _ in range(5))
    shuffled = " ".join(rng.sample(text.split(), 500))
    scores = (
        maxent.score_texts(make_corpus(spark, [text, shuffled]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > 0.9 * scores[0].base_score
    assert scores[1].score < scores[1].base_score


def test_score_is_independent_of_preceding_texts_in_batch(model):
    single_gains = model.predictor.gains(maxent.Tokens(pa.array([TRAINING_TEXTS[0]])))
    batch_gains = model.predictor.gains(
        maxent.Tokens(pa.array([TRAINING_TEXTS[1], "", TRAINING_TEXTS[0]]))
    )
    assert batch_gains[-len(single_gains) :] == pytest.approx(single_gains)


def test_held_out_documents_score_above_unigram_baseline(spark, data_root):
    scores_df = queries.text_likelihoods(spark, str(data_root / "sf0.01"))
    train_df = scores_df.filter("NOT held_out")
    [(total_tokens, train_tokens)] = rows(
        train_df, "sum(n_tokens)", "max(train_tokens)"
    )
    [(base_score, score)] = rows(
        scores_df.filter("held_out"), "sum(base_score)", "sum(score)"
    )
    assert total_tokens == train_tokens and base_score < score < 0
