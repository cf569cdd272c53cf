import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language, queries
from tests.llm.corpora import make_corpus, words
from tests.support import make_df, rows, write_rows

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.mark.parametrize("count", [2, 3, 4, 7, 8, 20])
def test_codewords_differ_in_at_least_half_of_their_bits(count):
    codewords = language.build_codewords(count)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        >= codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(0)) < count).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = language.build_codewords(4)
    model = language.LanguageModel(list("abcd"), np.zeros(0), np.ones(codewords.shape))
    for flipped_bit in range(codewords.shape[1]):
        margins = (
            3
            * codewords
            * np.where(np.arange(codewords.shape[1]) == flipped_bit, -1, 1)
        )
        assert model.decode(margins).argmax(1).tolist() == [0, 1, 2, 3]
    unreliable_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    tied_margins = 3 * codewords[:1].copy()
    tied_margins[0, unreliable_bits] *= -1
    assert model.decode(tied_margins)[0, 0] == pytest.approx(
        model.decode(tied_margins)[0, 1]
    )
    model.reliability[0, unreliable_bits] = 0.5
    assert model.decode(tied_margins)[0, 0] > 2 * model.decode(tied_margins)[0, 1]


def test_predictions_match_reference_feature_extraction_and_decoding():
    rng = np.random.default_rng(0)
    codewords = language.build_codewords(5)
    weights = rng.normal(size=(1 << 14, 15))
    reliability = rng.uniform(0.5, 1, codewords.shape)
    texts = [
        "Straße 12, NAÏVE!",
        "x",
        "ж " * 300,
        " ".join(words(random.Random(0), 200)),
    ]
    model = language.LanguageModel(list("abcde"), weights, reliability)
    for text, row in zip(texts, model.predict(pa.array(texts), 0.1).tolist()):
        padded = f"   {text.lower()}    ".encode()
        normalized = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in padded)
        ngrams = [
            normalized[end - size : end]
            for end in range(4, len(normalized) + 1)
            for size in (2, 3, 4)
        ]
        bucket_counts = Counter(
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 18
            for ngram in ngrams
        )
        margins = sum(
            math.sqrt(count / len(ngrams)) * weights[bucket]
            for bucket, count in bucket_counts.items()
        )
        losses = [
            sum(
                w * math.log1p(math.exp(-bit * m))
                for bit, m, w in zip(codeword, margins, bit_weights)
            )
            for codeword, bit_weights in zip(
                codewords, reliability / reliability.sum(1, keepdims=True)
            )
        ]
        likelihoods = sorted(math.exp(-2 * math.log2(5) * loss) for loss in losses)
        assert row["lang_pred"] == "abcde"[losses.index(min(losses))]
        assert row["score"] == pytest.approx(
            likelihoods[-1] / sum(likelihoods), rel=1e-4
        )
        assert row["ambiguous"] == (
            likelihoods[-1] - likelihoods[-2] < 0.1 * sum(likelihoods)
        )


def test_tie_is_ambiguous_and_text_without_letters_is_undetermined():
    untrained_model = language.LanguageModel(
        ["a", "b"], np.zeros((1 << 14, 1)), np.ones((2, 1))
    )
    predictions = untrained_model.predict(pa.array(["é", "1 ½ 😀"]), 0.1).tolist()
    assert [tuple(row.values()) for row in predictions] == [
        ("a", 0.5, True),
        ("und", 0.0, False),
    ]


def test_classifies_ten_synthetic_languages(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n}": "".join(rng.sample("abcdefghijklmnoäжш", 9)) for n in range(10)
    }
    records = [
        (n, " ".join(words(rng, 40, alphabets[lang])), lang)
        for n, lang in enumerate(list(alphabets) * 40)
    ]
    model = language.train_language_model(
        make_df(spark, records[:300], SCHEMA), max_per_language=24
    )
    held_out_df = make_corpus(
        spark, [text.upper() for _, text, _ in records[300:]] + [None, "42"]
    )
    predictions = rows(
        language.identify_languages(held_out_df, model), "doc_id", "lang_pred"
    )
    assert [lang for _, lang in predictions] == [
        lang for _, _, lang in records[300:]
    ] + ["und", "und"]
    assert language.drop_unidentified(held_out_df, model).count() == 100


def test_held_out_documents_are_identified_without_their_labels(
    spark, data_root, tmp_path
):
    docs = queries.read_table(spark, str(data_root / "sf0.01"))
    records = rows(docs.select("doc_id", "text", "lang", queries.held_out(4)))
    masked = [
        (doc_id, text, "hidden" if held_out else lang)
        for doc_id, text, lang, held_out in records
    ]
    write_rows(tmp_path / "documents.parquet", masked, SCHEMA)
    predictions = rows(queries.predicted_languages(spark, str(tmp_path)))
    correct = [
        row[2] == lang
        for row, (_, _, lang, held_out) in zip(predictions, records, strict=True)
        if held_out
    ]
    assert len(correct) > 200 and sum(correct) >= 0.98 * len(correct)
    assert all(0 <= row[3] <= 1 for row in predictions)
