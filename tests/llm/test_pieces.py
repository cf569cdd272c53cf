import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm import agenda, pieces, queries
from skyledger.llm.piece_model import NO_LEADING_SPACE
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support import make_df, rows

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))


def make_random_texts(count: int) -> list[str]:
    """Generate texts from vocabulary pieces, whitespace, special tokens and arbitrary Unicode."""
    rng = random.Random(0)
    samplers = [
        lambda: REFERENCE_TOKENIZER.id_to_piece(rng.randrange(32_000)),
        lambda: REFERENCE_TOKENIZER.id_to_piece(rng.randrange(259, 900)).lstrip("▁")
        * rng.randint(1, 50),
        lambda: rng.choice(" ▁\n\r\t-=") * rng.randint(1, 90),
        lambda: chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])
        ),
    ]
    sampler_sequences = (
        rng.choices(samplers, [8, 1, 2, 2], k=rng.randrange(30)) for _ in range(count)
    )
    return [
        "".join(sampler() for sampler in sequence) for sequence in sampler_sequences
    ]


def test_token_ids_and_decoded_texts_match_sentencepiece(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        "abc" * 50_000,
        " " * 999,
        *make_random_texts(3000),
    ]
    codec = pieces.load_codec(
        spark, str(MODEL_PATH), add_start=True, add_end=True, check="nothing"
    )
    expected = [
        REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        for text in texts
    ]
    assert rows(pieces.encode_documents(make_corpus(spark, texts), codec)) == [
        (doc_id, ids, REFERENCE_TOKENIZER.decode(ids))
        for doc_id, ids in enumerate(expected)
    ]


def test_decode_matches_sentencepiece_for_arbitrary_ids_and_invalid_utf8(spark):
    rng = random.Random(1)
    common_ids = [0, 1, 2, 35, 259, 28705, *(3 + byte for byte in "é€😀".encode())]
    id_sequences = [
        [
            rng.choice([rng.choice(common_ids), rng.randrange(400)])
            for _ in range(n % 9 + 1)
        ]
        for n in range(3000)
    ]
    edge_cases = {(): "", (None, -1, 32_000, 264): "a"}
    ids_df = make_df(
        spark,
        enumerate([*id_sequences, *map(list, edge_cases), None]),
        "n int, ids array<int>",
    )
    codec = pieces.load_codec(spark, str(MODEL_PATH), check="texts")
    decoded = [text for _, text in rows(ids_df.select("n", codec.decode(F.col("ids"))))]
    assert decoded == [
        *map(REFERENCE_TOKENIZER.decode, id_sequences),
        *edge_cases.values(),
        None,
    ]


def test_model_without_leading_space_round_trips_through_encode_and_decode(
    spark, tmp_path
):
    (tmp_path / "bare.model").write_bytes(MODEL_PATH.read_bytes() + NO_LEADING_SPACE)
    codec = pieces.load_codec(spark, str(tmp_path / "bare.model"), check="texts")
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    decoded = docs.select("doc_id", codec.decode(codec.encode(F.col("text"))))
    assert rows(decoded) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_rejects_non_bpe_model(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        MODEL_PATH.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="BPE"):
        pieces.load_codec(spark, str(tmp_path / "unigram.model"))


@pytest.mark.parametrize("length", [7, 200])
def test_merge_queue_prioritizes_highest_score_then_leftmost_pair(length):
    rng = random.Random(length)
    pairs = [(a, b) for a in range(8) for b in range(8) if rng.random() < 0.5]
    rules = {pair: (rng.randrange(4), rng.randrange(8)) for pair in pairs}
    for _ in range(50):
        word = rng.choices(range(8), k=length)
        merged = agenda.MergeQueue(rules).merged(np.array(word), np.array([0, length]))
        while candidates := [
            (-rules[p][0], n) for n, p in enumerate(pairwise(word)) if p in rules
        ]:
            position = min(candidates)[1]
            word[position : position + 2] = [
                rules[word[position], word[position + 1]][1]
            ]
        assert merged[merged != agenda.GAP].tolist() == word


@pytest.mark.parametrize("check", ["words", "texts"])
def test_validation_detects_incorrect_merges(spark, monkeypatch, check):
    monkeypatch.setattr(agenda.MergeQueue, "merged", lambda _, symbols, bounds: symbols)
    with pytest.raises(pieces.PieceMismatchError, match="hello"):
        pieces.load_codec(spark, str(MODEL_PATH), check=check)._encoded(
            pa.array(["hello"])
        )


def test_piece_digests_match_hashed_sentencepiece_output(spark, data_root):
    def compute_digests(text):
        ids = REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        texts = (" ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    data_dir = str(data_root / "sf0.01")
    documents = rows(queries.read_table(spark, data_dir), "doc_id", "text")
    assert rows(queries.piece_digests(spark, data_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in documents
    ]
