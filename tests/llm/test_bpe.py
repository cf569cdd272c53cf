import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe, queries, tasks
from skyledger.llm.lexicon import Lexicon
from skyledger.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, words
from tests.support import make_df, rows

TRICKY_TEXTS = [
    "It's I'LL we'd 'tis ''s !'s x'd's",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "ΟΔΟΣ İstanbul ǅ ß ẞ ſ é ́ Å ½ ² ٣ 2024",
    "a b c​d᠎e\x1cf\x85g­h",
    "".join(random.Random(0).choices("abcdefgh", k=20_000)),
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def look_up(lexicon: Lexicon, word_list: list[str]) -> list[list[int]]:
    word_indices, ids = lexicon.look_up(
        *tasks.unpack_column(pa.array(word_list, pa.string()), np.uint8)
    )
    return [ids[word_indices == i].tolist() for i in range(len(word_list))]


def test_lexicon_matches_only_compiled_words_and_is_memory_mapped(tmp_path):
    rng = random.Random(1)
    word_list = sorted(set(words(rng, 3000, "abé")))
    entries = {
        word: rng.choices(range(3), k=rng.randint(1, 4)) for word in word_list[::2]
    }
    (tmp_path / "lexicon.npy").write_bytes(Lexicon.compile(entries.items()).to_bytes())
    lexicon = Lexicon.open(str(tmp_path / "lexicon.npy"))
    assert isinstance(lexicon.keys, np.memmap)
    assert look_up(lexicon, ["", *word_list]) == [
        entries.get(w, []) for w in ["", *word_list]
    ]
    assert look_up(Lexicon.compile([]), ["a"]) == [[]]


def test_common_suffixes_share_states():
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ed": 8, "ing": 9}
    entries = [
        (s + e, [stem_id, suffix_id])
        for s, stem_id in stems.items()
        for e, suffix_id in suffixes.items()
    ]
    # One start state, four for a stem, three inside the suffixes, one before the end marker, one after.
    assert Lexicon.compile(entries).states == 10


def test_encoding_matches_reference_tokenizer_across_code_points(path, library):
    rng = random.Random(2)
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 11),
        *range(0xE000, sys.maxunicode, 97),
    ]
    texts = [f"A{chr(cp)}b {chr(cp)}'s 1{chr(cp)}!" for cp in code_points]
    texts += ["".join(map(chr, rng.choices(range(0x180), k=30))) for _ in range(2000)]
    encoded = bpe.encode_batch(
        pa.array(texts), Vocabulary(path.read_text()), Lexicon.compile([])
    )
    assert encoded.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]


@pytest.mark.parametrize("lexicon_words", [5, 1000])
def test_encode_and_decode_match_reference_for_any_lexicon_size(
    spark, path, library, lexicon_words
):
    texts = EDGE_CASE_TEXTS + TRICKY_TEXTS
    docs_df = make_corpus(spark, texts)
    codec = bpe.compile_codec(docs_df, str(path), lexicon_words)
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    decoded = library.decode_batch(ids, skip_special_tokens=False)
    assert rows(bpe.encode_documents(docs_df, codec)) == list(
        zip(range(len(texts)), ids, decoded)
    )
    invalid_ids_df = make_df(spark, [(1,)], "n int").selectExpr(
        "array(320, -1, NULL, 99999, 321) AS ids"
    )
    assert rows(invalid_ids_df.select(codec.decode(invalid_ids_df.ids))) == [
        ("a</w> b</w>",)
    ]


def test_token_digests_match_reference_on_sample_data(spark, data_root, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, text in rows(queries.read_table(spark, data_dir), "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert rows(queries.token_digests(spark, data_dir)) == expected


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(path.with_name("byte_bpe_50k.json").read_text())
