"""Pre-tokenization and merge rules of a pretrained BPE tokenizer with an end-of-word suffix."""

import heapq
import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from skyledger.llm.tasks import apply_in_chunks

# The normalizer and pre-tokenizer configuration that a supported tokenizer file must have.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin text is already NFC-normalized, and all Unicode versions agree on its letters and casing.
_LATIN_PATTERN = r"^[\x21-\x7E\xA1-\x{17F}]*$"
_CHUNK_SEPARATOR = "\n"
_WORD_OR_SEPARATOR_RE = regex.compile(f"{_WORD_PATTERN}|{_CHUNK_SEPARATOR}")


class Vocabulary:
    """A lowercasing byte-level BPE with an end-of-word suffix, loaded from ``tokenizers`` JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if not _is_supported(spec):
            raise ValueError("not a lower-casing byte-level BPE with word ends")
        vocab = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self.tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
        self._inner = [vocab[symbol] for symbol in _build_byte_alphabet()]
        self._final = [
            vocab[symbol + model["end_of_word_suffix"]]
            for symbol in _build_byte_alphabet()
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

    def words(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Pre-tokenize texts, returning chunk indices per text and normalized words per chunk.

        Chunks are substrings delimited by ASCII whitespace, deduplicated so that each is split only
        once per batch. Special tokens are returned as words and never collide with regular words.
        """
        for token in self.special:
            texts = pc.replace_substring_regex(texts, re.escape(token), f" {token} ")
        split_texts = pc.ascii_split_whitespace(texts)
        encoded = split_texts.flatten().dictionary_encode()
        chunks = encoded.dictionary
        is_special = pc.is_in(chunks, pa.array(list(self.special), chunks.type))
        is_latin = pc.and_not(
            pc.match_substring_regex(chunks, _LATIN_PATTERN), is_special
        )
        fallback_words = [
            self._split_any(chunk)
            for chunk in chunks.filter(pc.invert(is_latin)).to_pylist()
        ]
        words = pa.concat_arrays(
            [
                pa.array(fallback_words, pa.list_(pa.string())),
                apply_in_chunks(_split_latin, chunks.filter(is_latin)),
            ]
        )
        index_map = np.argsort(
            np.argsort(is_latin.to_numpy(zero_copy_only=False), stable=True)
        )
        chunk_indices = pa.array(index_map, pa.int32()).take(encoded.indices)
        return pa.ListArray.from_arrays(split_texts.offsets, chunk_indices), words

    def merge(self, word: str) -> list[int]:
        """Encode a word as token ids by applying BPE merges, lowest rank first, then leftmost."""
        if word in self.special:
            return [self.special[word]]
        data = word.encode()
        symbols = [
            *map(self._inner.__getitem__, data[:-1]),
            self._final[data[-1]],
            None,
        ]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        get_merge = self._merges.get
        heap = [
            (*m, pos)
            for pos, m in enumerate(map(get_merge, zip(symbols, symbols[1:])))
            if m
        ]
        heapq.heapify(heap)
        while heap:
            rank, merged_id, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if get_merge((symbols[pos], symbols[second_pos])) != (rank, merged_id):
                continue
            left, right = prev_pos[pos], next_pos[second_pos]
            symbols[pos], symbols[second_pos], next_pos[pos], prev_pos[right] = (
                merged_id,
                None,
                right,
                pos,
            )
            if merge := get_merge((symbols[left], merged_id)):
                heapq.heappush(heap, (*merge, left))
            if merge := get_merge((merged_id, symbols[right])):
                heapq.heappush(heap, (*merge, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _split_any(self, chunk: str) -> list[str]:
        if chunk in self.special:
            return [chunk]
        normalized = self._unicode_rules.normalizer.normalize_str(chunk)
        return [
            word
            for word, _ in self._unicode_rules.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    @cached_property
    def _unicode_rules(self) -> Tokenizer:
        """A normalizer and pre-tokenizer only, using the Unicode tables that the format assumes."""
        config = {
            "normalizer": {"type": "Sequence", "normalizers": _NORMALIZERS},
            "pre_tokenizer": _PRE_TOKENIZERS[0],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return Tokenizer.from_str(json.dumps(config))


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_token_options = ("single_word", "normalized")
    return bool(
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
        and model.get("end_of_word_suffix")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _split_latin(chunks: pa.Array) -> pa.ListArray:
    """Split all chunks into words in one regex pass, with a separator appended to each chunk."""
    joined = _CHUNK_SEPARATOR.join([*chunks.to_numpy(zero_copy_only=False), ""])
    matches = pa.array(_WORD_OR_SEPARATOR_RE.findall(joined.lower()), pa.string())
    is_word = pc.not_equal(matches, _CHUNK_SEPARATOR)
    separator_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = np.append(
        0, separator_indices - np.arange(len(separator_indices))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matches.filter(is_word))


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
