"""Encode and decode a corpus with a pretrained SentencePiece BPE model.

Each task splits its Arrow batch of texts between any two characters that are never adjacent in a
piece, since no merge can cross such a boundary. Each distinct word in the batch is then merged once
by a score-ordered ``MergeQueue`` and verified against the ``sentencepiece`` library. There is no
shuffle, and only the model file is broadcast.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm import tasks
from skyledger.llm.agenda import GAP, MergeQueue
from skyledger.llm.corpus import sanitized_text
from skyledger.llm.piece_model import (
    BYTE,
    CONTROL,
    NO_LEADING_SPACE,
    NORMAL,
    SPACE_MARKER,
    PieceModel,
)
from skyledger.llm.text import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    segmented_sum,
)

VerificationMode = Literal["words", "texts", "nothing"]

# Larger batches have a higher share of duplicate words, which are merged only once.
_BATCH_BYTES = 2 * tasks.BATCH_BYTES
_NUM_CODE_POINTS = 0x110000


class PieceMismatchError(RuntimeError):
    """Raised when a result differs from that of the ``sentencepiece`` library."""


@dataclass(frozen=True)
class PieceCodec:
    """Column functions for encoding and decoding that match the ``sentencepiece`` library.

    ``check`` selects what is verified against that library in each batch: the ids of all distinct
    words (``"words"``), the ids and decoded output of all full texts (``"texts"``, several times
    slower), or ``"nothing"``. A mismatch fails the job with ``PieceMismatchError``.
    """

    model: Broadcast
    add_start: bool = False
    add_end: bool = False
    check: VerificationMode = "words"

    def encode(self, text: Column) -> Column:
        """Encode text to token ids, treating null as empty and special tokens as plain text."""
        valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
        return tasks.make_text_udf(self._encoded, "array<int>", _BATCH_BYTES)(
            valid_text
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids, skipping null and out-of-range ids. A null list decodes to null."""
        return F.when(ids.isNotNull(), F.arrow_udf(self._decoded, "string")(ids))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode a non-null text into a struct of ``token_ids`` and ``decoded``."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts)
            return tasks.record(token_ids=ids, decoded=self._decoded(ids))

        return_type = "struct<token_ids: array<int>, decoded: string>"
        return tasks.make_text_udf(round_trip_batch, return_type, _BATCH_BYTES)(text)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        tables = _tables(self.model.value)
        words, word_indices = tables.words(texts)
        word_token_ids = tables.ids_of(words)
        if self.check == "words":
            word_strings = [
                word.decode("utf-32-le")
                for word in words.to_numpy(zero_copy_only=False)
            ]
            _verify_against_reference(
                word_strings,
                word_token_ids,
                tables.verbatim.encode(word_strings, num_threads=1),
            )
        gathered = word_token_ids.take(word_indices.values)
        ids = gathered.flatten().to_numpy()
        offsets = gathered.offsets.take(word_indices.offsets).to_numpy()
        if self.add_start:
            ids, offsets = _insert_token(
                ids, offsets, offsets[:-1], tables.model.start_id
            )
        if self.add_end:
            ids, offsets = _insert_token(ids, offsets, offsets[1:], tables.model.end_id)
        encoded = tasks.to_list_array(offsets, ids)
        if self.check == "texts":
            full_texts = texts.to_pylist()
            options = {"add_bos": self.add_start, "add_eos": self.add_end}
            _verify_against_reference(
                full_texts,
                encoded,
                tables.library.encode(full_texts, num_threads=1, **options),
            )
        return encoded

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        tables = _tables(self.model.value)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids, offsets = _filter_lists(
            ids, offsets, (ids >= 0) & (ids < len(tables.kinds))
        )
        texts = tables.texts_of(ids, offsets)
        if self.check == "texts":
            valid_ids = tasks.to_list_array(offsets, ids).to_pylist()
            _verify_against_reference(
                valid_ids,
                texts,
                [tables.library.decode(row) if row else "" for row in valid_ids],
            )
        return texts


def load_codec(
    spark: SparkSession,
    model_file: str,
    add_start: bool = False,
    add_end: bool = False,
    check: VerificationMode = "words",
) -> PieceCodec:
    """Load a codec from a model file, which must be supported by ``PieceModel.parse``."""
    content = bytes(
        tasks.prepare(spark).read.format("binaryFile").load(model_file).first().content
    )
    model = PieceModel.parse(content)
    if max(model.start_id * add_start, model.end_id * add_end) >= len(model.kinds):
        raise ValueError("the model lacks the start or end id that is to be added")
    return PieceCodec(spark.sparkContext.broadcast(content), add_start, add_end, check)


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text for each row, including duplicates.

    A null or empty text encodes to just the start and end ids, if enabled, and decodes to an empty
    string. When pairs have equal scores, the leftmost is merged first. A very long text is encoded
    in its own batch, without truncation. Extra columns are ignored regardless of name, and empty
    input produces empty output.
    """
    input_df = tasks.prepare_for_python_tasks(
        docs.select("doc_id", sanitized_text().alias("text"))
    )
    encoded_df = input_df.select(
        "doc_id", codec.round_trip(F.col("text")).alias("coded")
    )
    return encoded_df.select("doc_id", "coded.*")


class _LookupTables:
    """A model's lookup arrays. A symbol is a piece id, or the vocabulary size plus a code point."""

    def __init__(self, content: bytes):
        self.model = model = PieceModel.parse(content)
        self.library = SentencePieceProcessor(model_proto=content)
        self.verbatim = SentencePieceProcessor(model_proto=content + NO_LEADING_SPACE)
        self.kinds = np.array(model.kinds, np.uint8)
        vocab = {
            model.spellings[n]: n for n in np.flatnonzero(self.kinds == NORMAL).tolist()
        }
        alphabet = sorted({char for piece in vocab if len(piece) > 1 for char in piece})
        symbols = {char: len(self.kinds) + ord(char) for char in alphabet} | vocab
        self._agenda = MergeQueue(
            {
                (symbols[piece[:split]], symbols[piece[split:]]): (
                    model.scores[piece_id],
                    piece_id,
                )
                for piece, piece_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            }
        )
        self._symbols = np.arange(_NUM_CODE_POINTS, dtype=np.int32) + len(self.kinds)
        self._symbols[[ord(p) for p in vocab if len(p) == 1]] = [
            vocab[p] for p in vocab if len(p) == 1
        ]
        self._letters = np.zeros(_NUM_CODE_POINTS, np.int32)
        self._letters[list(map(ord, alphabet))] = np.arange(len(alphabet)) + 1
        for table in (self._symbols, self._letters):
            table[ord(" ")] = table[ord(SPACE_MARKER)]
        char_bigrams = [pair for piece in vocab for pair in pairwise(map(ord, piece))]
        self._never_joined = np.ones((len(alphabet) + 1,) * 2, bool)
        self._never_joined[*self._letters[np.array(char_bigrams)].T] = False
        self._byte_ids = np.array(
            [model.spellings.index(f"<0x{n:02X}>") for n in range(256)]
        )
        surfaces = [
            (
                piece.replace(SPACE_MARKER, " ")
                if kind == NORMAL
                else model.unknown_text
            ).encode()
            for piece, kind in zip(model.spellings, model.kinds)
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.leading_space
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(
            [*surfaces, *initial_surfaces, "\N{REPLACEMENT CHARACTER}".encode()]
        )

    def words(self, texts: pa.Array) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Return the distinct words in UTF-32, and each text as a list of indices into them."""
        prefix = " " * self.model.leading_space
        prefixed = [
            text and prefix + text for text in texts.to_numpy(zero_copy_only=False)
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, prefixed), np.int64))
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.int32)
        char_ids = self._letters.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            char_ids[:-1] * len(self._never_joined) + char_ids[1:]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        dict_array = tasks.packed(starts, code_points).dictionary_encode()
        return dict_array.dictionary, tasks.to_list_array(
            np.searchsorted(starts, offsets), dict_array.indices
        )

    def ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word to token ids, using byte fallback for out-of-vocabulary characters."""
        offsets, code_points = tasks.unpack_column(words, np.int32)
        merged = self._agenda.merged(self._symbols.take(code_points), offsets)
        symbols, offsets = _filter_lists(merged, offsets, merged != GAP)
        oov_indices = np.flatnonzero(symbols >= len(self.kinds))
        code_points = (symbols[oov_indices] - len(self.kinds)).astype(np.int32)
        sizes = np.ones(len(symbols), np.int64)
        sizes[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols.astype(np.int32), sizes)
        symbol_offsets = sizes_to_offsets(sizes)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(symbol_offsets[oov_indices], sizes[oov_indices])] = (
            self._byte_ids[utf8_bytes]
        )
        return tasks.to_list_array(symbol_offsets[offsets], ids)

    def texts_of(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each id list, stripping the leading space and replacing invalid UTF-8 bytes."""
        kinds = self.kinds.take(ids)
        surface_ids = ids.astype(np.int32)
        surface_ids[self._stray_bytes(ids, offsets, np.flatnonzero(kinds == BYTE))] = (
            2 * len(self.kinds)
        )
        surface_ids, offsets = _filter_lists(surface_ids, offsets, kinds != CONTROL)
        starts = offsets[:-1][np.diff(offsets) > 0]
        surface_ids[starts[surface_ids[starts] < len(self.kinds)]] += len(self.kinds)
        byte_offsets, content = tasks.unpack_column(
            self._surfaces.take(surface_ids), np.uint8
        )
        return tasks.packed(byte_offsets[offsets], content).cast(pa.string())

    def _stray_bytes(
        self, ids: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        indices = np.arange(len(positions))
        text_indices = np.searchsorted(offsets, positions, "right")
        padded_indices = (
            indices + run_start_mask(positions - indices, text_indices).cumsum()
        )
        content = np.zeros(2 * len(positions), np.uint8)
        content[padded_indices] = tasks.unpack_column(
            self._surfaces.take(ids[positions]), np.uint8
        )[1]
        sanitized = (
            content.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return positions[
            np.frombuffer(sanitized, np.uint8)[padded_indices]
            != content[padded_indices]
        ]


_tables = lru_cache(maxsize=2)(_LookupTables)


def _filter_lists(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    return values[mask], sizes_to_offsets(segmented_sum(mask, offsets))


def _insert_token(
    ids: np.ndarray, offsets: np.ndarray, positions: np.ndarray, token_id: int
) -> tuple[np.ndarray, ...]:
    return np.insert(ids, positions, token_id), offsets + np.arange(len(offsets))


def _verify_against_reference(inputs: list, actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        first_mismatch = next(
            item for item, a, b in zip(inputs, actual.to_pylist(), expected) if a != b
        )
        raise PieceMismatchError(
            f"sentencepiece has another result for {first_mismatch[:80]!r}"
        )
