"""Encode and decode a corpus with a pretrained BPE tokenizer, using a compiled lexicon as a cache.

Spark counts words across the corpus. The most frequent are tokenized once and compiled into a
transducer that every executor memory-maps. Encoding looks words up in the transducer and runs the
BPE merges only on a miss, so the token ids never depend on the lexicon.
"""

import uuid
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import Workspace, sanitized_text
from skyledger.llm.frequencies import most_frequent, sum_counts
from skyledger.llm.lexicon import Lexicon
from skyledger.llm.text import sizes_to_offsets
from skyledger.llm.vocabulary import Vocabulary
from skyledger.sources.files import HadoopFileSystem

# Larger batches have a higher share of duplicate words, which are split and looked up only once.
_BATCH_BYTES = 4 * tasks.BATCH_BYTES


@dataclass(frozen=True)
class Codec:
    """Column functions for encoding and decoding whose output matches the ``tokenizers`` library."""

    vocabulary: Broadcast
    lexicon_file: str
    spaced_tokens: str = field(repr=False)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without adding special tokens.

        Null or blank text gives an empty array. A special token that appears literally in the
        text is encoded as that token.
        """

        def encode_texts(texts: pa.Array) -> pa.Array:
            lexicon = Lexicon.open(SparkFiles.get(self.lexicon_file))
            return encode_batch(texts, self.vocabulary.value, lexicon)

        valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
        return tasks.make_text_udf(encode_texts, "array<int>", _BATCH_BYTES)(valid_text)

    def decode(self, token_ids: Column) -> Column:
        """Decode ids to space-separated tokens, keeping special tokens and end-of-word markers.

        Null and unknown ids are skipped. A null array gives null.
        """
        tokens = F.split(F.lit(self.spaced_tokens), " ")
        return F.array_join(
            F.transform(token_ids, lambda token_id: F.get(tokens, token_id)), " "
        )


def compile_codec(
    docs_df: DataFrame, tokenizer_file: str, lexicon_size: int = 100_000
) -> Codec:
    """Build a codec for any text, caching the ``lexicon_size`` most frequent words in ``docs_df``."""
    spark = tasks.prepare(docs_df.sparkSession)
    vocabulary, spaced_tokens = _broadcast_vocabulary(spark, tokenizer_file)

    def count_words(texts):
        chunks, words = vocabulary.value.words(texts)
        chunk_counts = np.bincount(chunks.flatten(), minlength=len(words))
        return words.flatten(), np.repeat(chunk_counts, words.value_lengths())

    def compile_lexicon(top_words):
        words = top_words["item"].to_pylist()
        lexicon = Lexicon.compile(zip(words, map(vocabulary.value.merge, words)))
        return pa.table({"lexicon": [lexicon.to_bytes()]})

    texts_df = tasks.prepare_for_python_tasks(
        docs_df.select(sanitized_text().alias("text"))
    )
    with Workspace(spark) as workspace:
        counts_df = workspace.keep(
            sum_counts(texts_df, count_words, "string", _BATCH_BYTES)
        )
        top_words_df = most_frequent(
            counts_df.filter("octet_length(item) <= 64"), lexicon_size
        )
        lexicon_rows = (
            top_words_df.groupBy()
            .applyInArrow(compile_lexicon, "lexicon binary")
            .collect()
        )
    lexicon_bytes = (
        lexicon_rows[0].lexicon if lexicon_rows else Lexicon.compile([]).to_bytes()
    )
    file_name = f"lexicon-{uuid.uuid4().hex}.npy"
    spark.sparkContext.addFile(tasks.distribute_file(spark, file_name, lexicon_bytes))
    tasks.release_memory()
    return Codec(vocabulary, file_name, spaced_tokens)


def _broadcast_vocabulary(
    spark: SparkSession, tokenizer_file: str
) -> tuple[Broadcast, str]:
    vocabulary = Vocabulary(
        HadoopFileSystem(spark, tokenizer_file).read_text(tokenizer_file)
    )
    return spark.sparkContext.broadcast(vocabulary), " ".join(vocabulary.tokens)


def encode_documents(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded`` text for every row, including duplicates.

    Null or blank text has no token ids. Ties between pairs in a word merge leftmost first.
    Long texts are not truncated. Other columns are ignored regardless of their names, and empty
    input gives an empty result.
    """
    texts_df = tasks.prepare_for_python_tasks(docs_df.select("doc_id", "text"))
    encoded_df = texts_df.select(
        "doc_id", codec.encode(F.col("text")).alias("token_ids")
    )
    return encoded_df.withColumn("decoded", codec.decode(F.col("token_ids")))


def encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.ListArray:
    chunks, words = vocabulary.words(texts)
    dict_encoded = words.flatten().dictionary_encode()
    word_token_ids = tasks.apply_in_chunks(
        partial(_encode_word_batch, vocabulary, lexicon), dict_encoded.dictionary
    )
    chunk_token_ids = _concat_parts(
        word_token_ids, pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
    )
    return _concat_parts(chunk_token_ids, chunks)


def _encode_word_batch(
    vocabulary: Vocabulary, lexicon: Lexicon, words: pa.Array
) -> pa.ListArray:
    word_indices, token_ids = lexicon.look_up(*tasks.unpack_column(words, np.uint8))
    miss_indices = np.flatnonzero(np.bincount(word_indices, minlength=len(words)) == 0)
    uncached_words = words.take(miss_indices).to_numpy(zero_copy_only=False)
    merged_ids = pa.array(map(vocabulary.merge, uncached_words), pa.list_(pa.int64()))
    word_indices = np.append(
        word_indices, np.repeat(miss_indices, merged_ids.value_lengths())
    )
    token_ids = np.append(token_ids, merged_ids.flatten())[
        np.argsort(word_indices, stable=True)
    ]
    return tasks.to_list_array(
        sizes_to_offsets(np.bincount(word_indices, minlength=len(words))),
        token_ids.astype(np.int32),
    )


def _concat_parts(parts: pa.ListArray, index_lists: pa.ListArray) -> pa.ListArray:
    """For each list of indices, concatenate the corresponding entries of ``parts``."""
    gathered = parts.take(index_lists.flatten())
    return pa.ListArray.from_arrays(
        gathered.offsets.take(index_lists.offsets), gathered.flatten()
    )
