"""Run each operator with its production settings on the ``documents`` table of a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import session
from skyledger.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    line_dedup,
    maxent,
    periodic,
    pieces,
    quality,
    repeats,
    search,
    secrets,
)
from skyledger.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

_TOKEN_DIGEST_COLUMNS = (
    "doc_id",
    "bigint(size(token_ids)) AS n_tokens",
    "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return session.configure(spark).read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Flag the documents in the holdout fold, the one of ``n_folds`` excluded from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def tokenizer_path(filename: str) -> str:
    """Return the URI of a file in the local directory set by ``TOKENIZER_DIR``."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], filename).resolve()}"


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and the decoded text.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the local directory set by ``TOKENIZER_DIR``.
    """
    codec = bpe.compile_codec(docs, tokenizer_file or tokenizer_path(TOKENIZER_FILE))
    return bpe.encode_documents(docs, codec).selectExpr(
        *_TOKEN_DIGEST_COLUMNS, "token_ids"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within an edit distance of two, or 5% of the length, of an earlier line."""
    return line_dedup.dedup_lines(read_table(spark, data_dir), percent=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``benchmark`` items that each document quotes or paraphrases."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return tokenized(read_table(spark, data_dir)).drop("token_ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    return jaccard.similarity_groups(
        read_table(spark, data_dir), shingle_words=3, percent=90
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and ``kept`` flag, calibrated on ``labels``."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    evaluated = quality.evaluate_quality(docs, labels)
    first_cols = ["doc_id", *quality.STATISTICS[:5], "base_failed", "kept"]
    return evaluated.select(
        *first_cols, *(name for name in evaluated.columns if name not in first_cols)
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, from a model trained with a 1/7 holdout."""
    docs = read_table(spark, data_dir)
    scores = maxent.score_texts(docs, maxent.train(docs.filter(~held_out(7))))
    return scores.select("doc_id", held_out(7), *scores.columns[1:])


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus, and return counts and a digest of the rest."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir))
    return cleaned.selectExpr("* EXCEPT (kept)", "sha2(kept, 256) AS kept_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``.

    Each document counts as a repository owned by its source. A base rule's span covers the whole
    regex match, so an assignment's span starts at the variable name.
    """

    def spans_expr(condition: str) -> str:
        span = (
            "struct(IF(s.base, s.match_start, s.start) AS start, s.rule, s.end, s.kind)"
        )
        spans = f"sort_array(transform(filter(secrets, s -> {condition}), s -> {span}))"
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_expr(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"

    return secrets.scan_secrets(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(count_expr("kind", rule.kind) for rule in secrets.RULES if rule.base),
        f"sha2({spans_expr('s.base')}, 256) AS base_sha256",
        f"{spans_expr('true')} AS spans",
        *(count_expr("verdict", verdict) for verdict in ("live", "example")),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a 1/4 holdout."""
    docs = read_table(spark, data_dir)
    model = language.train_language_model(docs.filter(~held_out(4)))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(4), "lang_pred", "score", "ambiguous")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents with SentencePiece, append EOS, and return digests of the ids and decoded text."""
    codec = pieces.load_codec(spark, tokenizer_path(PIECE_MODEL_FILE), add_end=True)
    return pieces.encode_documents(read_table(spark, data_dir), codec).selectExpr(
        *_TOKEN_DIGEST_COLUMNS
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs (24+ words, 3+ repetitions) and its text without them."""
    return periodic.with_strongest_run(periodic.find_runs(read_table(spark, data_dir)))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each ``benchmark`` item."""
    index = search.build_index(read_table(spark, data_dir), k1_tenths=20, b_percent=50)
    return search.search(index, read_table(spark, data_dir, "benchmark"), depth=50)
