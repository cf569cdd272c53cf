"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are found by hashing, and the distinct lines, regardless of length, are passed to
``segment_join`` for edit-distance matching. Only built-in SQL functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    DOC_KEY,
    Workspace,
    select_with_key,
    select_keyed_texts,
    materialize,
    join_doc_results,
)
from skyledger.llm.segment_join import EditLimit, find_near_duplicate_lines
from skyledger.operators.frames import select_once, repartition_to_cores
from skyledger.operators.joins import lookup_join

_LINE_KEY = [*DOC_KEY, "line_no"]
_LINE_KEY_STRUCT = f"struct({', '.join(_LINE_KEY)})"
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, percent: int = 5
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for every row.

    Lines are split on line feeds and ordered by document, then position. A line is removed if any
    earlier line, kept or not, is identical to it, or if both have at least ``min_length`` characters
    and their Levenshtein distance is at most ``max_edits``, or ``percent`` percent of the shorter
    line's length if that is greater. Blank lines are always kept.

    Null text stays null and has no lines. Duplicate rows count as one document, so they don't remove
    each other's lines, and different texts with the same id are ordered by ascending hash. Long
    lines are compared in full. Other columns are ignored regardless of their names, and empty input
    produces empty output.
    """
    return _remove_repeated_lines(docs, max_edits, min_length, percent).selectExpr(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, percent: int = 5
) -> DataFrame:
    """Replace ``text`` with the result of ``dedup_lines``, dropping documents that become blank."""
    cleaned = _remove_repeated_lines(docs, max_edits, min_length, percent)
    cleaned = cleaned.filter(r"n_removed = 0 OR text RLIKE '\\S'")
    return cleaned.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, percent: int = 5
) -> DataFrame:
    """Return the document key and zero-based ``line_no`` of every line ``dedup_lines`` removes."""
    edit_limit = EditLimit(max_edits, percent, min_length)
    texts = repartition_to_cores(select_keyed_texts(docs))
    with Workspace(docs.sparkSession) as workspace:
        digest_exprs = ("xxhash64(line) AS digest_a", "xxhash64(1, line) AS digest_b")
        with Workspace(docs.sparkSession) as hash_workspace:
            hashed_lines = hash_workspace.keep(
                _explode_lines(texts).selectExpr(*_LINE_KEY, *digest_exprs)
            )
            exact_duplicates, num_exact = workspace.keep_counted(
                _find_exact_duplicates(hashed_lines)
            )
        near_duplicates = find_near_duplicate_lines(
            workspace,
            _explode_lines_except(texts, exact_duplicates, num_exact),
            edit_limit,
        )
        return materialize(
            exact_duplicates.unionByName(near_duplicates.select("place.*"))
        )


def _remove_repeated_lines(
    docs: DataFrame, max_edits: int, min_length: int, percent: int
) -> DataFrame:
    duplicates = find_repeated_lines(docs, max_edits, min_length, percent)
    rows = _join_removed_lines(
        select_with_key(docs, F.struct("*").alias("row")),
        duplicates,
        duplicates.count(),
    )
    with_lines = rows.selectExpr(
        "row", "removed", r"explode(array(split(row.text, '\n'))) AS lines"
    )
    kept_slices = """
        zip_with(array_prepend(removed, -1), array_append(removed, size(lines)),
                 (after, before) -> slice(lines, after + 2, before - after - 1))"""
    return with_lines.selectExpr(
        "row",
        rf"IF(removed IS NULL, row.text, array_join(flatten({kept_slices}), '\n')) AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
    )


def _join_removed_lines(
    rows: DataFrame, line_keys: DataFrame, num_keys: int
) -> DataFrame:
    removed_per_doc = line_keys.groupBy(*DOC_KEY).agg(
        F.expr("sort_array(collect_set(line_no)) AS removed")
    )
    return join_doc_results(rows, removed_per_doc, num_keys)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return _drop_blank_lines(
        texts.selectExpr(*DOC_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)")
    )


def _explode_lines_except(
    texts: DataFrame, excluded_keys: DataFrame, num_keys: int
) -> DataFrame:
    """Return the key (``place``) and ``line`` of every non-blank line not in ``excluded_keys``."""
    with_removed = _join_removed_lines(texts, excluded_keys, num_keys)
    with_lines = select_once(
        with_removed, *DOC_KEY, "removed", r"split(text, '\n') AS lines"
    )
    kept_line_numbers = (
        "array_except(sequence(0, size(lines) - 1), coalesce(removed, array()))"
    )
    exploded = with_lines.selectExpr("*", f"explode({kept_line_numbers}) AS line_no")
    return _drop_blank_lines(
        exploded.selectExpr(f"{_LINE_KEY_STRUCT} AS place", "lines[line_no] AS line")
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    whitespace = F.lit(" \t\v\f\r")
    return lines.filter(
        ~whitespace.contains(F.left("line", F.lit(1))) | F.col("line").rlike(r"\S")
    )


def _find_exact_duplicates(hashed_lines: DataFrame) -> DataFrame:
    digest_counts = hashed_lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.expr(f"min({_LINE_KEY_STRUCT}) AS first"), F.count("*")
    )
    first_occurrences = digest_counts.toDF(*_DIGEST_COLUMNS, "first", "copies").filter(
        "copies > 1"
    )
    occurrences = lookup_join(hashed_lines, first_occurrences, _DIGEST_COLUMNS)
    return occurrences.filter(f"{_LINE_KEY_STRUCT} > first").select(*_LINE_KEY)
