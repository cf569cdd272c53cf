"""Document keys and intermediate table storage shared by the corpus operators.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Operators that compare
documents use both as a composite key: rows with the same id and text count as one document and
get one result, while rows that share only an id are distinct documents. Null text is treated as
empty, and null ids sort last.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import session
from skyledger.llm.jvm_memory import release_memory_if_due
from skyledger.operators import joins
from skyledger.sources.scratch import ScratchDir

DOC_KEY = ["id", "variant"]
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def select_with_key(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the two ``DOC_KEY`` columns, which are also the sort key, followed by ``columns``."""
    session.configure(docs_df.sparkSession)
    return docs_df.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64("text").alias("variant"),
        *columns,
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    return select_with_key(docs_df, sanitized_text().alias("text"))


def join_doc_results(
    keyed_df: DataFrame, results_df: DataFrame, num_items: int, how: str = "left"
) -> DataFrame:
    """Join keyed rows to per-document results that hold ``num_items`` numeric values in total.

    ``how`` is "inner", "left" or "left_anti". Small results are broadcast. For large results only
    a Bloom filter is broadcast, which still lets unmatched rows skip the shuffle.
    """
    if num_items <= joins.MAX_BROADCAST_KEYS:
        return keyed_df.join(F.broadcast(results_df), DOC_KEY, how)
    candidates_df, unmatched_df = joins.KeyFilter(
        results_df.select(*DOC_KEY), num_items
    ).sift(keyed_df)
    joined_df = candidates_df.join(results_df, DOC_KEY, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join a corpus against a materialized table of document keys, keeping all its columns."""
    keys_df = excluded_df.select(*DOC_KEY)
    keyed_df = select_with_key(docs_df, F.struct("*").alias("row"))
    return join_doc_results(keyed_df, keys_df, keys_df.count(), "left_anti").select(
        "row.*"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as that query finishes.

    The queries' broadcasts are released at the end of this block or of one shortly after it.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    release_memory_if_due(spark)


class Workspace(ScratchDir):
    """A scratch directory that cleans up each job's shuffle files once its table is written."""

    # Runtime matters more than disk space for text jobs, so keep the session's compression codec.
    codec = None

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        with releasing_shuffles(df.sparkSession):
            return super().keep(df, partition_by)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it for the lifetime of the Spark application."""
    return Workspace(df.sparkSession).keep(df)
