"""Archive each raw message exactly once, by topic and date, before broker retention expires it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.cdc.records import MESSAGE_KEY
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.tables import FEED_SCHEMA, write_feed
from skyledger.streaming import runner

RECEIVED_DATE_EXPR = "to_date(received_at) AS received_date"
_SCHEMA = f"{FEED_SCHEMA}, received_date date"
_PARTITION_COLUMNS = ("topic", "received_date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive. It is plain Parquet, so the batch loader can rebuild a vault from it."""
    return spark.read.schema(_SCHEMA).parquet(path)


def start_archive(
    feed: DataFrame, path: str, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends the feed to the archive at ``path``."""
    return runner.start(feed, partial(archive_batch, path), progress_path, every)


def archive_batch(path: str, batch: DataFrame) -> None:
    """Append the messages not yet archived, so a retry also completes an interrupted append."""
    spark = batch.sparkSession
    deliveries_df = batch.selectExpr("*", RECEIVED_DATE_EXPR)
    dates = ",".join(map(str, get_received_dates(deliveries_df)))
    partition_paths = HadoopFileSystem(spark, path).glob(
        f"{path}/topic=*/received_date={{{dates}}}"
    )
    reader = spark.read.schema(_SCHEMA).option("basePath", path)
    new_df = deduplicate_deliveries(
        deliveries_df,
        reader.parquet(*partition_paths) if partition_paths else None,
        "message_key",
    )
    write_feed(
        new_df.hint("rebalance", *_PARTITION_COLUMNS),
        path,
        _PARTITION_COLUMNS,
        mode="append",
    )


def get_received_dates(deliveries_df: DataFrame) -> list[date]:
    """Return the distinct received dates.

    A redelivered message keeps its ``received_at``, so only these dates can hold duplicates.
    """
    return [
        row.received_date
        for row in deliveries_df.select("received_date").distinct().collect()
    ]


def deduplicate_deliveries(
    deliveries_df: DataFrame, seen_df: DataFrame | None, row_key: str
) -> DataFrame:
    """Deduplicate messages and drop those already in ``seen_df``.

    The seq of an exported row is a hash, so ``row_key`` is included to resolve rare collisions.
    """
    dedup_key = [*MESSAGE_KEY, row_key]
    messages_df = deliveries_df.dropDuplicates(dedup_key)
    if seen_df is None:
        return messages_df
    return messages_df.join(
        seen_df, [messages_df[c].eqNullSafe(seen_df[c]) for c in dedup_key], "left_anti"
    )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return the message count, tombstone count and seq range per topic and date."""
    return archive_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(message IS NULL) AS tombstones"),
        F.expr("min(seq) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
    )
