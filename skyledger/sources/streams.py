"""Streaming sources for the change feed: Parquet files and Kafka."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import session
from skyledger.model import Model
from skyledger.operators.joins import MAX_SIFTED_KEYS
from skyledger.sources.tables import FEED_SCHEMA, TOPIC_PREFIX

# seq packs the Kafka partition number above this many offset bits, so it is unique within a topic.
_OFFSET_BITS = 48


def read_file_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = 2**38
) -> DataFrame:
    """Stream the Parquet feed files under ``path``, starting with the earliest."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    reader = session.configure(spark).readStream.schema(FEED_SCHEMA)
    return reader.options(**options).parquet(path)


def build_kafka_options(
    bootstrap_servers: str, model: Model, max_batch_messages: int = MAX_SIFTED_KEYS
) -> dict[str, str]:
    """Build the options to read the topic of each table in the model from its earliest offset."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(TOPIC_PREFIX + name for name in model.names),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_batch_messages),
    }


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, model: Model
) -> DataFrame:
    """Stream the feed from Kafka. Requires the ``spark-sql-kafka-0-10`` package on the cluster."""
    reader = session.configure(spark).readStream.format("kafka")
    return from_kafka_records(
        reader.options(**build_kafka_options(bootstrap_servers, model)).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed rows. A key stays in one partition, so seq is ordered per key."""
    return records_df.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS seq",
        "topic",
        "timestamp AS received_at",
        "string(key) AS message_key",
        "string(value) AS message",
    )
