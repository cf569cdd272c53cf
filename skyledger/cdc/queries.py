"""Built-in CDC jobs that run on a directory containing the airline tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.cdc import decode, monitor, replica, snapshot
from skyledger.cdc.records import MESSAGE_KEY
from skyledger.cdc.route import write_change_tables
from skyledger.inputs import read_input_changes, read_input_feed
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store
from skyledger.sources.tables import Export, write_feed


def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed into eight typed change tables and return the stored changes."""
    path = ScratchDir(spark).path("changes")
    store = write_change_tables(read_input_feed(spark, data_dir), AIRLINE_MODEL, path)
    columns = (
        "source_table",
        "operation",
        "key_text",
        "hash_key",
        "ts_ms",
        "load_date",
    )
    return store.stacked(store.names, (*MESSAGE_KEY, *columns), MESSAGE_KEY)


def cdc_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that isn't a valid change, with its error code and raw text."""
    store = Store(spark, ScratchDir(spark).path("dead_letters"))
    decoded = decode.decode(read_input_feed(spark, data_dir), AIRLINE_MODEL)
    with store.transaction():
        store.replace(decode.QUARANTINE_TABLE, decode.dead_letters(decoded))
    return store[decode.QUARANTINE_TABLE]


def snapshot_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to feed files as insert messages and return the written messages."""
    messages = snapshot.export_to_messages(Export(spark, data_dir), EXPORT_TIMESTAMP)
    path = ScratchDir(spark).path("feed")
    write_feed(messages, path)
    written = spark.read.schema(messages.schema).parquet(path)
    return written.select("source_table", "key_text", "operation", "ts_ms", "message")


def source_replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a replica of the export and return its ``ticket_flights`` table."""
    store = replica.create_replica(
        Export(spark, data_dir), ScratchDir(spark).path("replica")
    )
    replica.apply_feed(
        store, read_input_feed(spark, data_dir), AIRLINE_MODEL, EXPORT_TIMESTAMP
    )
    return store["ticket_flights"]


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that the source has added or stopped sending."""
    return monitor.detect_schema_drift(read_input_feed(spark, data_dir), AIRLINE_MODEL)


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages. Seats are excluded because their changes lack a full before image."""
    model = AIRLINE_MODEL.only(
        *(name for name in AIRLINE_MODEL.names if name != "seats")
    )
    return monitor.find_chain_breaks(read_input_feed(spark, data_dir), model)


def cdc_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived out of order for their key and therefore rewrite stored history."""
    return monitor.find_late_changes(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between capture and arrival, per source table and day."""
    return monitor.compute_delivery_lag(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for at least 1% of the feed's keyed rows."""
    return monitor.find_hot_keys(read_input_feed(spark, data_dir))
