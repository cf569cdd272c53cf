"""Queries that run the streaming jobs over a replay of the feed in an airline data directory."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.decode import prefilter_messages
from skyledger.inputs import read_input_feed
from skyledger.marts import pairs
from skyledger.model import Model
from skyledger.operators.joins import with_match_flag
from skyledger.sources.partitions import drop_partition_column
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store
from skyledger.sources.tables import read_feed
from skyledger.streaming import archive, board, monitors, totals
from skyledger.streaming.loader import start_loader
from skyledger.streaming.runner import FeedReplay
from skyledger.vault.load import merge_feed
from skyledger.vault.stored import Vault

STOP_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def _stream_to_vault(replay: FeedReplay, model: Model, key_digits: int = 0) -> Vault:
    spark = replay.stream.sparkSession
    scratch = ScratchDir(spark)
    vault = Vault(spark, scratch.path("vault"), model, key_digits=key_digits)
    replay.run(
        lambda feed: start_loader(
            _filter_model_topics(feed, model), vault, scratch.path("progress")
        )
    )
    return vault


def _filter_model_topics(feed: DataFrame, model: Model) -> DataFrame:
    """Filter the feed to the model's tables. Other loaders handle the rest, even if malformed."""
    return feed if model == AIRLINE_MODEL else prefilter_messages(feed, model)


def _stream_to_store(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, Store, str], StreamingQuery],
) -> Store:
    scratch = ScratchDir(spark)
    store = Store(spark, scratch.path("tables"))
    replay = FeedReplay(read_input_feed(spark, data_dir))
    replay.run(lambda feed: start_query(feed, store, scratch.path("progress")))
    return store


def cdc_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic from the beginning and return the position reached in each."""
    store = _stream_to_store(spark, data_dir, monitors.start_topic_positions)
    return store[monitors.TOPIC_POSITIONS]


def vault_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into all 43 vault tables and return a summary of them."""
    return _stream_to_vault(
        FeedReplay(read_input_feed(spark, data_dir)), AIRLINE_MODEL
    ).summary()


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all eight topics into the vault and return the rows of its 43 tables."""
    return _stream_to_vault(
        FeedReplay(read_input_feed(spark, data_dir)), AIRLINE_MODEL
    ).rows()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the booking loader at ``STOP_TIME``, restart it, and return the stored amounts.

    The first batch is applied twice to simulate a crash before the checkpoint was committed.
    """
    scratch = ScratchDir(spark)
    replay = FeedReplay(read_input_feed(spark, data_dir), cuts=[STOP_TIME])
    model = AIRLINE_MODEL.only("bookings")
    stream_df = _filter_model_topics(replay.stream, model)
    open_vault = partial(Vault, spark, scratch.path("vault"), model, key_digits=1)
    for batch_index, batch_path in enumerate(replay.deliveries()):
        start_loader(
            stream_df, open_vault(), scratch.path("progress")
        ).awaitTermination()
        if batch_index == 0:
            merge_feed(
                open_vault(), _filter_model_topics(read_feed(spark, batch_path), model)
            )
    amounts_df = open_vault()["sat_bookings_total_amount"]
    return amounts_df.withColumnRenamed("hub_bookings_hash_key", "hash_key")


def stream_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed's batches in reverse order and return the stored ticket-booking link."""
    replay = FeedReplay(read_input_feed(spark, data_dir), newest_first=True)
    model = AIRLINE_MODEL.only("link_tickets_bookings", "hub_bookings")
    vault = _stream_to_vault(replay, model, key_digits=1)
    links_df = vault["link_tickets_bookings"].selectExpr(
        "hub_tickets_hash_key AS ticket_hash_key",
        "load_date",
        "load_end_date",
        "link_tickets_bookings_hash_key AS link_key",
        "hub_bookings_hash_key AS booking_hash_key",
    )
    bookings_df = vault["hub_bookings"].select("hash_key")
    return with_match_flag(
        links_df, ["booking_hash_key"], bookings_df, "booking_in_hub"
    )


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the streamed feed exactly once and summarize the archive by topic and date."""
    scratch = ScratchDir(spark)
    path = scratch.path("archive")
    replay = FeedReplay(read_input_feed(spark, data_dir))
    replay.run(lambda feed: archive.start_archive(feed, path, scratch.path("progress")))
    return archive.summarize_archive(archive.read_archive(spark, path))


def stream_flight_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each flight after streaming the whole feed."""
    return _stream_to_store(spark, data_dir, board.start_flight_board)[
        board.FLIGHT_BOARD
    ]


def stream_passenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's segment count and spend, maintained incrementally."""
    store = _stream_to_store(spark, data_dir, totals.start_passenger_totals)
    return drop_partition_column(store[totals.PASSENGER_TOTALS])


def stream_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport pair mart, maintained incrementally."""
    return drop_partition_column(
        _stream_to_store(spark, data_dir, totals.start_pair_traffic)[pairs.MART]
    )


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert, update and delete counts per source table and capture hour."""
    store = _stream_to_store(spark, data_dir, monitors.start_change_rates)
    return drop_partition_column(store[monitors.CHANGE_RATES])


def stream_early_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that arrived before their ticket, with the ticket's arrival time."""
    store = _stream_to_store(spark, data_dir, monitors.start_early_segments)
    return drop_partition_column(store[monitors.EARLY_SEGMENTS])
