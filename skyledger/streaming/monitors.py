"""Streaming feed monitors: throughput, and child records that arrive before their parents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.decode import read_changes
from skyledger.cdc.latest import upsert_first_per_key
from skyledger.cdc.records import MESSAGE_KEY, OPERATIONS, select_entity_rows
from skyledger.model import Model
from skyledger.operators.joins import lookup_join
from skyledger.sources.partitions import KeyedTable, Partitioning
from skyledger.sources.scratch import ScratchDir, cached
from skyledger.sources.store import DELETED_COLUMN, Store
from skyledger.streaming import runner
from skyledger.streaming.archive import (
    RECEIVED_DATE_EXPR,
    get_received_dates,
    deduplicate_deliveries,
)
from skyledger.streaming.totals import apply_deltas

TOPIC_POSITIONS = "topic_positions"
CHANGE_RATES = "change_rates"
EARLY_SEGMENTS = "early_segments"

_COUNTED_MESSAGES = "counted_messages"
_RATE_TABLE = KeyedTable(
    CHANGE_RATES,
    ("source_table", "window_start"),
    Partitioning("md5(string(window_start))"),
)
_TICKET_PARTITIONING = Partitioning("md5(ticket_no)")
_TICKET_ARRIVALS_TABLE = KeyedTable(
    "ticket_arrivals", ("ticket_no",), _TICKET_PARTITIONING
)
_EARLY_SEGMENTS_TABLE = KeyedTable(
    EARLY_SEGMENTS, (*MESSAGE_KEY, "ticket_no"), _TICKET_PARTITIONING
)


def start_topic_positions(
    feed: DataFrame, store: Store, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that tracks each topic's delivery count and latest position."""

    def write_positions(updates_df: DataFrame) -> None:
        with store.refresh().transaction():
            store.replace(TOPIC_POSITIONS, updates_df)

    positions_df = feed.groupBy("topic").agg(
        F.expr("count(*) AS deliveries"),
        F.expr("max(seq) AS last_seq"),
        F.expr("max(received_at) AS last_received_at"),
    )
    return runner.start(
        positions_df, write_positions, progress_path, every, output_mode="complete"
    )


def start_change_rates(
    feed: DataFrame, store: Store, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the ``CHANGE_RATES`` table."""
    return runner.start(feed, partial(count_changes, store), progress_path, every)


def count_changes(store: Store, batch: DataFrame, model: Model = AIRLINE_MODEL) -> None:
    """Add a batch to the insert, update and delete counts per source table and capture hour."""
    window_expr = "date_trunc('HOUR', load_date) AS window_start"
    count_exprs = (
        F.expr(f"count_if(operation = '{name}') AS {name}s") for name in OPERATIONS
    )
    deliveries_df = read_changes(batch, model.keys_only()).selectExpr(
        *MESSAGE_KEY,
        RECEIVED_DATE_EXPR,
        "key_text",
        "source_table",
        window_expr,
        "operation",
    )
    with cached(deliveries_df), store.refresh().transaction():
        counted_df = None
        if _COUNTED_MESSAGES in store:
            store.fold_partitions(_COUNTED_MESSAGES)
            counted_df = store.read_partitions(
                _COUNTED_MESSAGES, get_received_dates(deliveries_df)
            )
        store.append(
            _COUNTED_MESSAGES,
            deduplicate_deliveries(deliveries_df, counted_df, "key_text"),
            "received_date",
        )
        deltas_df = (
            store.last_written(_COUNTED_MESSAGES)
            .groupBy(*_RATE_TABLE.key)
            .agg(*count_exprs)
        )
        apply_deltas(store, _RATE_TABLE, deltas_df)


def start_early_segments(
    feed: DataFrame, store: Store, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the ``EARLY_SEGMENTS`` table."""
    return runner.start(
        feed, partial(match_early_segments, store), progress_path, every
    )


def match_early_segments(store: Store, batch: DataFrame) -> None:
    """Update the table of segment inserts that were received before any change to their ticket.

    A ticket's first arrival time can only decrease, so segments that aren't early need no state,
    and a stored segment is only re-evaluated when its ticket's arrival time changes. Both tables
    are partitioned by ticket, so a batch reads only the partitions of its own tickets.
    """
    model = AIRLINE_MODEL.only("hub_tickets", "hub_ticket_flights")
    columns = (*MESSAGE_KEY, "ticket_no", "flight_id", "received_at")
    with (
        ScratchDir(store.spark) as scratch,
        cached(read_changes(batch, model)) as changes_df,
        store.refresh().transaction(),
    ):
        arrivals_df = select_entity_rows(changes_df, model["tickets"]).selectExpr(
            "ticket_no", "received_at AS ticket_received_at"
        )
        updated_arrivals_df = upsert_first_per_key(
            store, scratch, _TICKET_ARRIVALS_TABLE, arrivals_df, ["ticket_received_at"]
        )
        inserts_df = select_entity_rows(changes_df, model["ticket_flights"]).filter(
            "operation = 'insert'"
        )
        tickets_df = _TICKET_ARRIVALS_TABLE.matching(
            store, inserts_df.select("ticket_no").distinct()
        )
        is_in_order = "(ticket_received_at <= received_at) IS TRUE"
        joined_df = lookup_join(
            inserts_df.select(*columns), tickets_df, ["ticket_no"], "left"
        )
        edits_df = joined_df.filter(f"NOT ({is_in_order})")
        if EARLY_SEGMENTS in store:
            existing_df = _EARLY_SEGMENTS_TABLE.matching(
                store, updated_arrivals_df.select("ticket_no")
            ).select(*columns)
            edits_df = edits_df.union(
                lookup_join(existing_df, updated_arrivals_df, ["ticket_no"])
            )
        edits_df = edits_df.selectExpr(
            *columns, "ticket_received_at", f"{is_in_order} AS {DELETED_COLUMN}"
        )
        _EARLY_SEGMENTS_TABLE.upsert(store, *scratch.keep_counted(edits_df.distinct()))
