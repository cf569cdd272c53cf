"""Incrementally maintain aggregates over joins of current rows by applying per-batch deltas.

Each row is flagged with whether it is current before and after the batch. A joined row is current
only if all of its input rows are. A single pass of the joins, restricted to the rows the batch can
affect, therefore yields both the retractions and the additions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.airline import AIRLINE_MODEL
from skyledger.marts import flyers, pairs
from skyledger.operators.frames import unnest
from skyledger.operators.joins import lookup_join
from skyledger.sources.partitions import KeyedTable, Partitioning
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import DELETED_COLUMN, Store
from skyledger.streaming import runner
from skyledger.streaming.state import BatchState

PASSENGER_TOTALS = "passenger_totals"

_PASSENGER_TABLE = KeyedTable(
    PASSENGER_TOTALS, flyers.PASSENGER_KEY, Partitioning("md5(passenger_id)")
)
_PAIR_TABLE = KeyedTable(
    pairs.MART, pairs.MART_KEY, Partitioning("md5(string(flight_date))")
)

_PASSENGER_MODEL = AIRLINE_MODEL.only(
    "hub_flights",
    "sat_ticket_flights_amount",
    "sat_tickets_passenger_id",
    "sat_tickets_passenger_name",
)
_PAIR_MODEL = AIRLINE_MODEL.only(*pairs.VAULT_TABLES)

_PASSENGER_LOOKUPS = {
    "flights": ["flight_id"],
    "tickets": ["ticket_no"],
    "ticket_flights": ["ticket_no", "flight_id"],
}
_PAIR_LOOKUPS = {
    "airports": ["airport_code"],
    "flights": ["flight_id"],
    "ticket_flights": ["flight_id"],
    "boarding_passes": ["flight_id"],
}


def start_passenger_totals(
    feed: DataFrame, store: Store, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the ``PASSENGER_TOTALS`` table."""
    return runner.start(
        feed, partial(update_passenger_totals, store), progress_path, every
    )


def update_passenger_totals(store: Store, batch: DataFrame) -> None:
    """Update each passenger's current segment count and spend from a micro-batch."""
    with ScratchDir(store.spark) as scratch, store.refresh().transaction():
        state = BatchState(store, scratch, batch, _PASSENGER_MODEL, _PASSENGER_LOOKUPS)
        affected_keys = {
            "ticket_no": state.changed("ticket_no", "tickets", "ticket_flights"),
            "flight_id": state.changed("flight_id", "flights"),
        }
        segments = scratch.keep(
            state.rows("ticket_flights", "segment", **affected_keys)
        )
        flights = state.rows("flights", "flight", flight_id=segments)
        tickets = state.rows("tickets", "ticket", ticket_no=segments)
        joined = lookup_join(
            lookup_join(segments, flights, ["flight_id"]), tickets, ["ticket_no"]
        )
        sign = """int(segment_is AND ticket_is AND flight_is)
            - int(segment_was AND ticket_was AND flight_was)"""
        deltas = joined.groupBy(*flyers.PASSENGER_KEY).agg(
            F.expr(f"sum({sign}) AS flights_number"),
            F.expr(f"sum(({sign}) * amount)::DECIMAL(20,2) AS spend"),
        )
        apply_deltas(store, _PASSENGER_TABLE, deltas)
        state.record()


def start_pair_traffic(
    feed: DataFrame, store: Store, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the airport pair mart."""
    return runner.start(feed, partial(update_pair_traffic, store), progress_path, every)


def update_pair_traffic(store: Store, batch: DataFrame) -> None:
    """Update the airport pair mart from a micro-batch."""
    with ScratchDir(store.spark) as scratch, store.refresh().transaction():
        state = BatchState(store, scratch, batch, _PAIR_MODEL, _PAIR_LOOKUPS)
        flights = scratch.keep(_find_affected_flights(state))
        boarding_passes = state.rows("boarding_passes", "pass", flight_id=flights)
        segments = state.rows("ticket_flights", "segment", flight_id=flights)
        boarded_counts = (
            boarding_passes.join(segments, ["ticket_no", "flight_id"])
            .groupBy("flight_id", "boarding_no")
            .agg(
                *(
                    F.expr(f"bool_or(pass_{t} AND segment_{t}) AS on_{t}")
                    for t in ("was", "is")
                )
            )
            .groupBy("flight_id")
            .agg(
                F.expr("count_if(on_was) AS before"), F.expr("count_if(on_is) AS after")
            )
        )
        deltas = unnest(
            pairs.with_flight_date(flights.join(boarded_counts, "flight_id")),
            (*pairs.ROUTE_COLUMNS, "flight_date"),
            [
                "-1 AS flights_count, IF(flight_was, -before, 0) AS passengers_count",
                "1 AS flights_count, IF(flight_is, after, 0) AS passengers_count",
            ],
        ).filter("passengers_count <> 0")
        apply_deltas(store, _PAIR_TABLE, pairs.pivot_directions(deltas))
        state.record()


def _find_affected_flights(state: BatchState) -> DataFrame:
    """Return old and new rows of eligible flights whose contribution to the mart may have changed.

    Any flight may reference a late-arriving airport, so a new airport (rare) triggers a full scan.
    """
    airports, key_filters = state.hub("airports"), {}
    if airports.filter("NOT was").isEmpty():
        boarding_entities = ("ticket_flights", "boarding_passes")
        key_filters["flight_id"] = state.changed(
            "flight_id", "flights", *boarding_entities
        )
    flights = state.rows("flights", "flight", **key_filters).filter(
        "actual_arrival IS NOT NULL AND departure_airport <> arrival_airport"
    )
    flights = state.flagged(
        flights, "is_rebooked", "flight_id", "ticket_flights", "boarding_passes"
    )
    for airport_col in pairs.ROUTE_COLUMNS:
        flights = state.flagged(
            flights, f"new_{airport_col}", f"airport_code AS {airport_col}", "airports"
        )
    flights = flights.filter(
        "flight_was <> flight_is OR is_rebooked OR new_departure_airport OR new_arrival_airport"
    )
    for airport_col in pairs.ROUTE_COLUMNS:
        flights = lookup_join(
            flights, airports.toDF(airport_col, f"{airport_col}_was"), [airport_col]
        )
    was_counted = " AND ".join(
        f"{prefix}_was" for prefix in ("flight", *pairs.ROUTE_COLUMNS)
    )
    return flights.withColumn("flight_was", F.expr(was_counted)).filter(
        "flight_was <> flight_is OR is_rebooked"
    )


def apply_deltas(store: Store, table: KeyedTable, deltas: DataFrame) -> None:
    """Add deltas (one row per key) to a stored table, deleting rows whose totals are all zero."""
    measures = {
        column: dtype for column, dtype in deltas.dtypes if column not in table.key
    }
    all_zero = " AND ".join(f"{measure} = 0" for measure in measures)
    with ScratchDir(store.spark) as scratch:
        totals, row_count = scratch.keep_counted(deltas.filter(f"NOT ({all_zero})"))
        if table.name in store:
            existing_totals = table.matching(store, totals.select(*table.key))
            sums = (
                F.expr(f"sum({m})::{dtype} AS {m}") for m, dtype in measures.items()
            )
            totals = totals.unionByName(existing_totals).groupBy(*table.key).agg(*sums)
        table.upsert(
            store, totals.selectExpr("*", f"{all_zero} AS {DELETED_COLUMN}"), row_count
        )
