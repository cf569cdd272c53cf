"""Airport pair mart: flights and boarded passengers per airport pair and day."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.operators.joins import KeyFilter, broadcast_if_small
from skyledger.sources.scratch import ScratchDir
from skyledger.vault.stored import VaultTables
from skyledger.vault.tables import key_column

MART = "pair_traffic"
ROUTE_COLUMNS = ("departure_airport", "arrival_airport")
PAIR_COLUMNS = ("airport_code", "linked_airport_code")
MART_KEY = ("flight_date", *PAIR_COLUMNS)
MEASURES = ("flights_in", "flights_out", "passengers_in", "passengers_out")

VAULT_TABLES = (
    "hub_airports_data",
    "link_flights_ticket_flights",
    "sat_boarding_passes_boarding_no",
    "sat_flights_departure_airport",
    "sat_flights_arrival_airport",
    "sat_flights_actual_arrival",
)

# A pair is keyed with the smaller airport code first, and "out" means departing from that airport.
_PAIR_EXPRS = (
    "least(departure_airport, arrival_airport) AS airport_code",
    "greatest(departure_airport, arrival_airport) AS linked_airport_code",
)
_DIRECTION_CONDITIONS = {
    "in": "departure_airport > arrival_airport",
    "out": "departure_airport < arrival_airport",
}


def get_current_flights(vault: VaultTables) -> DataFrame:
    return vault.current_as("flight", "flights", "actual_arrival", *ROUTE_COLUMNS)


def get_current_boardings(vault: VaultTables) -> DataFrame:
    """Return the flight key and boarding number of each current pass with a current segment."""
    return _join_boarding_passes(
        vault, vault.current_as("segment", "ticket_flights", "flight")
    )


def get_traffic_for_day(
    vault: VaultTables, day: date, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return ``get_current_flights`` and ``get_current_boardings`` rows for one arrival date.

    The day's flights and their segments are each materialized and counted once, and their keys are
    used to filter every other table at scan time.
    """

    def materialize_with_key_filter(
        df: DataFrame, role: str, entity_name: str
    ) -> tuple[DataFrame, KeyFilter]:
        df, row_count = scratch.keep_hashed(df)
        key_expr = f"{role}_hash_key AS {key_column(vault.model[entity_name].hub)}"
        return broadcast_if_small(df, row_count), KeyFilter(
            df.selectExpr(key_expr), row_count
        )

    arrivals = filter_by_arrival_date(
        vault.current_as("flight", "flights", "actual_arrival"), day
    )
    arrivals, flight_keys = materialize_with_key_filter(arrivals, "flight", "flights")
    segments = vault.current_as(
        "segment", "ticket_flights", "flight", among=flight_keys
    )
    segments, segment_keys = materialize_with_key_filter(
        segments, "segment", "boarding_passes"
    )
    routes = vault.current_as("flight", "flights", *ROUTE_COLUMNS, among=flight_keys)
    return routes.join(arrivals, "flight_hash_key"), _join_boarding_passes(
        vault, segments, segment_keys
    )


def _join_boarding_passes(
    vault: VaultTables, segments: DataFrame, key_filter: KeyFilter | None = None
) -> DataFrame:
    """Join boarding passes to segments. They share a hash key, so the link table is not needed."""
    passes = vault.current_as(
        "segment", "boarding_passes", "boarding_no", among=key_filter
    )
    return passes.join(segments, "segment_hash_key").select(
        "flight_hash_key", "boarding_no"
    )


def filter_by_arrival_date(flights: DataFrame, day: date) -> DataFrame:
    """Filter flights by UTC arrival date. A range on the raw column allows predicate pushdown."""
    midnight = datetime.combine(day, time())
    start = literals.timestamp(midnight)
    end = literals.timestamp(midnight + timedelta(days=1))
    return flights.filter(f"actual_arrival >= {start} AND actual_arrival < {end}")


def with_passenger_counts(
    flights: DataFrame, boardings: DataFrame, flight_key: str
) -> DataFrame:
    """Add ``passengers``, the distinct boarding number count. Drops flights with no boardings."""
    passenger_counts = boardings.groupBy(flight_key).agg(
        F.expr("count(DISTINCT boarding_no) AS passengers")
    )
    return flights.join(passenger_counts, flight_key)


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add ``flight_date``, the UTC date of the actual arrival, which may be null."""
    return flights.selectExpr("*", "to_date(actual_arrival) AS flight_date")


def aggregate_daily_routes(flights: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_passenger_counts`` by directed route and flight date."""
    return (
        with_flight_date(flights)
        .groupBy(*ROUTE_COLUMNS, "flight_date")
        .agg(
            F.expr("count(*) AS flights_count"),
            F.expr("sum(passengers) AS passengers_count"),
        )
    )


def between(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Filter to routes between two different airports that both exist in ``airports``."""
    for airport_col in ROUTE_COLUMNS:
        routes = routes.join(
            airports.selectExpr(f"airport_code AS {airport_col}"),
            airport_col,
            "left_semi",
        )
    return routes.filter("departure_airport <> arrival_airport")


def pivot_directions(totals: DataFrame) -> DataFrame:
    """Pivot both directions into one row per airport pair and date, dropping null dates.

    Conditional aggregation avoids enumerating all possible airport pairs.
    """
    agg_exprs = (
        F.expr(f"sum(IF({condition}, {measure}_count, 0)) AS {measure}_{direction}")
        for measure in ("flights", "passengers")
        for direction, condition in _DIRECTION_CONDITIONS.items()
    )
    dated_totals = totals.filter("flight_date IS NOT NULL").selectExpr(
        "*", *_PAIR_EXPRS
    )
    return dated_totals.groupBy(*MART_KEY).agg(*agg_exprs)


def pair_traffic(
    vault: VaultTables, traffic: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Build the mart for all dates, or for the ``traffic`` returned by ``get_traffic_for_day``.

    Deleted airports are still included.
    """
    flights, boardings = traffic or (
        get_current_flights(vault),
        get_current_boardings(vault),
    )
    totals = aggregate_daily_routes(
        with_passenger_counts(flights, boardings, "flight_hash_key")
    )
    return pivot_directions(between(totals, vault.hub("airports")))


def join_directions(totals: DataFrame) -> DataFrame:
    """Full outer join outbound and inbound daily totals on the airport pair, ignoring dates.

    This is how the legacy mart combined directions. The input has one row per route and day, so
    the output size is bounded by the number of routes and dates, not by traffic volume.
    """
    outbound, inbound = (
        totals.filter(_DIRECTION_CONDITIONS[direction]).selectExpr(
            *_PAIR_EXPRS,
            f"flight_date AS date_{direction}",
            f"flights_count AS flights_{direction}",
            f"passengers_count AS passengers_{direction}",
        )
        for direction in ("out", "in")
    )
    return outbound.join(inbound, list(PAIR_COLUMNS), "full")


def drop_undated_rows(joined_totals: DataFrame) -> DataFrame:
    return joined_totals.filter("date_out IS NOT NULL OR date_in IS NOT NULL")


def fill_missing(joined_totals: DataFrame) -> DataFrame:
    """Convert ``join_directions`` output to mart rows: coalesce dates, fill null measures with 0."""
    return joined_totals.selectExpr(
        "coalesce(date_out, date_in) AS flight_date",
        *PAIR_COLUMNS,
        *(f"coalesce({measure}, 0) AS {measure}" for measure in MEASURES),
    )


def count_flights_by_pair(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Count flights in each direction for every airport pair, including pairs with no flights.

    The output inherently has one row per pair. Pairs are generated from the airport list alone:
    each airport gets a row number and is equi-joined to all lower-numbered airports.
    """
    numbered = airports.selectExpr(
        "airport_code", "row_number() OVER (ORDER BY airport_code) AS n"
    )
    linked_airports = numbered.filter("n > 1").selectExpr(
        "airport_code AS linked_airport_code", "explode(sequence(1, n - 1)) AS n"
    )
    agg_exprs = (
        F.expr(f"count_if({_DIRECTION_CONDITIONS[direction]}) AS flights_{direction}")
        for direction in ("out", "in")
    )
    flight_counts = (
        flights.selectExpr(*ROUTE_COLUMNS, *_PAIR_EXPRS)
        .groupBy(*PAIR_COLUMNS)
        .agg(*agg_exprs)
    )
    return (
        linked_airports.join(numbered, "n")
        .drop("n")
        .join(flight_counts, list(PAIR_COLUMNS), "left")
        .fillna(0)
    )
