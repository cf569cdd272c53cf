"""Tables derived from the vault to reduce query or storage cost."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions import literals
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import last_per_key
from skyledger.operators.temporal import merge_adjacent_versions
from skyledger.session import run_concurrently
from skyledger.sources.store import Store
from skyledger.vault.stored import VaultTables

CURRENT_TICKET_TABLES = ("tickets", "bookings")

BRIDGE_TABLES = (
    "link_ticket_flights_tickets",
    "link_flights_ticket_flights",
    "link_ticket_flights_boarding_passes",
    "link_tickets_bookings",
    "link_flights_airport_data_departure",
    "link_flights_airport_data_arrival",
    "sat_bookings_book_date",
    "sat_airport_data_city",
)


def current_tickets(vault: VaultTables) -> DataFrame:
    """Return the current wide ticket rows, left-joined to their current bookings."""
    tickets = vault.current("tickets").join(vault.hub("tickets"), "hash_key")
    bookings = vault.current_as("booking", "bookings")
    return lookup_join(tickets, bookings, ["booking_hash_key"], "left").selectExpr(
        *vault.model["tickets"].column_names,
        "load_date AS valid_since",
        *vault.model["bookings"].attributes,
    )


def journey_bridge(vault: VaultTables) -> DataFrame:
    """Build a bridge table of current hash keys per segment, from booking to boarding pass."""

    def join_parent(df: DataFrame, role: str, parents: DataFrame) -> DataFrame:
        """Left-join the referenced row's columns, nulling the foreign key if there is no match."""
        join_key = f"{role}_hash_key"
        joined = lookup_join(
            df, parents.selectExpr("*", f"{join_key} AS found"), [join_key], "left"
        )
        return joined.drop(join_key).withColumnRenamed("found", join_key)

    vault = vault.packed()
    bookings = vault.current_as("booking", "bookings", "book_date")
    tickets = join_parent(
        vault.current_as("ticket", "tickets", "booking"), "booking", bookings
    )
    flights = vault.current_as("flight", "flights", "departure", "arrival")
    for role in ("departure", "arrival"):
        flights = join_parent(
            flights, role, vault.current_as(role, "airports", "city").drop("city")
        )
    boarding_passes = vault.current_as("boarding", "boarding_passes", "segment")
    segments = vault.current_as("segment", "ticket_flights", "ticket", "flight")
    segments = segments.join(boarding_passes, "segment_hash_key", "left")
    roles = (
        "segment",
        "ticket",
        "booking",
        "flight",
        "departure",
        "arrival",
        "boarding",
    )
    bridge = join_parent(join_parent(segments, "ticket", tickets), "flight", flights)
    return bridge.selectExpr(
        *(f"lower(hex({r}_hash_key)) AS {r}_hash_key" for r in roles)
    )


def latest_versions_before(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each key's latest version starting strictly before ``cutoff``.

    ``still_valid`` indicates whether the version extends past the cutoff.
    """
    cutoff_sql = literals.timestamp(cutoff)
    latest = last_per_key(
        versions.filter(f"load_date < {cutoff_sql}"), ["hash_key"], ["load_date"]
    )
    return latest.selectExpr(
        "*", f"load_end_date IS NULL OR load_end_date > {cutoff_sql} AS still_valid"
    )


def daily_snapshots(versions: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Explode each version into one row per ``snapshot_date`` on which it was valid at 00:00."""
    last_midnight_before = "to_date({} - INTERVAL 1 MICROSECOND)".format
    start_date = f"greatest(date_add({last_midnight_before('load_date')}, 1), DATE '{first_day}')"
    end_date = f"least({last_midnight_before('load_end_date')}, DATE '{last_day}')"
    snapshot_dates = (
        f"IF({start_date} <= {end_date}, sequence({start_date}, {end_date}), NULL)"
    )
    return versions.selectExpr(f"explode({snapshot_dates}) AS snapshot_date", "*")


def compact_satellite(satellite: DataFrame) -> DataFrame:
    """Merge adjacent satellite versions with equal values into one row with a ``version_count``."""
    if "version_count" not in satellite.columns:
        satellite = satellite.selectExpr("*", "1L AS version_count")
    hub_key, *other_columns = satellite.columns
    value_columns = [
        c
        for c in other_columns
        if c not in ("load_date", "load_end_date", "version_count")
    ]
    return merge_adjacent_versions(satellite, [hub_key], value_columns).selectExpr(
        *satellite.columns
    )


def write_compacted_satellites(
    satellites: Mapping[str, DataFrame], target: Store
) -> None:
    """Write a compacted copy of each satellite under the same name, in a single commit."""

    def write_satellite(name: str) -> None:
        target.replace(name, compact_satellite(satellites[name]))

    with target.transaction():
        run_concurrently(
            target.spark, [partial(write_satellite, name) for name in satellites]
        )
