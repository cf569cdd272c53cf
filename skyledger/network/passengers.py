"""Group passengers who are connected by shared contact details or bookings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.airline import PLACEHOLDER_PASSENGER
from skyledger.functions.json_values import as_text
from skyledger.operators.components import connected_components
from skyledger.operators.frames import select_once, unnest
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import materialize

CONTACT_FIELDS = ("email", "phone")

# A contact shared by more passenger ids than this is assumed to belong to a travel agency.
MAX_HOUSEHOLD_SIZE = 10


def drop_placeholder_passengers(tickets: DataFrame) -> DataFrame:
    return tickets.filter(f"passenger_id <> '{PLACEHOLDER_PASSENGER}'")


def extract_contacts(tickets: DataFrame) -> DataFrame:
    """Return distinct contacts per passenger id: trimmed, ASCII-lowercased and prefixed by field."""
    struct_fields = ", ".join(f"{field}: variant" for field in CONTACT_FIELDS)
    details_expr = (
        f"try_cast(try_parse_json(contact_data) AS struct<{struct_fields}>) AS details"
    )
    contact_values = unnest(
        select_once(tickets, "passenger_id", details_expr),
        ["passenger_id"],
        (
            f"'{f}' AS field, trim({as_text(f'details.{f}')}) AS value"
            for f in CONTACT_FIELDS
        ),
    )
    contact_expr = f"field || translate(value, '{ascii_uppercase}', '{ascii_lowercase}') AS contact"
    return (
        contact_values.filter("value <> ''")
        .selectExpr("passenger_id", contact_expr)
        .distinct()
    )


def find_identity_groups(
    tickets: DataFrame, max_household_size: int = MAX_HOUSEHOLD_SIZE
) -> DataFrame:
    """Group passenger ids that are transitively linked by shared emails and phone numbers."""
    tickets = drop_placeholder_passengers(tickets)
    contacts = materialize(extract_contacts(tickets))
    contact_stats = _aggregate_by_shared_key(contacts, "contact").filter(
        f"sharers <= {max_household_size}"
    )
    members = _with_component(
        tickets.select("passenger_id").distinct(),
        _find_passenger_components(contacts, contact_stats),
    )
    return _with_group_stats(members)


def find_companion_groups(tickets: DataFrame) -> DataFrame:
    """Group passenger ids that are transitively linked by shared bookings of any size."""
    passenger_bookings = materialize(
        drop_placeholder_passengers(tickets)
        .select("passenger_id", "book_ref")
        .distinct()
    )
    booking_stats = _aggregate_by_shared_key(passenger_bookings, "book_ref")
    components = _find_passenger_components(passenger_bookings, booking_stats)
    booking_counts = (
        _with_component(
            booking_stats.selectExpr("first_id AS passenger_id"), components
        )
        .groupBy("component")
        .agg(F.expr("count(*) AS booking_count"))
    )
    return _with_group_stats(
        _with_component(
            passenger_bookings.select("passenger_id").distinct(), components
        ),
        booking_counts,
    )


def _aggregate_by_shared_key(passenger_keys: DataFrame, key_col: str) -> DataFrame:
    return passenger_keys.groupBy(key_col).agg(
        F.expr("min(passenger_id) AS first_id"), F.expr("count(*) AS sharers")
    )


def _find_passenger_components(
    passenger_keys: DataFrame, key_stats: DataFrame
) -> DataFrame:
    """Find the connected components of passengers who share a key.

    Each passenger is linked to the key's minimum passenger id, which avoids an edge for every pair.
    """
    edges = lookup_join(
        passenger_keys, key_stats.filter("sharers > 1"), key_stats.columns[:1]
    )
    return connected_components(edges.select("passenger_id", "first_id"))


def _with_component(passengers: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.withColumnRenamed("node", "passenger_id")
    return lookup_join(passengers, labels, ["passenger_id"], "left").selectExpr(
        "passenger_id", "coalesce(component, passenger_id) AS component"
    )


def _with_group_stats(
    members: DataFrame, extra_stats: DataFrame | None = None
) -> DataFrame:
    group_stats = members.groupBy("component").agg(
        F.expr("min(passenger_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    if extra_stats is not None:
        group_stats = group_stats.join(extra_stats, "component")
    return lookup_join(members, group_stats, ["component"]).drop("component")
