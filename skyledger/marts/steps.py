"""Intermediate tables of the marts, for tracing a metric back to its source rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import EXPORT_TIMESTAMP
from skyledger.inputs import build_vault_from_export, build_vault_from_feed
from skyledger.marts import airports, flyers, pairs, refresh
from skyledger.marts.queries import airport_traffic, pair_directions
from skyledger.operators.joins import lookup_join
from skyledger.reports.queries import favourite_airports, passenger_totals, spend_tiers
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.tables import Export

_DAY = timedelta(days=1)


def tickets_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per flight, omitting flights with no tickets."""
    return airports.count_tickets_per_flight(Export(spark, data_dir)["ticket_flights"])


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with ticket counts and passengers with top airports and tier, then union them.

    Flights with no tickets and passengers with no segments are included.
    """
    export = Export(spark, data_dir)
    flights = airports.with_ticket_counts(*export.tables("flights", "ticket_flights"))
    passengers = export["tickets"].select(*flyers.PASSENGER_KEY).distinct()
    passengers = lookup_join(
        passengers, favourite_airports(spark, data_dir), ["passenger_id"], "left"
    )
    passengers = lookup_join(
        passengers, spend_tiers(spark, data_dir), flyers.PASSENGER_KEY, "left"
    )
    flights = flights.selectExpr("'flight' AS subject", "flight_id", "psngr_num")
    passengers = passengers.selectExpr("'passenger' AS subject", "* EXCEPT (spend)")
    return flights.unionByName(passengers, allowMissingColumns=True)


def airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join airports to their flights; an airport with none gets one row with a null flight."""
    export = Export(spark, data_dir)
    return airports.join_airports_to_flights(export["airports"], export["flights"])


def airport_direction_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and passengers by direction per airport code, including unknown codes."""
    return airports.aggregate_by_direction(
        *Export(spark, data_dir).tables("flights", "ticket_flights")
    )


def flight_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current boarding passes with their flights, joined via the vault's active links."""
    vault = build_vault_from_feed(spark, data_dir, *pairs.VAULT_TABLES)
    flight_hub = vault.hub("flights").withColumnRenamed("hash_key", "flight_hash_key")
    flights = pairs.get_current_flights(vault).join(flight_hub, "flight_hash_key")
    boardings = lookup_join(
        pairs.get_current_boardings(vault), flights, ["flight_hash_key"]
    )
    return boardings.select(
        "flight_id", "actual_arrival", *pairs.ROUTE_COLUMNS, "boarding_no"
    )


def distinct_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate boardings by flight and boarding number, as the pair mart counts passengers."""
    return flight_boardings(spark, data_dir).distinct()


def mart_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``flight_date`` that the pair mart assigns to each flight."""
    flights = Export(spark, data_dir)["flights"]
    return pairs.with_flight_date(flights.select("flight_id", "actual_arrival"))


def previous_day_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that a daily run at ``EXPORT_TIMESTAMP`` would process."""
    return pairs.filter_by_arrival_date(
        Export(spark, data_dir)["flights"], (EXPORT_TIMESTAMP - _DAY).date()
    )


def mart_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy pair mart rows with missing directions zero-filled, including null dates."""
    return pairs.fill_missing(pair_directions(spark, data_dir))


def mart_round_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's exact spend and the rounded value reported in the mart."""
    return flyers.with_purchase_sum(passenger_totals(spark, data_dir))


def mart_run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the marts' ``created_at`` column, set to the export time, to the airport traffic view."""
    return refresh.with_created_at(airport_traffic(spark, data_dir), EXPORT_TIMESTAMP)


def mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the pair mart twice from the export; the second run overwrites the first."""
    vault = build_vault_from_export(spark, data_dir, *pairs.VAULT_TABLES)
    mart_path = ScratchDir(spark).path("marts")
    refresh.refresh_pair_traffic(vault, mart_path, EXPORT_TIMESTAMP)
    return refresh.refresh_pair_traffic(vault, mart_path, EXPORT_TIMESTAMP + _DAY)


def mart_replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily pair mart from the export, then rerun at noon to overwrite that partition."""
    vault = build_vault_from_export(spark, data_dir, *pairs.VAULT_TABLES)
    mart_path = ScratchDir(spark).path("marts")
    refresh.load_previous_day(vault, mart_path, EXPORT_TIMESTAMP)
    return refresh.load_previous_day(vault, mart_path, EXPORT_TIMESTAMP + _DAY / 2)
