"""Departing and arriving flight and ticketed passenger counts per airport, from source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join

VIEW_NAME = "airport_traffic"


def count_tickets_per_flight(segments: DataFrame) -> DataFrame:
    return segments.groupBy("flight_id").agg(F.expr("count(*) AS psngr_num"))


def with_ticket_counts(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``psngr_num`` (0 if no tickets were sold). Pre-aggregating keeps the join one-to-one."""
    return flights.join(count_tickets_per_flight(segments), "flight_id", "left").fillna(
        {"psngr_num": 0}
    )


def explode_by_airport(flights: DataFrame) -> DataFrame:
    """Return one row per flight and ``airport_code``, avoiding an OR join on departure/arrival."""
    airport_codes = "array_distinct(array(departure_airport, arrival_airport))"
    return flights.selectExpr(f"explode({airport_codes}) AS airport_code", "*")


def join_airports_to_flights(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Left join airports to the ids of their departing and arriving flights.

    Hub airports skew the join, and Spark can't split skewed partitions on the nullable side of an
    outer join. Airports without flights are therefore found with a separate anti join.
    """
    airport_codes = airports.select("airport_code")
    airport_flights = explode_by_airport(flights).select("airport_code", "flight_id")
    unmatched = airport_codes.join(
        airport_flights.select("airport_code").distinct(), "airport_code", "left_anti"
    )
    matched = lookup_join(airport_flights, airport_codes, ["airport_code"], "left_semi")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def aggregate_by_direction(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Count departing and arriving flights and passengers for each airport code in ``flights``."""
    measures = {"flights_num": "1", "psngr_num": "psngr_num"}
    agg_exprs = (
        F.expr(
            f"sum(IF({direction}_airport = airport_code, {expr}, 0)) AS {direction}_{name}"
        )
        for direction in ("departure", "arrival")
        for name, expr in measures.items()
    )
    return (
        explode_by_airport(with_ticket_counts(flights, segments))
        .groupBy("airport_code")
        .agg(*agg_exprs)
    )


def build_airport_traffic(
    airports: DataFrame, flights: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return ``aggregate_by_direction`` totals for every known airport, 0 if it has no flights."""
    totals = aggregate_by_direction(flights, segments)
    return (
        airports.select("airport_code").join(totals, "airport_code", "left").fillna(0)
    )
