"""Reachability, earliest arrivals and airport centrality in the route network."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.marts.airports import count_tickets_per_flight
from skyledger.marts.pairs import ROUTE_COLUMNS, between
from skyledger.operators.frames import union_all
from skyledger.operators.ordered import over_clause
from skyledger.operators.pagerank import pagerank
from skyledger.operators.paths import find_min_cost_paths, find_min_hops
from skyledger.sources.scratch import materialize

MIN_CONNECTION_TIME = timedelta(minutes=30)

_IS_OPERATING = "status <> 'Cancelled' AND departure_airport <> arrival_airport"


def compute_fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of flights from each airport to every other reachable airport."""
    return find_min_hops(
        flights.filter(_IS_OPERATING).select(*ROUTE_COLUMNS)
    ).withColumnRenamed("hops", "legs")


def compute_earliest_arrivals(
    flights: DataFrame, start: datetime, min_connection: timedelta = MIN_CONNECTION_TIME
) -> DataFrame:
    """Compute the earliest scheduled arrival for each reachable airport pair, from time ``start``.

    A path's cost is the earliest time at which the traveller can take the next flight.
    """
    connection_interval = (
        f"INTERVAL {min_connection // timedelta(microseconds=1)} MICROSECONDS"
    )
    timetable = materialize(_build_daily_timetable(flights, start, connection_interval))

    def extend_paths(paths: DataFrame) -> DataFrame:
        can_board = (
            "destination = departure_airport AND to_date(cost) = day AND cost <= leaves"
        )
        return paths.join(timetable, F.expr(can_board)).selectExpr(
            "origin",
            "arrival_airport AS destination",
            f"arrives + {connection_interval} AS cost",
        )

    origins = timetable.selectExpr("departure_airport AS origin").distinct()
    initial_cost = f"{literals.timestamp(start)} AS cost"
    paths = find_min_cost_paths(
        origins.selectExpr("origin", "origin AS destination", initial_cost),
        extend_paths,
    )
    return paths.filter("origin <> destination").selectExpr(
        "origin", "destination", f"cost - {connection_interval} AS earliest_arrival"
    )


def _build_daily_timetable(
    flights: DataFrame, start: datetime, connection_interval: str
) -> DataFrame:
    """List the departures per route and day, plus the earliest arrival departing on a later day.

    Each path then joins to a single day, regardless of the length of the timetable or the layover.
    The later-day option is only added for days on which a traveller can be at the airport.
    """
    eligible_flights = flights.filter(
        f"{_IS_OPERATING} AND scheduled_arrival > scheduled_departure "
        f"AND scheduled_departure >= {literals.timestamp(start)}"
    )
    departures = (
        eligible_flights.groupBy(
            *ROUTE_COLUMNS, F.col("scheduled_departure").alias("leaves")
        )
        .agg(F.expr("min(scheduled_arrival) AS arrives"))
        .selectExpr("*", "to_date(leaves) AS day")
    )
    connection_days = departures.selectExpr(
        "arrival_airport AS departure_airport",
        f"to_date(arrives + {connection_interval}) AS day",
    )
    start_days = departures.selectExpr(
        "departure_airport", f"to_date({literals.timestamp(start)})"
    )
    routes = departures.select(*ROUTE_COLUMNS).distinct()
    layover_days = routes.join(
        connection_days.union(start_days).distinct(), "departure_airport"
    )
    route_days = departures.drop("leaves").unionByName(
        layover_days, allowMissingColumns=True
    )
    route_days = route_days.groupBy(*ROUTE_COLUMNS, "day").agg(
        F.expr("min(arrives) AS arrives"), F.expr("bool_or(arrives IS NULL) AS is_stay")
    )
    later_days_window = over_clause(
        ROUTE_COLUMNS, ["day DESC"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    later_departures = route_days.withColumn(
        "arrives", F.expr(f"min(arrives) {later_days_window}")
    )
    later_departures = later_departures.filter(
        "is_stay AND arrives IS NOT NULL"
    ).selectExpr(
        *ROUTE_COLUMNS, "timestamp(date_add(day, 1)) AS leaves", "arrives", "day"
    )
    return union_all([departures, later_departures])


def compute_airport_pagerank(
    airports: DataFrame, flights: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by the number of segments sold."""
    flight_sales = flights.join(count_tickets_per_flight(segments), "flight_id")
    flows = between(
        flight_sales.groupBy(*ROUTE_COLUMNS).agg(F.expr("sum(psngr_num) AS weight")),
        airports,
    )
    edges = flows.selectExpr(
        "departure_airport AS source", "arrival_airport AS target", "weight"
    )
    scores = pagerank(airports.selectExpr("airport_code AS node"), materialize(edges))
    return scores.withColumnRenamed("node", "airport_code")
