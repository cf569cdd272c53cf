"""Sales reports on revenue, itineraries and spend, computed exactly or estimated from sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.marts.flyers import TIER_PERCENTS
from skyledger.marts.pairs import ROUTE_COLUMNS
from skyledger.operators.frames import unnest
from skyledger.operators.joins import lookup_join

FLIGHT_MONTH_EXPR = "trunc(scheduled_departure, 'MONTH') AS flight_month"

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def join_tickets(segments: DataFrame, tickets: DataFrame) -> DataFrame:
    return lookup_join(segments, tickets, ["ticket_no"])


def join_flights(segments: DataFrame, flights: DataFrame) -> DataFrame:
    return lookup_join(segments, flights, ["flight_id"])


def get_sold_segments(
    segments: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Inner join segments to their tickets and flights, keeping the columns of all three."""
    return join_tickets(join_flights(segments, flights), tickets)


def compute_revenue_rollup(sold_segments: DataFrame) -> DataFrame:
    """Roll up segments, revenue and exact distinct passengers by month, route and fare class."""
    monthly_route_columns = ["flight_month", *ROUTE_COLUMNS]
    grouping_sets = [
        [],
        ["flight_month"],
        monthly_route_columns,
        [*monthly_route_columns, "fare_conditions"],
    ]
    detail_level_expr = "3 - grouping(flight_month) - grouping(arrival_airport) - grouping(fare_conditions)"
    return (
        sold_segments.selectExpr("*", FLIGHT_MONTH_EXPR)
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            F.expr(f"int({detail_level_expr}) AS detail_level"),
            F.expr("count(*) AS segments"),
            F.expr("sum(amount) AS revenue"),
            F.expr("count(DISTINCT passenger_id) AS passengers"),
        )
        .select("detail_level", *grouping_sets[-1], "segments", "revenue", "passengers")
    )


def build_itineraries(segments: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each ticket's route in travel order, its connections within 24 hours, and its fare.

    A ticket's legs are collected into one array because the itinerary string lists all of them.
    """
    leg_expr = f"struct(scheduled_departure, flight_id, scheduled_arrival, {', '.join(ROUTE_COLUMNS)})"
    tickets = (
        join_flights(segments, flights)
        .groupBy("ticket_no")
        .agg(
            F.expr(f"sort_array(collect_list({leg_expr})) AS legs"),
            F.expr("sum(amount) AS fare"),
        )
    )
    is_connection_expr = """i > 0
        AND leg.departure_airport = legs[i - 1].arrival_airport
        AND leg.scheduled_departure >= legs[i - 1].scheduled_arrival
        AND leg.scheduled_departure <= legs[i - 1].scheduled_arrival + INTERVAL 24 HOURS"""
    leg_routes_expr = (
        "transform(legs, leg -> leg.departure_airport || '>' || leg.arrival_airport)"
    )
    return tickets.selectExpr(
        "ticket_no",
        f"array_join({leg_routes_expr}, ',') AS itinerary",
        "legs[0].departure_airport AS origin",
        "element_at(legs, -1).arrival_airport AS destination",
        "bigint(size(legs)) AS segment_count",
        f"bigint(size(filter(legs, (leg, i) -> {is_connection_expr}))) AS connections",
        "fare",
    )


def build_daily_passenger_sketches(sold_segments: DataFrame) -> DataFrame:
    """Return a segment count and a HyperLogLog passenger sketch per departure airport and day."""
    # Hash the ID first: the sketch ignores empty strings, which are valid passenger IDs.
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(passenger_id), {_SKETCH_BITS}) AS passenger_sketch"
    )
    flight_date = F.expr("to_date(scheduled_departure) AS flight_date")
    return sold_segments.groupBy("departure_airport", flight_date).agg(
        F.expr("count(*) AS segments"), F.expr(sketch_expr)
    )


def estimate_distinct_passengers(
    sketches: DataFrame, period: str = "month"
) -> DataFrame:
    """Estimate each airport's passengers per week, month, quarter or year from daily sketches."""
    period_start = F.trunc("flight_date", period).alias(f"flight_{period}")
    return sketches.groupBy("departure_airport", period_start).agg(
        F.expr("sum(segments) AS segments"),
        F.expr("hll_sketch_estimate(hll_union_agg(passenger_sketch)) AS passengers"),
    )


def estimate_tier_cutoffs(
    passenger_spend: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each tier's minimum spend from one quantile sketch, without ranking passengers."""
    quantiles = ", ".join(str((100 - percent) / 100) for percent in TIER_PERCENTS)
    summary = passenger_spend.selectExpr(
        "count(*) AS passengers",
        f"approx_percentile(spend, array({quantiles}), {round(1 / rank_error)}) AS cutoffs",
    )
    return unnest(
        summary.filter("passengers > 0"),
        [],
        (
            f"'{percent}' AS customer_group, passengers, cutoffs[{index}] AS cutoff"
            for index, percent in enumerate(TIER_PERCENTS)
        ),
    )
