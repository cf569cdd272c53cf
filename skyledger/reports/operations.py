"""Flight operations reports: load factors and on-time performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.marts.pairs import ROUTE_COLUMNS
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import exact_median

ON_TIME_MINUTES = 15
_MICROS_PER_MINUTE = 60_000_000


def compute_load_factors(
    flights: DataFrame, segments: DataFrame, passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Compute seat count, tickets sold, boarded passengers, revenue and load factor per flight."""
    capacity = seats.groupBy("aircraft_code").agg(F.expr("count(*) AS seat_count"))
    sales = (
        segments.join(passes, ["ticket_no", "flight_id"], "left")
        .groupBy("flight_id")
        .agg(
            F.expr("count(*) AS ticketed"),
            F.expr("count(DISTINCT boarding_no) AS boarded"),
            F.expr("sum(amount) AS revenue"),
        )
    )
    flight_sales = flights.join(sales, "flight_id", "left")
    return (
        lookup_join(flight_sales, capacity, ["aircraft_code"], "left")
        .select("flight_id", "seat_count", "ticketed", "boarded", "revenue")
        .fillna(0)
        .selectExpr("*", "try_divide(boarded, seat_count) AS load_factor")
    )


def compute_punctuality(flights: DataFrame) -> DataFrame:
    """Compute cancellations, on-time rate, and median and maximum delay in minutes per route."""
    delays = flights.selectExpr(
        *ROUTE_COLUMNS,
        "status",
        "unix_micros(actual_arrival) - unix_micros(scheduled_arrival) AS delay",
    )
    route_stats = delays.groupBy(*ROUTE_COLUMNS).agg(
        F.expr("count(*) AS flights_count"),
        F.expr("count_if(status = 'Cancelled') AS cancelled"),
        F.expr("count(delay) AS arrived"),
        F.expr(f"count_if(delay <= {ON_TIME_MINUTES * _MICROS_PER_MINUTE}) AS on_time"),
        F.expr("max(delay) AS longest"),
    )
    medians = exact_median(
        delays, ROUTE_COLUMNS, "delay", slice_width=_MICROS_PER_MINUTE
    )
    return route_stats.join(medians, list(ROUTE_COLUMNS), "left").selectExpr(
        *ROUTE_COLUMNS,
        "flights_count",
        "cancelled",
        "arrived",
        "try_divide(on_time, arrived) AS on_time_share",
        f"median / {_MICROS_PER_MINUTE} AS median_delay",
        f"longest / {_MICROS_PER_MINUTE} AS max_delay",
    )
