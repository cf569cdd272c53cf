"""Entry points that run the network analyses on a directory containing the airline's tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import passengers, routes
from skyledger.sources.tables import Export

JOURNEY_START = datetime(2025, 4, 1, tzinfo=UTC)


def passenger_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passenger ids that belong to one person or household, by shared contact details."""
    return passengers.find_identity_groups(Export(spark, data_dir)["tickets"])


def travel_companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers who are connected by shared bookings, directly or transitively."""
    return passengers.find_companion_groups(Export(spark, data_dir)["tickets"])


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of flights for each reachable origin-destination pair."""
    return routes.compute_fewest_legs(Export(spark, data_dir)["flights"])


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival for each reachable airport pair, starting at ``JOURNEY_START``."""
    return routes.compute_earliest_arrivals(
        Export(spark, data_dir)["flights"], JOURNEY_START
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, weighted by passenger flows."""
    tables = Export(spark, data_dir).tables("airports", "flights", "ticket_flights")
    return routes.compute_airport_pagerank(*tables)
