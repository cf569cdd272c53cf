"""Entry points that run the models on a directory containing the airline's tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import literals
from skyledger.models import customers, predictions
from skyledger.network.passengers import drop_placeholder_passengers
from skyledger.operators.joins import lookup_join
from skyledger.reports.sales import get_sold_segments, join_tickets
from skyledger.sources.tables import Export

TRAINING_CUT_OFF = datetime(2025, 4, 10, tzinfo=UTC)
FIRST_FORECAST_DAY = date(2025, 4, 17)

_SALE_TABLES = ("ticket_flights", "tickets", "bookings", "flights")


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which ticketed passengers are unlikely to check in, to guide overbooking."""
    tables = Export(spark, data_dir).tables(*_SALE_TABLES, "boarding_passes")
    return predictions.predict_no_show_risk(*tables, TRAINING_CUT_OFF)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fares of recently booked segments, to detect mispriced sales."""
    tables = Export(spark, data_dir).tables(*_SALE_TABLES)
    return predictions.predict_fares(*tables, TRAINING_CUT_OFF)


def flight_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a late departure for recent and upcoming flights."""
    return predictions.predict_delay_risk(
        Export(spark, data_dir)["flights"], TRAINING_CUT_OFF
    )


def airport_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast departing passengers per airport for the week starting ``FIRST_FORECAST_DAY``."""
    tables = Export(spark, data_dir).tables("airports", "flights", "boarding_passes")
    return predictions.forecast_demand(*tables, FIRST_FORECAST_DAY)


def passenger_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers into five clusters by flight frequency, spend and fare class."""
    segments, tickets = Export(spark, data_dir).tables("ticket_flights", "tickets")
    return customers.cluster_passengers(
        join_tickets(segments, drop_placeholder_passengers(tickets))
    )


def destination_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new destinations per passenger, based on bookings before the cut-off."""
    segments, tickets, bookings, flights = Export(spark, data_dir).tables(*_SALE_TABLES)
    training_bookings = bookings.filter(
        f"book_date < {literals.timestamp(TRAINING_CUT_OFF)}"
    )
    tickets = lookup_join(
        drop_placeholder_passengers(tickets),
        training_bookings,
        ["book_ref"],
        "left_semi",
    )
    sold_segments = get_sold_segments(segments, tickets, flights)
    return customers.recommend_destinations(
        sold_segments.withColumnRenamed("arrival_airport", "airport_code")
    )
