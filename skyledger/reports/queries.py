"""Report entry points that run on a directory containing the airline's tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, RUN_TIMESTAMP
from skyledger.cdc.records import select_entity_rows
from skyledger.inputs import read_input_changes, read_input_versions
from skyledger.marts import flyers
from skyledger.reports import operations, over_time, sales
from skyledger.sources.scratch import ScratchDir, materialize
from skyledger.sources.store import write_table
from skyledger.sources.tables import Export
from skyledger.vault.queries import LOOK_BACK_TIME

_SALE_TABLES = ("ticket_flights", "tickets", "flights")


def _read_sold_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.get_sold_segments(*Export(spark, data_dir).tables(*_SALE_TABLES))


def _read_histories(
    spark: SparkSession, data_dir: str, **attributes_by_table: list[str]
) -> list[DataFrame]:
    """Return each source table's versions with the given attributes, reading the CDC feed once."""
    satellites = (
        AIRLINE_MODEL[table].satellite(attr)
        for table, attrs in attributes_by_table.items()
        for attr in attrs
    )
    versions = read_input_versions(spark, data_dir, *satellites)
    materialized_df = materialize(
        versions.select("source_table", "load_date", "load_end_date", "record")
    )
    return [
        select_entity_rows(materialized_df, AIRLINE_MODEL[table])
        for table in attributes_by_table
    ]


def passenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment count and exact spend per passenger ID and name."""
    segments, tickets = Export(spark, data_dir).tables("ticket_flights", "tickets")
    return flyers.aggregate_passenger_totals(sales.join_tickets(segments, tickets))


def spend_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's exact rank and percent rank by spend."""
    passenger_spend = materialize(
        passenger_totals(spark, data_dir).drop("flights_number")
    )
    return flyers.with_spend_rank(passenger_spend).drop("customer_group")


def approx_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum spend for each frequent flyer tier."""
    return sales.estimate_tier_cutoffs(passenger_totals(spark, data_dir))


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's spend tier, computed from the export."""
    ranked_df = flyers.with_spend_rank(materialize(passenger_totals(spark, data_dir)))
    return ranked_df.select(*flyers.PASSENGER_KEY, "spend", "customer_group")


def passenger_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each passenger's segments from and to each airport."""
    return flyers.count_segments_by_airport(_read_sold_segments(spark, data_dir))


def favourite_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's most frequent departure and arrival airport."""
    return flyers.get_top_airports(passenger_airport_counts(spark, data_dir))


def passenger_airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each passenger's departure and arrival airports by frequency."""
    return flyers.rank_airports(_read_sold_segments(spark, data_dir))


def route_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, route and fare class, with subtotals."""
    return sales.compute_revenue_rollup(_read_sold_segments(spark, data_dir))


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily passenger sketches and use them to estimate each airport's monthly passengers."""
    sketches = sales.build_daily_passenger_sketches(
        _read_sold_segments(spark, data_dir)
    )
    stored_sketches = write_table(
        sketches, ScratchDir(spark).path("summaries"), "daily_passengers"
    )
    return sales.estimate_distinct_passengers(stored_sketches, "month")


def ticket_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's itinerary, connection count and fare."""
    return sales.build_itineraries(
        *Export(spark, data_dir).tables("ticket_flights", "flights")
    )


def flight_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets, boarded passengers, revenue and load factor for each flight."""
    table_names = ("flights", "ticket_flights", "boarding_passes", "seats")
    return operations.compute_load_factors(
        *Export(spark, data_dir).tables(*table_names)
    )


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations, on-time rate and arrival delay per route."""
    return operations.compute_punctuality(Export(spark, data_dir)["flights"])


def segment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the segment, ticket and flight histories into one timeline."""
    segments, tickets, flights = _read_histories(
        spark,
        data_dir,
        ticket_flights=["amount"],
        tickets=["passenger_name"],
        flights=["status", "arrival_airport"],
    )
    return over_time.build_combined_timeline(segments, tickets, flights)


def ticket_booking_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket version to the booking version that was valid at its load date."""
    tickets, bookings = _read_histories(
        spark, data_dir, tickets=["book_ref"], bookings=["total_amount"]
    )
    return over_time.join_bookings_as_of(tickets, bookings)


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ledger of booked revenue."""
    model = AIRLINE_MODEL.only("sat_ticket_flights_amount")
    return over_time.build_revenue_ledger(read_input_changes(spark, data_dir, model))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's booked seats and revenue on each of the 28 days before departure."""
    flights, segments = _read_histories(
        spark, data_dir, flights=["scheduled_departure"], ticket_flights=["amount"]
    )
    return over_time.compute_booking_curves(flights, segments)


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each passenger's spend tier at ``LOOK_BACK_TIME`` and at the run time."""
    segments, tickets, flights = _read_histories(
        spark,
        data_dir,
        ticket_flights=["amount"],
        tickets=[*flyers.PASSENGER_KEY],
        flights=["status"],
    )
    return over_time.compute_tier_changes(
        segments, tickets, flights, LOOK_BACK_TIME, RUN_TIMESTAMP
    )


def flight_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each flight spent in each status."""
    flights = select_entity_rows(
        read_input_versions(spark, data_dir, "sat_flights_status"),
        AIRLINE_MODEL["flights"],
    )
    return over_time.compute_status_durations(flights, RUN_TIMESTAMP)
