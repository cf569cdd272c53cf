"""No-show, fare, delay and demand models. Each trains on data before a cut-off and scores the rest."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import literals
from skyledger.models import linear
from skyledger.operators.joins import lookup_join
from skyledger.reports.operations import ON_TIME_MINUTES
from skyledger.reports.sales import get_sold_segments, join_flights

_SEGMENT_KEY = ("ticket_no", "flight_id")
_ROUTE_EXPR = "departure_airport || '>' || arrival_airport"
_WEEKDAY_EXPR = "dayofweek(scheduled_departure)"


def _duration_bucket_expr(
    start_col: str, end_col: str, unit_seconds: int, buckets_per_doubling: int
) -> str:
    """Return SQL for a duration's log-scale integer bucket, null if either timestamp is null."""
    duration = f"(unix_seconds({end_col}) - unix_seconds({start_col})) / {unit_seconds}"
    return (
        f"floor({buckets_per_doubling} * log2(1 + IF({duration} < 0, 0, {duration})))"
    )


_LEAD_TIME_BUCKET = _duration_bucket_expr("book_date", "scheduled_departure", 86_400, 3)
_DURATION_BUCKET = _duration_bucket_expr(
    "scheduled_departure", "scheduled_arrival", 60, 5
)


def predict_no_show_risk(
    segments: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    boarding_passes: DataFrame,
    cut_off: datetime,
) -> DataFrame:
    """Predict the probability that a segment on an arrived flight has no boarding pass.

    Uses only features that are known at booking time.
    """
    party_sizes = tickets.groupBy("book_ref").agg(F.expr("count(*) AS party_size"))
    booked_tickets = lookup_join(
        tickets, party_sizes.join(bookings, "book_ref", "left"), ["book_ref"]
    )
    flown_segments = join_flights(segments, flights.filter("status = 'Arrived'"))
    joined_df = lookup_join(flown_segments, booked_tickets, ["ticket_no"], "left").join(
        boarding_passes, list(_SEGMENT_KEY), "left"
    )
    examples = linear.build_examples(
        joined_df.selectExpr("*", "boarding_no IS NULL AS no_show"),
        keep=(*_SEGMENT_KEY, "no_show"),
        label="no_show",
        is_training=f"scheduled_departure < {literals.timestamp(cut_off)}",
        features={
            "lead": _LEAD_TIME_BUCKET,
            "class": "fare_conditions",
            "party": "least(party_size, 5)",
        },
    )
    return linear.predict_probabilities(examples).withColumnRenamed(
        "estimate", "probability"
    )


def predict_fares(
    segments: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    cut_off: datetime,
) -> DataFrame:
    """Predict the typical fare of each segment booked at or after the cut-off.

    Pricing factors are multiplicative, so the model is fitted on log fares. Free segments carry no
    pricing information and are excluded from training.
    """
    examples = linear.build_examples(
        lookup_join(
            get_sold_segments(segments, tickets, flights), bookings, ["book_ref"]
        ),
        keep=(*_SEGMENT_KEY, "amount"),
        label="IF(amount > 0, log1p(amount), NULL)",
        is_training=f"book_date < {literals.timestamp(cut_off)}",
        features={
            "route": _ROUTE_EXPR,
            "duration": _DURATION_BUCKET,
            "class": "fare_conditions",
            "lead": _LEAD_TIME_BUCKET,
            "weekday": _WEEKDAY_EXPR,
        },
    )
    return linear.predict_values(examples).selectExpr(
        *_SEGMENT_KEY, "amount", "greatest(expm1(estimate), 0D) AS predicted_amount"
    )


def predict_delay_risk(flights: DataFrame, cut_off: datetime) -> DataFrame:
    """Predict the probability that a flight departs late, using only timetable features."""
    is_delayed = (
        f"actual_departure > scheduled_departure + INTERVAL {ON_TIME_MINUTES} MINUTES"
    )
    examples = linear.build_examples(
        flights.selectExpr("*", f"{is_delayed} AS delayed"),
        keep=("flight_id", "delayed"),
        label="delayed",
        is_training=f"scheduled_departure < {literals.timestamp(cut_off)}",
        features={
            "airport": "departure_airport",
            "hours": "hour(scheduled_departure) DIV 2",
        },
    )
    return linear.predict_probabilities(examples).withColumnRenamed(
        "estimate", "probability"
    )


def forecast_demand(
    airports: DataFrame,
    flights: DataFrame,
    boarding_passes: DataFrame,
    first_day: date,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast daily departing passengers per airport by summing predicted flight loads."""
    last_day = first_day + timedelta(days=horizon_days - 1)
    flight_loads = flights.join(
        boarding_passes.groupBy("flight_id").count(), "flight_id", "left"
    ).selectExpr(
        "*",
        "departure_airport AS airport_code",
        "to_date(scheduled_departure) AS flight_date",
        "coalesce(count, 0) AS passengers",
    )
    examples = linear.build_examples(
        flight_loads.filter(f"flight_date <= DATE '{last_day}'"),
        keep=("airport_code", "flight_date", "passengers"),
        label="passengers",
        is_training=f"flight_date < DATE '{first_day}'",
        features={
            "aircraft": "aircraft_code",
            "route": _ROUTE_EXPR,
            "weekday": _WEEKDAY_EXPR,
        },
    )
    daily_totals = (
        linear.predict_values(examples)
        .groupBy("airport_code", "flight_date")
        .agg(
            F.expr("sum(passengers) AS passengers"),
            F.expr("sum(greatest(estimate, 0D)) AS forecast"),
        )
    )
    date_spine = airports.selectExpr(
        "airport_code",
        f"explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS flight_date",
    )
    return date_spine.join(
        daily_totals, ["airport_code", "flight_date"], "left"
    ).fillna(0)
