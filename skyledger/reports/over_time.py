"""Reports over historical data. Each input DataFrame holds the history of one source table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.records import field
from skyledger.functions import literals
from skyledger.marts import flyers
from skyledger.operators.frames import unnest
from skyledger.operators.joins import lookup_join
from skyledger.operators.temporal import (
    as_of_join,
    is_valid_at,
    open_versions,
    overlap_join,
)
from skyledger.vault.history import STARTS_VERSION, build_transitions

_VALIDITY_COLUMNS = ("load_date", "load_end_date")
_MICROS_PER_DAY = 86_400_000_000


def build_combined_timeline(
    segments: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return one row per interval in which a segment, its ticket and its flight were unchanged."""
    timeline = segments.select("ticket_no", "flight_id", "amount", *_VALIDITY_COLUMNS)
    tickets = tickets.select("ticket_no", "passenger_name", *_VALIDITY_COLUMNS)
    flights = flights.select(
        "flight_id", "status", "arrival_airport", *_VALIDITY_COLUMNS
    )
    timeline = overlap_join(
        overlap_join(timeline, tickets, ["ticket_no"]), flights, ["flight_id"]
    )
    return timeline.selectExpr(
        "ticket_no",
        "flight_id",
        "load_date AS valid_from",
        "load_end_date AS valid_to",
        "amount",
        "passenger_name",
        "status",
        "arrival_airport",
    )


def join_bookings_as_of(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join each ticket version to the booking version that was valid at its load date."""
    tickets = tickets.select("ticket_no", "load_date", "book_ref")
    bookings = bookings.selectExpr(
        "book_ref", "load_date AS booking_load_date", "total_amount", *_VALIDITY_COLUMNS
    )
    return as_of_join(tickets, "load_date", bookings, ["book_ref"])


def build_revenue_ledger(segment_changes: DataFrame) -> DataFrame:
    """Aggregate sales, price changes and cancellations by day, with a running balance."""
    amount_column = AIRLINE_MODEL["ticket_flights"]["amount"]
    transitions = build_transitions(segment_changes).selectExpr(
        "to_date(load_date) AS movement_date",
        f"{field(amount_column, 'old_record')} AS old",
        f"IF({STARTS_VERSION}, {field(amount_column)}, NULL) AS new",
    )
    movement_exprs = {
        "sold": "IF(old IS NULL, new, 0)",
        "repriced": "coalesce(new - old, 0)",
        "cancelled": "IF(new IS NULL, old, 0)",
    }
    agg_exprs = (
        F.expr(f"sum({expr})::DECIMAL(20,2) AS {name}")
        for name, expr in movement_exprs.items()
    )
    daily_totals = (
        transitions.filter("old IS NOT NULL OR new IS NOT NULL")
        .groupBy("movement_date")
        .agg(*agg_exprs)
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    balance_expr = "sum(sold + repriced - cancelled) OVER (ORDER BY movement_date)"
    return daily_totals.selectExpr(
        "*", f"CAST({balance_expr} AS DECIMAL(20,2)) AS balance"
    )


def compute_booking_curves(
    flights: DataFrame, segments: DataFrame, days: int = 28
) -> DataFrame:
    """Compute each current flight's booked segments and revenue for each day before departure.

    Each version contributes a positive delta at its start and a negative delta at its end, which
    avoids exploding it into one row for every day it is valid.
    """

    def build_days_before_expr(time_column: str) -> str:
        """Return SQL for the whole days left until departure, capped at ``days``; -1 if past it."""
        micros_to_departure = (
            f"unix_micros(scheduled_departure) - unix_micros({time_column})"
        )
        return f"IF({micros_to_departure} >= 0, int(least(({micros_to_departure}) DIV {_MICROS_PER_DAY}, {days})), -1) AS days_before"

    departures = open_versions(flights).select("flight_id", "scheduled_departure")
    deltas = unnest(
        lookup_join(
            segments.select("flight_id", "amount", *_VALIDITY_COLUMNS),
            departures,
            ["flight_id"],
        ),
        ["flight_id"],
        [
            f"{build_days_before_expr('load_date')}, 1 AS held, amount AS revenue",
            f"{build_days_before_expr('load_end_date')}, -1 AS held, -amount AS revenue",
        ],
    ).filter("days_before >= 0")
    day_spine = departures.selectExpr(
        "flight_id",
        f"explode(sequence(0, {days})) AS days_before",
        "0 AS held",
        "0 AS revenue",
    )
    cumulative_window = "OVER (PARTITION BY flight_id ORDER BY days_before DESC)"
    return (
        deltas.unionByName(day_spine)
        .groupBy("flight_id", "days_before")
        .agg(F.expr("sum(held) AS held"), F.expr("sum(revenue) AS revenue"))
        .selectExpr(
            "flight_id",
            "days_before",
            f"sum(held) {cumulative_window} AS segments_held",
            f"CAST(sum(revenue) {cumulative_window} AS DECIMAL(20,2)) AS revenue_held",
        )
    )


def compute_tier_changes(
    segments: DataFrame,
    tickets: DataFrame,
    flights: DataFrame,
    old_time: datetime,
    new_time: datetime,
) -> DataFrame:
    """Compute each passenger's spend and tier at two points in time, using one set of joins."""
    snapshot_times = {
        "old": literals.timestamp(old_time),
        "new": literals.timestamp(new_time),
    }

    def select_snapshots(versions: DataFrame, *columns: str) -> DataFrame:
        side_exprs = (
            f"'{side}' AS side, {is_valid_at(time)} AS valid"
            for side, time in snapshot_times.items()
        )
        return unnest(versions, columns, side_exprs).filter("valid").drop("valid")

    snapshots = select_snapshots(segments, "ticket_no", "flight_id", "amount")
    snapshots = lookup_join(
        snapshots,
        select_snapshots(flights, "flight_id"),
        ["flight_id", "side"],
        "left_semi",
    )
    snapshots = lookup_join(
        snapshots,
        select_snapshots(tickets, "ticket_no", *flyers.PASSENGER_KEY),
        ["ticket_no", "side"],
    )
    tiers = flyers.with_spend_rank(
        flyers.aggregate_passenger_totals(snapshots, [*flyers.PASSENGER_KEY, "side"]),
        ["side"],
    )
    return tiers.groupBy(*flyers.PASSENGER_KEY).agg(
        *(
            F.expr(f"max(IF(side = '{side}', {column}, NULL)) AS {side}_{suffix}")
            for side in snapshot_times
            for suffix, column in (("spend", "spend"), ("group", "customer_group"))
        )
    )


def compute_status_durations(flights: DataFrame, run_time: datetime) -> DataFrame:
    """Compute the time each flight spent in each status. Open versions count up to ``run_time``."""
    end_time_expr = (
        f"coalesce(load_end_date, greatest(load_date, {literals.timestamp(run_time)}))"
    )
    return flights.groupBy("flight_id", "status").agg(
        F.expr("min(load_date) AS first_entered"),
        F.expr(
            f"sum(unix_seconds({end_time_expr}) - unix_seconds(load_date)) AS total_seconds"
        ),
        F.expr("bool_or(load_end_date IS NULL) AS is_current"),
    )
