"""Audits for inconsistencies that the source database's constraints don't prevent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join


def find_booking_total_mismatches(
    bookings: DataFrame, tickets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return bookings whose total differs from the sum of their segment amounts."""
    ticket_totals = segments.groupBy("ticket_no").agg(
        F.expr("count(*) AS segment_count"), F.expr("sum(amount) AS segment_sum")
    )
    booking_totals = (
        tickets.join(ticket_totals, "ticket_no", "left")
        .groupBy("book_ref")
        .agg(
            F.expr("count(*) AS ticket_count"),
            F.expr("sum(segment_count) AS segment_count"),
            F.expr("sum(segment_sum) AS segment_sum"),
        )
    )
    return (
        bookings.join(booking_totals, "book_ref", "left")
        .selectExpr(
            "book_ref",
            "total_amount",
            "coalesce(ticket_count, 0) AS ticket_count",
            "coalesce(segment_count, 0) AS segment_count",
            "coalesce(segment_sum, 0)::DECIMAL(20,2) AS segment_sum",
            "(total_amount - coalesce(segment_sum, 0))::DECIMAL(20,2) AS difference",
        )
        .filter("difference <> 0")
    )


def find_conflicting_passes(
    passes: DataFrame, flights: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return passes with a duplicate boarding number or seat on a flight, or a nonexistent seat."""

    def find_duplicates(column: str) -> DataFrame:
        duplicate_keys = passes.groupBy("flight_id", column).count().filter("count > 1")
        return lookup_join(passes, duplicate_keys, ["flight_id", column], "left_semi")

    with_aircraft = lookup_join(
        passes, flights.select("flight_id", "aircraft_code"), ["flight_id"]
    )
    conflicts = {
        "shared_boarding_no": find_duplicates("boarding_no"),
        "shared_seat": find_duplicates("seat_no"),
        "unknown_seat": lookup_join(
            with_aircraft, seats, ["aircraft_code", "seat_no"], "left_anti"
        ),
    }
    return union_all(
        df.selectExpr(
            "ticket_no", "flight_id", f"'{name}' AS problem", "boarding_no", "seat_no"
        )
        for name, df in conflicts.items()
    )
