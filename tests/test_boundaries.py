"""Boundary-condition tests that run queries on small inputs with hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from skyledger import catalog
from skyledger.airline import AIRLINE_MODEL
from skyledger.sources.tables import FEED_SCHEMA, UPLOAD_TABLES, table_path
from tests.support import (
    at,
    delete,
    make_feed_rows,
    image,
    md5,
    message,
    put,
    rows,
    make_upload_df,
    write_export,
    write_rows,
)

SECONDS_PER_DAY = 86_400


def midnight_epoch_seconds(month: int, day: int) -> int:
    return int(datetime(2025, month, day, tzinfo=UTC).timestamp())


APRIL_START = midnight_epoch_seconds(4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given messages (each delivered twice), export rows and upload rows."""

    def run_query(name, messages=(), uploads=None, **export_tables):
        write_rows(
            tmp_path / "change_feed.parquet", make_feed_rows(messages) * 2, FEED_SCHEMA
        )
        folder = write_export(tmp_path, **export_tables)
        for target, table in UPLOAD_TABLES.items() if uploads else ():
            make_upload_df(spark, target, uploads.get(target, ())).write.parquet(
                table_path(folder, table)
            )
        return catalog.queries()[name](spark, folder)

    return run_query


def test_booking_curve_counts_segment_from_load_date_until_end_date(run):
    messages = [
        put("flights", 0, scheduled_departure=at(5 * SECONDS_PER_DAY).isoformat()),
        put("flights", 1, scheduled_departure=at(30 * SECONDS_PER_DAY).isoformat()),
        put("ticket_flights", 26 * SECONDS_PER_DAY, amount=5),
        put("ticket_flights", 28 * SECONDS_PER_DAY, amount=7),
        delete("ticket_flights", 30 * SECONDS_PER_DAY),
        put("ticket_flights", 28 * SECONDS_PER_DAY + 1, ticket_no="T2", amount=100),
    ]
    nonzero_rows = [(0, 1, 100), (1, 2, 107), (2, 1, 7), (3, 1, 5), (4, 1, 5)]
    assert rows(run("booking_curve", messages).drop("flight_id")) == [
        *nonzero_rows,
        *((days, 0, 0) for days in range(5, 29)),
    ]


def test_reinsert_counts_as_sale_and_midnight_starts_new_day(run):
    messages = [
        put("ticket_flights", SECONDS_PER_DAY - 1, amount=10),
        put("ticket_flights", SECONDS_PER_DAY, amount=6),
        delete("ticket_flights", 2 * SECONDS_PER_DAY, amount=999),
        put("ticket_flights", 2 * SECONDS_PER_DAY + 1, amount=8),
        put("ticket_flights", 4 * SECONDS_PER_DAY, amount=8),
    ]
    assert rows(run("revenue_movements", messages)) == [
        (date(1970, 1, 1), 10, 0, 0, 10),
        (date(1970, 1, 2), 0, -4, 0, 6),
        (date(1970, 1, 3), 8, 0, 6, 8),
        (date(1970, 1, 5), 0, 0, 0, 8),
    ]


def test_tiers_use_inclusive_cutoffs_and_boundary_gets_higher_tier(run):
    messages = [
        put("flights", 0),
        *(put("tickets", 0, ticket_no=name, passenger_id=name) for name in "ABCD"),
        put("ticket_flights", 0, ticket_no="A", amount=30),
        put("ticket_flights", APRIL_START, ticket_no="B", amount=20),
        put("ticket_flights", 0, ticket_no="C", amount=10),
        put("ticket_flights", APRIL_START + 1, ticket_no="D", amount=20),
        delete("tickets", midnight_epoch_seconds(5, 1), ticket_no="A"),
    ]
    assert rows(run("tier_migration", messages).drop("passenger_name")) == [
        ("A", 30, "5", None, None),
        ("B", 20, "50", 20, "5"),
        ("C", 10, "50+", 10, "50+"),
        ("D", None, None, 20, "5"),
    ]


def test_point_in_time_snapshot_uses_version_starting_at_midnight(run):
    messages = [
        put("flights", 0, status="old"),
        put("flights", midnight_epoch_seconds(3, 2), status="new"),
        delete("flights", midnight_epoch_seconds(3, 3)),
        put("flights", midnight_epoch_seconds(4, 29) + 1, status="back"),
    ]
    assert rows(run("point_in_time_table", messages), "snapshot_date", "status") == [
        (date(2025, 3, 1), "old"),
        (date(2025, 3, 2), "new"),
        (date(2025, 4, 30), "back"),
        (date(2025, 5, 1), "back"),
    ]


def test_bridge_keys_are_null_for_deleted_or_missing_parents(run):
    messages = [
        *(put(name, 1) for name in AIRLINE_MODEL.names),
        put("airports", 1, airport_code="BBB"),
        delete("airports", 2, airport_code="BBB"),
        put("tickets", 1, ticket_no="T2"),
        delete("tickets", 2, ticket_no="T2"),
        put("ticket_flights", 1, ticket_no="T2", flight_id=2),
    ]
    segment_key = md5("T1           ,1")
    assert set(rows(run("journey_bridge", messages))) == {
        (
            segment_key,
            md5("T1           "),
            md5("B1    "),
            md5("1"),
            md5("AAA"),
            None,
            segment_key,
        ),
        (md5("T2           ,2"), *[None] * 6),
    }


def test_latest_version_starts_strictly_before_cutoff(run):
    messages = [
        *(put("bookings", APRIL_START - 1, book_ref=ref) for ref in "AB"),
        put("bookings", APRIL_START, book_ref="A"),
        put("bookings", APRIL_START + 1, book_ref="B"),
        put("bookings", APRIL_START, book_ref="C"),
        put("bookings", 1, book_ref="D"),
        delete("bookings", 2, book_ref="D"),
    ]
    assert rows(run("latest_version", messages).drop("book_date", "total_amount")) == [
        ("A", at(APRIL_START - 1), at(APRIL_START), False),
        ("B", at(APRIL_START - 1), at(APRIL_START + 1), True),
        ("D", at(1), at(2), False),
    ]


def test_schema_drift_treats_null_as_present_and_includes_bad_rows_but_not_bad_times(
    run,
):
    drifted_image = {"book_ref": "B1", "book_date": None, "Total_amount": 1}
    messages = [
        put("bookings", 1.9, Total_amount={"nested": 1}),
        message(
            "bookings",
            5000,
            before=image("bookings", only_before=1),
            after=drifted_image,
        ),
        message("bookings", None, after=drifted_image),
    ]
    assert rows(run("cdc_schema_drift", messages).drop("source_table")) == [
        ("Total_amount", "unknown", 2, at(1), at(5)),
        ("total_amount", "missing", 1, at(5), at(5)),
    ]


def test_reconciliation_includes_changes_in_same_second_as_export(run):
    export_time = midnight_epoch_seconds(4, 24)
    messages = [
        put("tickets", export_time + 0.9, ticket_no="A", book_ref="B1    "),
        put("tickets", export_time + 1, ticket_no="B"),
        put("tickets", 1, ticket_no="C", contact_data="{ }", passenger_name="ann"),
        *(put("tickets", 1, ticket_no=number) for number in "DE"),
        delete("tickets", export_time, ticket_no="E"),
    ]
    tickets = [
        {"ticket_no": "A"},
        {"ticket_no": "B"},
        {"ticket_no": "C", "contact_data": "{}"},
    ]
    result = run("source_vault_reconcile", messages, tickets=tickets)
    assert rows(result, "trim(key_text)", "problem", "differing_columns") == [
        ("B", "missing_in_vault", None),
        ("C", "differs", "contact_data,passenger_name"),
        ("D", "missing_in_source", None),
    ]


def test_connection_layover_is_zero_to_24_hours_inclusive(run):
    legs = [
        ("AB", 0),
        ("BC", 10),
        ("CD", 20 + SECONDS_PER_DAY),
        ("DE", 31 + 2 * SECONDS_PER_DAY),
        ("EF", 40 + 2 * SECONDS_PER_DAY),
    ]
    legs.append(("XY", 50 + 2 * SECONDS_PER_DAY))
    columns = (
        "departure_airport",
        "arrival_airport",
        "scheduled_departure",
        "scheduled_arrival",
    )
    flights = [
        dict(
            zip(columns, (*route, at(departure), at(departure + 10))), flight_id=-index
        )
        for index, (route, departure) in enumerate(legs)
    ]
    segments = [{"flight_id": -index} for index in range(len(legs) + 1)]
    assert rows(
        run("ticket_itineraries", flights=flights, ticket_flights=segments)
    ) == [("T1", "A>B,B>C,C>D,D>E,E>F,X>Y", "A", "Y", 6, 2, 60)]


def test_unique_key_check_ignores_trailing_padding_without_truncating(run):
    ticket_numbers = ["T1 ", "T2", "T2  ", " T2", None, None, "T" * 13, "T" * 14]
    uploads = {
        "tickets": [{"ticket_no": n} for n in ticket_numbers],
        "ticket_flights": [{}, {}],
    }
    assert rows(run("check_unique_keys", uploads=uploads, tickets=[{}])) == [
        ("ticket_flights", "T1,1", 2, 0, False),
        ("tickets", "T1", 1, 0, True),
        ("tickets", "T2", 2, 1, False),
    ]


def test_orphan_check_accepts_invalid_uploaded_parents_and_ignores_null_keys(run):
    uploads = {
        "tickets": [
            {"ticket_no": "T2 ", "book_ref": ref} for ref in ("B1 ", "b1 ", None)
        ],
        "ticket_flights": [{"ticket_no": "T2"}, {"ticket_no": " T2", "flight_id": 2}],
    }
    assert rows(run("check_orphans", uploads=uploads, bookings=[{}], flights=[{}])) == [
        ("ticket_flights", 1, "flight_id", "2"),
        ("ticket_flights", 1, "ticket_no", " T2"),
        ("tickets", 1, "book_ref", "b1"),
    ]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("cdc_row_image", "source_table", 8),
        ("stage_typed_attributes", "source_table || column_name", 27),
        ("stage_composite_keys", "source_table", 3),
        ("current_versions", "vault_table", 35),
        ("stream_vault_load", "vault_table", 43),
        ("left_enrich", "subject", 2),
    ],
)
def test_query_covers_all_tables(run, name, column, expected):
    single_row_tables = dict.fromkeys(AIRLINE_MODEL.names, [{}])
    result = rows(
        run(
            name, [put(table, 1) for table in AIRLINE_MODEL.names], **single_row_tables
        ),
        column,
    )
    assert len(result) == len(set(result)) == expected
