"""Tests for decoding and encoding CDC messages. The invalid messages are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.cdc.decode import dead_letters, decode, read_changes
from skyledger.cdc.queries import snapshot_to_changes
from skyledger.cdc.records import select_entity_rows
from skyledger.cdc.snapshot import export_to_changes, export_to_messages
from skyledger.model import Model
from skyledger.sources.tables import Export, read_feed
from tests.support import at, delete, feed, image, md5, message, put, rows, write_export

VALID_MESSAGE = put("bookings", 1)
BOOKING_IMAGE = image("bookings")

MESSAGES_BY_FAULT = {
    None: [
        VALID_MESSAGE,
        f" \n{VALID_MESSAGE}\t",
        VALID_MESSAGE.replace('"bookings"', '"\\u0062ookings"'),
        VALID_MESSAGE.replace('"book_ref"', '"book\\u005fref"'),
        VALID_MESSAGE.replace(
            '"total_amount": 10', '"total_amount": "x", "total_amount": 1e1'
        ),
        put("bookings", 0, book_ref="B1        ", audit={"book_ref": 5}),
        put("bookings", 1, book_ref="😀" * 6, total_amount=-99999999.99),
        put("bookings", 1, book_ref="", book_date="2025-03-01T10:00:00+05:30"),
        put("tickets", 1, ticket_no="123", passenger_name="true", contact_data="null"),
        message("bookings", 253402300799999, before="gone", after=BOOKING_IMAGE),
        message("bookings", 1, before={"total_amount": [1]}, after=BOOKING_IMAGE),
        message("seats", 1, before={"aircraft_code": "X1", "seat_no": "1A"}),
        delete("bookings", 1, total_amount="unreadable"),
    ],
    "tombstone": [None],
    "malformed": [
        "",
        "null",
        "[]",
        '"text"',
        VALID_MESSAGE[:-1],
        f"[{VALID_MESSAGE}]",
        f"{VALID_MESSAGE} and more",
        f"{VALID_MESSAGE}]",
        f"{VALID_MESSAGE},{VALID_MESSAGE}",
        VALID_MESSAGE + ',{"end_of_json_text":true}',
        VALID_MESSAGE.replace('"', "'"),
        VALID_MESSAGE.replace("null", "NaN"),
        VALID_MESSAGE.replace(": 10}", ": 010}"),
        VALID_MESSAGE.replace(": 10}", ": 10,}"),
        VALID_MESSAGE.replace(": 10}", ": ten}"),
        VALID_MESSAGE.replace("B1", "B\n"),
    ],
    "no_payload": ["{}", '{"payload": null}', '{"payload": []}', '{"payload": "{}"}'],
    "other_table": [
        '{"payload": {}}',
        '{"payload": {"source": "bookings"}}',
        message("Bookings", 1, after=BOOKING_IMAGE),
        message(["bookings"], 1, after=BOOKING_IMAGE),
    ],
    "no_image": [
        message("bookings", None),
        message("bookings", 1, before=[], after="{}"),
    ],
    "bad_time": [
        message("bookings", ts_ms, after={})
        for ts_ms in (None, "1", 1.5, True, -1, 253402300800000, 10**30)
    ],
    "bad_row": [
        message("bookings", 1, after={}),
        delete("bookings", 1, book_ref=None),
        *(
            put("bookings", 1, book_ref=value)
            for value in (None, 1, True, {}, "SEVEN77")
        ),
        *(
            put("bookings", 1, total_amount=value)
            for value in ("1", 1e8, 0.001, True, [1])
        ),
        *(
            put("bookings", 1, book_date=value)
            for value in (
                5,
                "2025",
                "now",
                "2025-02-30T10:00:00Z",
                " 2025-03-01T10:00:00Z",
            )
        ),
        *(put("boarding_passes", 1, boarding_no=value) for value in ("1", 1.5, 2**31)),
        *(
            put("tickets", 1, contact_data=value)
            for value in ("", "{} {}", "{'a': 1}", {})
        ),
        put("seats", 1, seat_no="1A   "),
        put("airports", 1, coordinates_lat="1.5"),
        put("airports", 1).replace("1.5", "1e999"),
        put("flights", 1, actual_arrival="unknown"),
    ],
}
CASES = [(text, fault) for fault, texts in MESSAGES_BY_FAULT.items() for text in texts]


def test_decode_assigns_first_matching_fault(spark):
    decoded = decode(feed(spark, (text for text, _ in CASES)), AIRLINE_MODEL)
    assert [row[1:] for row in rows(decoded, "seq", "message", "fault")] == CASES


def test_filtering_tables_before_parsing_loses_no_changes(spark):
    messages = feed(spark, (text for text, _ in CASES))
    expected = decode(messages, AIRLINE_MODEL).filter(
        "fault IS NULL AND source_table = 'bookings'"
    )
    assert rows(
        read_changes(messages, AIRLINE_MODEL.only("hub_bookings")), "seq"
    ) == rows(expected, "seq")


def test_before_and_after_images_determine_operation_and_row(spark):
    old = image("ticket_flights", amount=1)
    new = image("ticket_flights", amount=2.5)
    messages = [
        message("ticket_flights", 1999, after=old),
        message("ticket_flights", 2000, old, new),
        message("ticket_flights", 3000, before=new),
    ]
    changes = select_entity_rows(
        read_changes(feed(spark, messages), AIRLINE_MODEL),
        AIRLINE_MODEL["ticket_flights"],
    )
    key = "T1           ,1"
    assert rows(
        changes, "load_date", "operation", "key_text", "hash_key", "amount"
    ) == [
        (at(1), "insert", key, md5(key), 1),
        (at(2), "update", key, md5(key), 2.5),
        (at(3), "delete", key, md5(key), 2.5),
    ]


def test_parses_iso_8601_timestamp_formats(spark):
    valid = [
        "2025-03-01T10:00Z",
        "20250301T100000Z",
        "2025-03-01T10:00:00,5Z",
        "2025-03-01T10+02",
        "20250301T1015-0330",
        "2025-03-01T10:15:30,123456789+01:00",
    ]
    invalid = ["2025-03-01T", "2025-03-01T10:Z", "2025-03-01T25:00Z", "20250230T1000Z"]
    messages = feed(
        spark, (put("bookings", 1, book_date=text) for text in valid + invalid)
    )
    changes = select_entity_rows(
        read_changes(messages, AIRLINE_MODEL), AIRLINE_MODEL["bookings"]
    )
    assert rows(changes, "seq", "book_date") == list(
        enumerate(map(datetime.fromisoformat, valid))
    )


def test_date_column_accepts_iso_strings_or_epoch_days(spark):
    entity = {"name": "t", "key": ["day"], "columns": {"day": "date"}}
    model = Model.from_dict({"entities": [entity]})
    raw_dates = [
        "2024-02-29",
        1,
        "2025-02-29",
        "2025",
        "2025-03-01T10:00Z",
        1.5,
        10**9,
        True,
    ]
    changes = read_changes(
        feed(spark, (message("t", 1, after={"day": d}) for d in raw_dates)), model
    )
    assert rows(select_entity_rows(changes, model["t"]), "day", "key_text") == [
        (date(1970, 1, 2), "1970-01-02"),
        (date(2024, 2, 29), "2024-02-29"),
    ]


def test_dead_letters_include_delivery_counts(spark):
    messages = feed(spark, [VALID_MESSAGE, None, "{"])
    result = dead_letters(decode(messages.union(messages), AIRLINE_MODEL))
    assert rows(result, "seq", "fault", "deliveries", "message") == [
        (1, "tombstone", 2, None),
        (2, "malformed", 2, "{"),
    ]


def test_export_round_trips_through_messages(spark, tmp_path):
    folder = write_export(
        tmp_path / "export",
        airports=[
            {"airport_code": "É", "city": 'a "b"\\\n😀', "coordinates_lon": 1e-7 / 3}
        ],
        aircrafts=[{"model": '{ "name" : "\\u00e9" }', "range_km": -(2**31)}],
        seats=[{"seat_no": "1A "}],
        flights=[
            {"flight_id": 2**63 - 1, "actual_departure": datetime(1, 1, 2, tzinfo=UTC)}
        ],
        bookings=[{"book_date": at(0.000001), "total_amount": Decimal("-99999999.99")}],
        tickets=[{"passenger_name": ""}, {"ticket_no": " T", "contact_data": "[ ]"}],
        ticket_flights=[{"amount": 0}],
        boarding_passes=[{}],
    )
    export = Export(spark, folder)
    columns = ("source_table", "key_text", "operation", "ts_ms", "record")
    expected = rows(export_to_changes(export, EXPORT_TIMESTAMP), *columns)
    assert len(expected) == 9

    export_to_messages(export, EXPORT_TIMESTAMP).write.parquet(str(tmp_path / "feed"))
    stored_feed = read_feed(spark, str(tmp_path / "feed"))
    assert rows(read_changes(stored_feed, AIRLINE_MODEL), *columns) == expected

    snapshot_rows = rows(snapshot_to_changes(spark, folder))
    assert [row[:4] for row in snapshot_rows] == [row[:4] for row in expected]
    snapshot_feed = feed(spark, (row[4] for row in snapshot_rows))
    assert rows(read_changes(snapshot_feed, AIRLINE_MODEL), *columns) == expected
    assert sum('"book_ref":"B1    "' in row[4] for row in snapshot_rows) == 3
    assert sum('"contact_data":null' in row[4] for row in snapshot_rows) == 1
