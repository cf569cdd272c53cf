"""Data quality checks on uploads. All invalid rows are synthetic test data."""

from skyledger.airline import AIRLINE_MODEL
from skyledger.quality import rules
from skyledger.quality.bulk_load import bulk_load
from skyledger.quality.export_check import check_and_load
from skyledger.sources.store import Store
from skyledger.sources.tables import Export
from skyledger.vault.stored import Vault
from tests.support import at, rows, make_upload_df, write_export


def test_column_violations(spark):
    lines = [
        {"ticket_no": "T" + " " * 20, "passenger_name": "", "contact_data": " 12 "},
        {"book_ref": "😀" * 6, "passenger_name": "NULL"},
        {"book_ref": "SEVEN77", "passenger_id": None},
        {"passenger_id": "P" + " " * 20},
        *(
            {"contact_data": text}
            for text in ("", "{'a': 1}", "{} x", "1, 2", "[1,]", "NaN")
        ),
        {"contact_data": '1,{"end_of_json_text":0}] junk'},
    ]
    violations_df = rules.find_column_violations(
        make_upload_df(spark, "tickets", lines), AIRLINE_MODEL["tickets"]
    )
    assert rows(violations_df.drop("target_table")) == [
        (2, "book_ref", "too_long"),
        (2, "passenger_id", "null"),
        (3, "passenger_id", "too_long"),
        *((line_no, "contact_data", "bad_json") for line_no in range(4, 11)),
    ]


def test_bulk_load_loads_parents_first_and_is_idempotent(spark, tmp_path):
    folder = write_export(
        tmp_path / "export", bookings=[{}], tickets=[{}], flights=[{}]
    )
    export = Export(spark, folder)
    tickets = [
        ({"ticket_no": "T1  "}, "duplicate_key"),
        ({"ticket_no": "T2", "passenger_id": None, "book_ref": "none"}, "bad_column"),
        ({"ticket_no": "T2 ", "book_ref": "B1 "}, "accepted"),
        ({"ticket_no": "T2"}, "duplicate_key"),
        ({"ticket_no": "T3", "book_ref": "b1"}, "orphan"),
    ]
    segments = [
        ({"ticket_no": "T2", "amount": -1}, "accepted"),
        ({"ticket_no": "T3"}, "orphan"),
        ({"ticket_no": None}, "bad_column"),
    ]
    cases_by_table = {"ticket_flights": segments, "tickets": tickets}
    uploads = {
        name: make_upload_df(spark, name, (row for row, _ in cases))
        for name, cases in cases_by_table.items()
    }
    target = str(tmp_path / "loaded")
    assert rows(bulk_load(export, uploads, target)) == [
        (name, line_no, outcome)
        for name, cases in cases_by_table.items()
        for line_no, (_, outcome) in enumerate(cases)
    ]
    assert rows(Store(spark, target)["rejected_tickets"], "line_no") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert ("accepted",) not in rows(bulk_load(export, uploads, target), "outcome")
    assert rows(Store(spark, target)["tickets"], "ticket_no") == [("T1",), ("T2",)]

    bulk_load(
        export,
        {"tickets": make_upload_df(spark, "tickets", [{"ticket_no": "T9"}])},
        target,
    )
    assert rows(Store(spark, target)["rejected_tickets"], "line_no") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    bulk_load(
        export,
        {"tickets": make_upload_df(spark, "tickets", [{"passenger_id": None}])},
        target,
    )
    counts_by_upload_df = (
        Store(spark, target)["rejected_tickets"].groupBy("upload_id").count()
    )
    assert rows(counts_by_upload_df, "count") == [(1,), (4,)]


def test_export_check_reports_violations_and_loads_valid_rows(spark, tmp_path):
    folder = write_export(
        tmp_path / "export",
        airports=[
            {},
            {"airport_code": "BBB  "},
            {"airport_code": "AAAA"},
            {"airport_code": None},
        ],
        aircrafts=[{"model": "{"}],
        seats=[{}, {"aircraft_code": "X1 "}, {"seat_no": "1A "}],
        flights=[{}, {"flight_id": 2, "departure_airport": "AAAAAAAA"}],
        bookings=[{}],
        tickets=[{"book_ref": "B2"}],
        ticket_flights=[{"flight_id": 2}],
    )
    vault = Vault(spark, str(tmp_path / "vault"))
    findings_path = str(tmp_path / "findings")
    report = rows(check_and_load(Export(spark, folder), findings_path, vault, at(0)))
    assert len(report) == 71
    assert ("boarding_passes", "key", "ticket_no,flight_id", 0, 0, 0) in report
    assert [row for row in report if row[4]] == [
        ("aircrafts", "json", "model", 1, 1, 0),
        ("airports", "not_null", "airport_code", 4, 1, 2),
        ("airports", "width", "airport_code", 4, 1, 2),
        ("flights", "reference", "departure_airport", 2, 1, 1),
        ("flights", "width", "departure_airport", 2, 1, 1),
        ("seats", "key", "aircraft_code,seat_no", 3, 2, 1),
        ("tickets", "reference", "book_ref", 1, 1, 1),
    ]
    invalid_flights_df = Store(spark, findings_path)["offending_flights"]
    assert rows(invalid_flights_df, "flight_id", "broken.rule") == [
        (2, ["width", "reference"])
    ]
