"""Tests for repair, replay, erasure and restore. All PII and malformed messages are synthetic."""

import base64
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from skyledger.airline import AIRLINE_MODEL
from skyledger.sources.store import Store
from skyledger.sources.tables import Export
from skyledger.vault import load, repair
from skyledger.vault.erasure import erase_passengers
from skyledger.vault.restore import restore
from skyledger.vault.stored import Vault
from tests.support import at, delete, feed, make_df, image, put, rows, write_export

VALIDITY_COLUMNS = ("unix_seconds(load_date)", "unix_seconds(load_end_date)")


@pytest.fixture
def vault_of(spark, tmp_path):
    def build_vault(messages, *names):
        vault = Vault(
            spark,
            str(tmp_path / "vault"),
            AIRLINE_MODEL.only(*names or AIRLINE_MODEL.names),
        )
        load.merge_feed(vault, feed(spark, messages))
        return vault

    return build_vault


def test_repair_from_export_fixes_each_discrepancy_type_idempotently(
    spark, tmp_path, vault_of
):
    messages = [
        put("bookings", 10, book_ref=ref) for ref in ("SAME", "DIFF", "GONE", "BACK")
    ]
    messages += [
        put("bookings", 200, book_ref="DIFF", total_amount=3),
        delete("bookings", 20, book_ref="BACK"),
        put("bookings", 100.5, book_ref="THEN"),
        put("bookings", 200, book_ref="LATE"),
    ]
    vault = vault_of(messages, "bookings")
    export_rows = [
        {"book_ref": ref, "total_amount": 2} for ref in ("DIFF", "BACK", "THEN", "LATE")
    ]
    folder = write_export(
        tmp_path / "export", bookings=[{"book_ref": "SAME"}, *export_rows]
    )
    export = Export(spark, folder, vault.model)
    repairs_df = repair.repair_from_export(vault, export, at(100))
    assert dict(rows(repairs_df, "trim(key_text)", "operation")) == {
        "BACK": "insert",
        "DIFF": "update",
        "GONE": "delete",
        "LATE": "insert",
    }
    assert rows(
        vault.history("bookings"),
        "book_ref",
        *VALIDITY_COLUMNS,
        "total_amount",
        "hub_load_date",
    ) == [
        ("BACK", 10, 20, 10, at(10)),
        ("BACK", 100, None, 2, at(10)),
        ("DIFF", 10, 100, 10, at(10)),
        ("DIFF", 100, 200, 2, at(10)),
        ("DIFF", 200, None, 3, at(10)),
        ("GONE", 10, 100, 10, at(10)),
        ("LATE", 100, 200, 2, at(100)),
        ("LATE", 200, None, 10, at(100)),
        ("SAME", 10, None, 10, at(10)),
        ("THEN", 100, None, 10, at(100)),
    ]
    assert rows(repair.repair_from_export(vault, export, at(100))) == []
    assert vault.store.version == 2
    write_export(tmp_path / "export", bookings=[{}, {}])
    with pytest.raises(ValueError, match="repeated_key"):
        repair.repair_from_export(vault, export, at(300))


def test_quarantine_replay_applies_only_the_three_supported_repairs(vault_of):
    def encode_cents(cents, num_bytes):
        return base64.b64encode(cents.to_bytes(num_bytes, signed=True)).decode()

    def make_payload(source_ts_ms, **fields):
        source = {"table": "bookings", "ts_ms": source_ts_ms}
        return {"after": image("bookings"), "source": source, **fields}

    invalid_amounts = (
        "",
        "AQ",
        "AQ=",
        "A Q==",
        "12.5",
        encode_cents(10**10, 5),
        encode_cents(2**64 + 1, 9),
    )
    cases = [
        (json.dumps(make_payload(20_000)), None, 10, True),
        (json.dumps({"payload": make_payload(90_000)}), None, 10, False),
        (
            put("bookings", 30, total_amount=encode_cents(-129, 2)),
            None,
            Decimal("-1.29"),
            True,
        ),
        (
            put("bookings", 40, total_amount=encode_cents(128, 12)),
            None,
            Decimal("1.28"),
            True,
        ),
        (put("bookings", 50, total_amount=encode_cents(0, 1)), None, 0, True),
        (json.dumps({"payload": make_payload(1, ts_ms=None)}), "bad_time", None, None),
        (json.dumps({"payload": make_payload("1")}), "bad_time", None, None),
        (json.dumps(make_payload(1, payload=None)), "no_payload", None, None),
        ("{}", "other_table", None, None),
        *(
            (put("bookings", 1, total_amount=text), "bad_row", None, None)
            for text in invalid_amounts
        ),
    ]
    vault = vault_of(
        [*(case[0] for case in cases), put("bookings", 90.5), "{"], "bookings"
    )
    report_df = repair.replay_quarantine(vault)
    outcome_columns = (
        "seq",
        "remaining_fault",
        "record.total_amount_decimal_10_2",
        "starts_version",
    )
    assert rows(report_df, *outcome_columns) == [
        (seq, *case[1:]) for seq, case in enumerate(cases)
    ]
    assert rows(report_df.filter("seq = 4"), *VALIDITY_COLUMNS) == [(50, 90)]
    assert [
        start for start, _ in rows(vault.history("bookings"), *VALIDITY_COLUMNS)
    ] == [20, 30, 40, 50, 90]
    assert repair.replay_quarantine(vault).count() == len(cases) - 5
    assert (vault["quarantine"].count(), vault.store.version) == (len(cases) - 4, 2)


def test_erasure_removes_pii_from_all_files_and_survives_reingestion(
    spark, tmp_path, vault_of
):
    pii = {
        "passenger_id": "Zed-1",
        "passenger_name": "Zed Zero",
        "contact_data": '"Zed@x"',
    }
    initial_messages = [
        put("tickets", 10, **pii),
        put("tickets", 20, passenger_id="zed-1"),
        delete("tickets", 30, **pii),
        put("tickets", 40, passenger_id="UNKNOWN"),
        put("tickets", 45, **pii)[:-3],
    ]
    vault = vault_of(initial_messages, "tickets")
    unaffected_files = {
        name: vault[name].inputFiles()
        for name in ("hub_tickets", "sat_tickets_book_ref")
    }
    requests_df = make_df(
        spark, [("Zed-1",), ("Zed-1",), ("UNKNOWN",), (None,)], "passenger_id string"
    )
    for _ in range(2):
        assert erase_passengers(vault, requests_df) == []
        assert vault.store.version == 2
    assert {
        name: vault[name].inputFiles() for name in unaffected_files
    } == unaffected_files
    load.merge_feed(vault, feed(spark, [*initial_messages, put("tickets", 50, **pii)]))
    assert rows(
        vault.history("tickets"),
        *VALIDITY_COLUMNS,
        "book_ref",
        "passenger_id",
        "passenger_name",
    ) == [
        (10, 20, "B1", None, None),
        (20, 30, "B1", "zed-1", "Ann"),
        (40, 50, "B1", "UNKNOWN", "Ann"),
        (50, None, "B1", None, None),
    ]
    for file in tmp_path.rglob("*.parquet"):
        assert "Zed" not in str(pq.ParquetFile(file).read().to_pylist()), file


def test_erasure_redacts_only_matching_image_and_keeps_quarantine_replayable(
    spark, tmp_path, vault_of
):
    pii = {
        "passenger_id": "Zed-1",
        "passenger_name": "Zed Zero",
        "contact_data": '"Zed@x"',
    }
    erased_image = image("tickets", **pii)
    other_image = image("tickets", passenger_id="P2")

    def make_payload(event_time, **images):
        return {**images, "source": {"table": "tickets", "ts_ms": 1000 * event_time}}

    escaped_message = json.dumps(
        make_payload(30, before=other_image, after=erased_image)
    ).replace("_", f"\\u{ord('_'):04X}")
    quarantined_messages = [
        json.dumps(
            {"payload": make_payload(20, before=erased_image, after=other_image)}
        ),
        escaped_message,
        escaped_message[:-5],
        json.dumps({"note": erased_image}),
    ]
    vault = vault_of([put("tickets", 10, **pii), *quarantined_messages], "tickets")
    erase_passengers(vault, make_df(spark, [("Zed-1",)], "passenger_id string"))
    assert rows(vault["quarantine"].filter("message IS NULL"), "seq") == [(3,), (4,)]
    repair.replay_quarantine(vault)
    assert rows(vault.history("tickets"), *VALIDITY_COLUMNS, *pii) == [
        (10, 20, None, None, None),
        (20, 30, "P2", "Ann", None),
        (30, None, None, None, None),
    ]
    for file in tmp_path.rglob("*.parquet"):
        assert "Zed" not in str(pq.ParquetFile(file).read().to_pylist()), file


def test_erasure_reports_folders_from_previous_runs_and_survives_rebuild(
    spark, tmp_path, vault_of
):
    previous_vault = vault_of([put("tickets", 10)], "sat_tickets_passenger_id")
    vault = Vault(spark, previous_vault.store.root, previous_vault.model)
    remaining_folders = erase_passengers(
        vault, make_df(spark, [("P1",)], "passenger_id string")
    )
    tables = [
        "change_log",
        "overruled_changes",
        "quarantine",
        "sat_tickets_passenger_id",
    ]
    assert [folder.split("/")[-2] for folder in remaining_folders] == tables
    feed(spark, [put("tickets", 10)]).write.parquet(str(tmp_path / "feed"))
    rebuilt_vault = load.load_feed(
        spark, str(tmp_path / "feed"), vault.store.root, vault.model
    )
    assert rows(rebuilt_vault["sat_tickets_passenger_id"], "passenger_id") == [(None,)]


def test_restore_excludes_orphans_and_their_descendants(spark, tmp_path, vault_of):
    vault = vault_of(
        [
            *(put(name, 10) for name in AIRLINE_MODEL.names),
            put("airports", 100, airport_code="BBB"),
            put("aircrafts", 101, aircraft_code="X2"),
            put("flights", 10, flight_id=2, aircraft_code="X2", arrival_airport="bbb"),
            delete("bookings", 100),
            put("ticket_flights", 10, flight_id=3),
        ]
    )
    outcomes_df = restore(vault, str(tmp_path / "restored"), at(100))
    assert rows(
        outcomes_df, "source_table", "replace(key_text, ' ')", "outcome", "blocked_by"
    ) == [
        ("aircrafts", "X1", "restored", None),
        ("airports", "AAA", "restored", None),
        ("airports", "BBB", "restored", None),
        ("boarding_passes", "T1,1", "parent_withheld", "ticket_flights"),
        ("flights", "1", "restored", None),
        ("flights", "2", "orphan", "aircrafts,airports"),
        ("seats", "X1,1A", "restored", None),
        ("ticket_flights", "T1,1", "parent_withheld", "tickets"),
        ("ticket_flights", "T1,3", "orphan", "flights,tickets"),
        ("tickets", "T1", "orphan", "bookings"),
    ]
    restored_store = Store(spark, str(tmp_path / "restored"))
    export = Export(spark, write_export(tmp_path / "export", flights=[{}]))
    assert all(
        restored_store[name].dtypes == export[name].dtypes
        for name in AIRLINE_MODEL.names
    )
    assert (rows(restored_store["flights"]), rows(restored_store["tickets"])) == (
        rows(export["flights"]),
        [],
    )
