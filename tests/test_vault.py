import random

import pytest

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc import replica
from skyledger.cdc.decode import read_changes
from skyledger.model import Model, ModelError
from skyledger.sources.store import Store
from skyledger.sources.tables import FEED_SCHEMA, Export
from skyledger.vault import audit, load, log
from skyledger.vault.queries import SALES_DECLARATION
from skyledger.vault.stored import REJECTED_KEYS, Vault
from tests.support import (
    at,
    delete,
    feed,
    make_feed_rows,
    make_df,
    md5,
    message,
    put,
    rows,
    write_export,
)

VALIDITY_COLUMNS = ("unix_seconds(load_date)", "unix_seconds(load_end_date)")


@pytest.fixture
def new_vault(spark, tmp_path):
    def make_vault(name, messages=None, folder="vault", **options):
        vault = Vault(
            spark, str(tmp_path / folder), AIRLINE_MODEL.only(name), **options
        )
        if messages is not None:
            load.merge_feed(vault, feed(spark, messages))
        return vault

    return make_vault


def test_delete_closes_version_and_keeps_hub_row(new_vault):
    amounts = {10: 3, 20: 5, 30: 5, 50: 7}
    upserts = [
        put("bookings", second, total_amount=amount)
        for second, amount in amounts.items()
    ]
    deletes = [delete("bookings", 40), delete("bookings", 5, book_ref="B2")]
    vault = new_vault("bookings", upserts + deletes)
    assert rows(vault["hub_bookings"], "book_ref", "hash_key", "load_date") == [
        ("B1", md5("B1    "), at(10)),
        ("B2", md5("B2    "), at(5)),
    ]
    assert rows(
        vault["sat_bookings_total_amount"], *VALIDITY_COLUMNS, "total_amount"
    ) == [
        (10, 20, 3),
        (20, 30, 5),
        (30, 40, 5),
        (50, None, 7),
    ]


@pytest.mark.parametrize(
    ("precision", "expected"),
    [
        ("second", [(1000, None, 1)]),
        ("millisecond", [(1100, 1900, 3), (1900, None, 1)]),
    ],
)
def test_keeps_latest_change_per_load_date(new_vault, precision, expected):
    upserts = [
        put("bookings", t, total_amount=n)
        for n, t in enumerate([1.9, 1.1, 1.1], start=1)
    ]
    history_df = new_vault("bookings", upserts, precision=precision).history("bookings")
    validity_columns = ("unix_millis(load_date)", "unix_millis(load_end_date)")
    assert rows(history_df, *validity_columns, "total_amount") == expected


def test_foreign_key_change_closes_previous_link(new_vault):
    upserts = [put("tickets", 10), put("tickets", 20, book_ref="B2")]
    vault = new_vault("link_tickets_bookings", upserts)
    assert rows(
        vault.history("tickets"),
        *VALIDITY_COLUMNS,
        "booking_link_key",
        "booking_hash_key",
    ) == [
        (10, 20, md5("T1           |B1    "), md5("B1    ")),
        (20, None, md5("T1           |B2    "), md5("B2    ")),
    ]


def test_merge_reports_changes_and_is_idempotent(spark, new_vault):
    vault = new_vault("bookings", [put("bookings", second) for second in (10, 30, 50)])
    late_df = feed(
        spark,
        [put("bookings", 5), put("bookings", 20), delete("bookings", 50.5), "{"],
        3,
    )
    report_columns = (
        "unix_seconds(load_date)",
        "action",
        "old_end_date",
        "new_end_date",
    )
    assert rows(load.merge_feed(vault, late_df), *report_columns) == [
        (5, "added", None, at(10)),
        (10, "changed", at(30), at(20)),
        (20, "added", None, at(30)),
        (50, "removed", None, None),
    ]
    merged_rows = rows(vault.rows())
    assert rows(load.merge_feed(vault, late_df)) == []
    assert rows(vault.rows()) == merged_rows
    assert rows(vault["hub_bookings"], "load_date") == [(at(5),)]
    assert rows(vault["quarantine"], "seq", "fault", "message") == [
        (6, "malformed", "{")
    ]


def test_merge_result_is_independent_of_batching_and_order(spark, new_vault):
    rng = random.Random(1)
    feed_rows = make_feed_rows(
        rng.choice([put, put, delete])(
            "tickets",
            rng.randrange(8) * 50_000 + rng.randrange(6) / 2,
            ticket_no=rng.choice("AAAABCD"),
            book_ref=rng.choice("XY"),
            contact_data=rng.choice([None, "{}"]),
        )
        for _ in range(150)
    )
    bulk_vault = new_vault("tickets", folder="a")
    incremental_vault = new_vault("tickets", folder="b")
    load.merge_feed(bulk_vault, make_df(spark, feed_rows, FEED_SCHEMA))
    shuffled_rows = rng.sample(feed_rows + feed_rows[:40], 190)
    for batch_index in range(4):
        load.merge_feed(
            incremental_vault,
            make_df(spark, shuffled_rows[batch_index::4], FEED_SCHEMA),
        )
    for name in bulk_vault.model.table_names:
        assert rows(incremental_vault[name]) == rows(bulk_vault[name])


def test_late_change_to_long_history_reads_only_adjacent_entry(spark, new_vault):
    vault = new_vault(
        "bookings", [put("bookings", 100_000 + 20 * n) for n in range(10_000)]
    )
    # One change within a time slice, one across a slice boundary, three before the first version.
    adjacent_seconds = {
        100_050: 100_040,
        131_073: 131_060,
        99_999: 100_000,
        9: 99_999,
        3: 9,
    }
    for seq, (second, adjacent_second) in enumerate(adjacent_seconds.items(), 10**6):
        late_df = read_changes(feed(spark, [put("bookings", second)], seq), vault.model)
        (adjacent_df,) = log.read_adjacent_entries(
            vault, log.affected_periods(late_df, "second")
        )
        assert rows(adjacent_df, VALIDITY_COLUMNS[0]) == [(adjacent_second,)]
        load.merge(vault, late_df)
    intervals = rows(vault["sat_bookings_total_amount"], *VALIDITY_COLUMNS)
    assert len(intervals) == 10_005
    assert [end for _, end in intervals] == [start for start, _ in intervals[1:]] + [
        None
    ]


def test_failed_merge_rolls_back_and_can_be_retried(spark, new_vault, monkeypatch):
    rows_before = rows(new_vault("bookings", [put("bookings", 10)]).rows())
    update_df = feed(spark, [put("bookings", 20)], 1)
    original_upsert = Store.upsert

    def fail_on_one_table(store, name, *args, **kwargs):
        if name == "sat_bookings_total_amount":
            raise OSError("disk full")
        original_upsert(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "upsert", fail_on_one_table)
        load.merge_feed(new_vault("bookings"), update_df)
    assert rows(new_vault("bookings").rows()) == rows_before
    load.merge_feed(new_vault("bookings"), update_df)
    assert rows(new_vault("bookings").history("bookings"), *VALIDITY_COLUMNS) == [
        (10, 20),
        (20, None),
    ]


def test_merge_rejects_model_or_precision_mismatch(new_vault):
    new_vault("bookings", [put("bookings", 10)])
    with pytest.raises(ModelError, match="sat_bookings_book_date"):
        new_vault("sat_bookings_total_amount", [put("bookings", 20)])
    with pytest.raises(ModelError, match="second"):
        new_vault("bookings", [put("bookings", 20)], precision="millisecond")


def test_rebuild_replaces_vault_and_preserves_schema_of_empty_tables(spark, new_vault):
    vault = new_vault("bookings", [put("bookings", 10)])
    load.rebuild(vault, read_changes(feed(spark, [None]), vault.model))
    assert rows(vault.summary(), "row_count", "first_load_date") == [(0, None)] * 3
    assert vault["sat_bookings_total_amount"].dtypes[-1] == (
        "total_amount",
        "decimal(10,2)",
    )


def test_export_load_is_idempotent_and_feed_updates_same_keys(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", bookings=[{}])
    model = AIRLINE_MODEL.only("bookings")
    for _ in range(2):
        vault = load.load_export(
            spark, export_dir, str(tmp_path / "vault"), at(10), model
        )
        assert rows(vault.history("bookings"), *VALIDITY_COLUMNS) == [(10, None)]
    load.merge_feed(vault, feed(spark, [put("bookings", 20, book_ref="B1    ")]))
    assert rows(vault.history("bookings"), *VALIDITY_COLUMNS) == [(10, 20), (20, None)]


def test_export_load_rejects_null_duplicate_and_overlong_keys(spark, tmp_path):
    keys = ["SIX666", "SIX6667", "B2", "B2 ", None]
    export_dir = write_export(
        tmp_path / "export", bookings=[{"book_ref": key} for key in keys]
    )
    model = AIRLINE_MODEL.only("bookings")
    for _ in range(2):
        vault = load.load_export(
            spark, export_dir, str(tmp_path / "vault"), at(10), model
        )
        assert rows(vault["hub_bookings"], "book_ref") == [("SIX666",)]
        assert rows(vault[REJECTED_KEYS], "key_text", "problem", "row_count") == [
            ("B2    ", "repeated_key", 2),
            ("SIX6667", "key_too_long", 1),
            (None, "null_key", 1),
        ]


def test_key_audit_reports_problems_only_after_tables_are_corrupted(spark, tmp_path):
    model = AIRLINE_MODEL.only("sat_bookings_book_date", "link_tickets_bookings")
    vault = Vault(spark, str(tmp_path), model)
    load.merge_feed(vault, feed(spark, [put("bookings", 10), put("tickets", 10)]))
    load.merge_feed(vault, feed(spark, [delete("bookings", 20)], 2))
    assert rows(audit.key_problems(vault)) == []
    with vault.store.transaction():
        for name in ("hub_tickets", "sat_bookings_book_date", "link_tickets_bookings"):
            vault.store.replace(name, vault[name].union(vault[name]))
        vault.store.replace("hub_bookings", vault["hub_bookings"].limit(0))
    assert rows(audit.key_problems(vault), "vault_table", "problem", "row_count") == [
        ("hub_tickets", "duplicate_key", 2),
        ("link_tickets_bookings", "no_other_hub_row", 2),
        ("sat_bookings_book_date", "duplicate_key", 2),
        ("sat_bookings_book_date", "no_hub_row", 2),
    ]


def test_new_satellite_is_backfilled_in_isolation_and_updated_by_later_merges(
    spark, new_vault
):
    upserts = [
        put("tickets", 10, edited_by=7),
        put("tickets", 20),
        put("tickets", 30, edited_by="desk"),
    ]
    old_vault = new_vault("tickets", upserts)
    files_by_table = {
        name: old_vault[name].inputFiles() for name in old_vault.model.table_names
    }
    vault = load.add_satellite(
        old_vault, feed(spark, upserts), "tickets", "edited_by", "string"
    )
    assert {name: vault[name].inputFiles() for name in files_by_table} == files_by_table
    load.merge_feed(vault, feed(spark, [put("tickets", 40, edited_by="app")], 3))
    assert rows(vault["sat_tickets_edited_by"], *VALIDITY_COLUMNS, "edited_by") == [
        (10, 20, None),
        (20, 30, None),
        (30, 40, "desk"),
        (40, None, "app"),
    ]


def test_null_foreign_key_has_no_link_row(spark, tmp_path):
    vault = Vault(spark, str(tmp_path), Model.from_dict(SALES_DECLARATION))
    for seq, (ts_ms, customer_key) in enumerate([(1000, 7), (2000, 8), (2500, None)]):
        order = {"o_orderkey": 1, "o_custkey": customer_key}
        load.merge_feed(
            vault, feed(spark, [message("orders", ts_ms, after=order)], seq)
        )
    assert rows(vault["link_orders_customer"], *VALIDITY_COLUMNS) == [(1, 2)]
    assert rows(vault.history("orders"), *VALIDITY_COLUMNS, "customer_hash_key") == [
        (1, 2, md5("7")),
        (2, None, None),
    ]


def test_interval_audit_allows_gaps_and_flags_overlapping_or_reversed_intervals(spark):
    intervals = [(1, 2), (3, 6), (5, 4), (7, None), (10**6, None)]
    versions_df = make_df(
        spark,
        [("t", "k", at(start), at(end)) for start, end in intervals],
        "source_table string, hash_key string, load_date timestamp, load_end_date timestamp",
    )
    assert rows(
        audit.interval_problems(versions_df), "unix_seconds(load_date)", "problem"
    ) == [
        (3, "overlap"),
        (5, "reversed"),
        (7, "overlap"),
    ]


def test_replica_applies_latest_change_after_export(spark, tmp_path):
    model = AIRLINE_MODEL.only("bookings")
    export_dir = write_export(
        tmp_path / "export", bookings=[{"book_ref": ref} for ref in "ABC"]
    )
    tables = replica.create_replica(
        Export(spark, export_dir, model), str(tmp_path / "replica")
    )
    newer = [
        delete("bookings", 300, book_ref="A"),
        put("bookings", 300, book_ref="B     "),
    ]
    older = [put("bookings", 200, book_ref=ref) for ref in "ABD"]
    older.append(delete("bookings", 100, book_ref="C"))
    for batch_df in (feed(spark, newer), feed(spark, older, 2), feed(spark, newer)):
        replica.apply_feed(tables, batch_df, model, at(100))
    assert rows(tables["bookings"], "book_ref", "changed_at") == [
        ("B", at(300)),
        ("C", None),
        ("D", at(200)),
    ]
