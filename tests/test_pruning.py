"""Test partition pruning: jobs must succeed while partitions for other keys are unreadable."""

import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc import replica
from skyledger.cdc.decode import read_changes
from skyledger.operators import joins
from skyledger.sources import partitions
from skyledger.sources import store as store_module
from skyledger.sources.store import Store
from skyledger.sources.tables import FEED_SCHEMA, Export
from skyledger.streaming import monitors, totals
from skyledger.vault import load, log
from skyledger.vault.erasure import erase_passengers
from skyledger.vault.lookup import key_history
from skyledger.vault.stored import SUPERSEDED_CHANGES, Vault
from tests.support import (
    at,
    delete,
    feed,
    make_feed_rows,
    final_plan,
    make_df,
    md5,
    put,
    rows,
    write_export,
)

SECONDS_PER_DAY = 86_400
BOOKING_REFS = [f"B{i:05d}" for i in range(200)]
AMOUNT_SATELLITE = "sat_bookings_total_amount"


@contextmanager
def only_readable(root: Path, is_needed: Callable[[str], bool]) -> Iterator[None]:
    """Corrupt the files in partitions that fail `is_needed`, and restore them on exit."""
    files = root.glob("*/*/_part_*/*.parquet")
    backups = {
        f: f.read_bytes()
        for f in files
        if not is_needed(f.parent.name.partition("=")[2])
    }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


def bucket(book_ref: str) -> str:
    return f"bookings-{md5(book_ref)[0]}"


def get_validity_days(vault: Vault, book_ref: str) -> list[tuple]:
    versions_df = vault[AMOUNT_SATELLITE].filter(
        f"hub_bookings_hash_key = '{md5(book_ref)}'"
    )
    return rows(
        versions_df, "unix_date(date(load_date))", "unix_date(date(load_end_date))"
    )


@pytest.fixture
def vault(spark, tmp_path):
    """Build a vault in which each booking is upserted monthly from January to April 1970."""
    bookings_vault = Vault(
        spark, str(tmp_path), AIRLINE_MODEL.only(AMOUNT_SATELLITE), key_digits=1
    )
    upserts = [
        put("bookings", day * SECONDS_PER_DAY, book_ref=ref)
        for day in (5, 40, 70, 100)
        for ref in BOOKING_REFS
    ]
    load.merge_feed(bookings_vault, feed(spark, upserts[:600]))
    load.merge_feed(bookings_vault, feed(spark, upserts[600:], 600))
    return bookings_vault


def test_merge_prunes_partitions_for_on_time_late_and_replayed_batches(
    spark, tmp_path, vault
):
    on_time_ref, late_ref = BOOKING_REFS[1:3]
    assert bucket(on_time_ref) != bucket(late_ref)
    with only_readable(
        tmp_path, lambda partition: partition == f"{bucket(on_time_ref)}@open"
    ):
        load.merge_feed(
            vault,
            feed(
                spark,
                [put("bookings", 130 * SECONDS_PER_DAY, book_ref=on_time_ref)],
                1000,
            ),
        )

    def is_needed(partition: str) -> bool:
        key_bucket, period = partition.split("@")
        return period >= {
            bucket(on_time_ref): "1970-06",
            bucket(late_ref): "1970-03",
        }.get(key_bucket, "~")

    upserts = [
        put("bookings", 160 * SECONDS_PER_DAY, book_ref=on_time_ref),
        put("bookings", 65 * SECONDS_PER_DAY, book_ref=late_ref),
    ]
    for expected_count in (4, 0):
        with only_readable(tmp_path, is_needed):
            assert (
                load.merge_feed(vault, feed(spark, upserts, 1001)).count()
                == expected_count
            )
        assert get_validity_days(vault, on_time_ref)[-3:] == [
            (100, 130),
            (130, 160),
            (160, None),
        ]
        assert get_validity_days(vault, late_ref) == [
            (5, 40),
            (40, 65),
            (65, 70),
            (70, 100),
            (100, None),
        ]


def test_large_batch_filters_each_log_part_without_shuffling_the_log(
    spark, vault, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SIFTED_KEYS", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    upserts = [
        put("bookings", 80 * SECONDS_PER_DAY, book_ref=ref) for ref in BOOKING_REFS[::2]
    ]
    changes = read_changes(feed(spark, upserts, 1000), vault.model)
    log_dfs = list(
        log.read_adjacent_entries(vault, log.affected_periods(changes, "second"))
    )
    assert len(log_dfs) == 2
    assert final_plan(log_dfs[0]).count("_word") >= 2
    assert (
        sorted(ref for df in log_dfs for (ref,) in rows(df, "key_text"))
        == BOOKING_REFS[::2]
    )
    assert load.merge(vault, changes).count() == 2 * len(upserts)


def test_key_lookup_prunes_partitions_and_is_read_only(spark, tmp_path, vault):
    ref = BOOKING_REFS[7]
    version = vault.store.version
    lookup_keys = [
        ("bookings", ref),
        ("bookings", ref),
        ("bookings", None),
        ("crews", ref),
        (None, ref),
    ]
    keys_df = make_df(spark, lookup_keys, "source_table string, key_text string")
    with only_readable(
        tmp_path, lambda partition: partition == f"key-{md5(ref)[0]}@all"
    ):
        history_df = key_history(vault, keys_df)
    assert rows(
        history_df,
        "source_table",
        "key_text",
        "vault_table",
        "load_date",
        "number_value",
    ) == [
        ("bookings", ref, "hub_bookings", at(5 * SECONDS_PER_DAY), None),
        *(
            ("bookings", ref, AMOUNT_SATELLITE, at(day * SECONDS_PER_DAY), 10.0)
            for day in (5, 40, 70, 100)
        ),
        *((*key, None, None, None) for key in lookup_keys[2:]),
    ]
    assert rows(key_history(vault, keys_df.filter("FALSE"))) == []
    assert vault.store.refresh().version == version


def test_growing_vault_is_repartitioned_without_changing_rows(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    feed_rows = make_feed_rows(
        rng.choice([put, put, delete])(
            "tickets",
            rng.randrange(6) * 20 * SECONDS_PER_DAY + rng.randrange(3) / 2,
            ticket_no=str(rng.randrange(12)),
            passenger_id=rng.choice("PQR"),
        )
        for _ in range(200)
    )
    model = AIRLINE_MODEL.only("sat_tickets_passenger_id")
    bulk_vault, incremental_vault = (
        Vault(spark, str(tmp_path / name), model) for name in "ab"
    )
    load.merge_feed(bulk_vault, make_df(spark, feed_rows, FEED_SCHEMA))
    monkeypatch.setattr(partitions, "ROWS_PER_PREFIX", 20)
    monkeypatch.setattr(store_module, "MAX_EDIT_LAYERS", 1)
    prefix_lengths = []
    for batch in (
        feed_rows[:10],
        feed_rows[10:100],
        feed_rows[90:190],
        feed_rows[190:],
    ):
        load.merge_feed(incremental_vault, make_df(spark, batch, FEED_SCHEMA))
        prefix_lengths.append(incremental_vault.partitioning.digits)
    assert prefix_lengths == [0, 1, 1, 1]
    for target_vault in (bulk_vault, incremental_vault):
        erase_passengers(target_vault, make_df(spark, [("P",)], "passenger_id string"))
    for name in (*model.table_names, SUPERSEDED_CHANGES):
        columns = [column for column in bulk_vault[name].columns if column != "record"]
        assert incremental_vault[name].columns == bulk_vault[name].columns
        assert rows(incremental_vault[name], *columns) == rows(
            bulk_vault[name], *columns
        )


def test_streaming_totals_read_only_affected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PREFIX", 50)
    initial_messages = [
        put("airports", 1, airport_code=code) for code in ("AAA", "BBB")
    ]
    for n in range(60):
        initial_messages += [
            put(
                "flights",
                1,
                flight_id=n,
                actual_arrival=at(n * SECONDS_PER_DAY).isoformat(),
            ),
            put("tickets", 1, ticket_no=f"T{n}", passenger_id=f"P{n}"),
            put("ticket_flights", 1, ticket_no=f"T{n}", flight_id=n),
            put("boarding_passes", 1, ticket_no=f"T{n}", flight_id=n),
        ]
    prefixes = {md5(value)[0] for value in ("7", "T7", "P7", "1970-01-08")}

    def is_needed(partition: str) -> bool:
        return (
            partition.startswith("airports")
            or partition.partition("-")[2][0] in prefixes
        )

    jobs = {"passenger_totals": totals.update_passenger_totals}
    for name, update in (jobs | {"pair_traffic": totals.update_pair_traffic}).items():
        store = Store(spark, str(tmp_path / name))
        update(store, feed(spark, initial_messages))
        rows_before = rows(store[name])
        with only_readable(tmp_path / name, is_needed):
            update(store, feed(spark, [delete("flights", 2, flight_id=7)], 1000))
        assert len(rows_before) == 60
        assert rows(store[name]) == [
            r for r in rows_before if str(r[0]) not in ("P7", "1970-01-08")
        ]


def test_replica_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PREFIX", 50)
    model = AIRLINE_MODEL.only("bookings")
    root = tmp_path / "replica"
    export = Export(spark, write_export(tmp_path / "export"), model)
    tables = replica.create_replica(export, str(root))
    upserts = [put("bookings", 20, book_ref=ref) for ref in BOOKING_REFS]
    for start, end in ((0, 10), (10, 200)):
        replica.apply_feed(tables, feed(spark, upserts[start:end], start), model, at(0))

    updated_ref = BOOKING_REFS[1]
    stale_delete_ref = BOOKING_REFS[2]
    deleted_ref = BOOKING_REFS[50]
    changes = [
        put("bookings", 30, book_ref=updated_ref),
        delete("bookings", 10, book_ref=stale_delete_ref),
        delete("bookings", 30, book_ref=deleted_ref),
    ]
    affected_partitions = {
        f"{bucket(ref)}@all" for ref in (updated_ref, stale_delete_ref, deleted_ref)
    }
    expected = [
        (ref, at(30 if ref == updated_ref else 20))
        for ref in BOOKING_REFS
        if ref != deleted_ref
    ]
    for messages in (changes, [*changes, upserts[50]]):
        with only_readable(root, affected_partitions.__contains__):
            replica.apply_feed(tables, feed(spark, messages, 1000), model, at(0))
        assert rows(tables["bookings"], "book_ref", "changed_at") == expected


def test_early_segment_monitor_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_PREFIX", 20)
    store = Store(spark, str(tmp_path))
    segments = [put("ticket_flights", 1, ticket_no=f"T{n}") for n in range(60)]
    tickets = [put("tickets", 1, ticket_no=f"T{n}") for n in range(60)]
    monitors.match_early_segments(store, feed(spark, segments + tickets[:59], 100))

    batch = make_feed_rows([tickets[7]]) + make_feed_rows(
        [tickets[59], segments[8]], 1000
    )
    affected_partitions = {
        f"key-{md5(ticket)[0]}@all" for ticket in ("T7", "T8", "T59")
    }
    with only_readable(tmp_path, affected_partitions.__contains__):
        monitors.match_early_segments(store, make_df(spark, batch, FEED_SCHEMA))
    assert rows(store[monitors.EARLY_SEGMENTS], "seq", "ticket_received_at") == [
        (100 + n, at(1000 if n == 59 else 160 + n)) for n in range(60) if n != 7
    ]
