"""Tests for load rollback and bitemporal history. All PII and messages are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.decode import read_changes
from skyledger.operators import nearest
from skyledger.sources.store import Store
from skyledger.sources.tables import FEED_SCHEMA
from skyledger.vault import bitemporal, load
from skyledger.vault.erasure import erase_passengers
from skyledger.vault.stored import CHANGE_LOG, Vault
from tests.support import at, delete, feed, make_df, sort_rows, put, rows

VALIDITY_COLUMNS = ("unix_seconds(load_date)", "unix_seconds(load_end_date)")


def deliveries(spark, timed_messages):
    """Build a feed DataFrame from (receipt time in seconds, message) pairs."""
    feed_rows = (
        (seq, "topic", at(received_at), None, text)
        for seq, (received_at, text) in enumerate(timed_messages)
    )
    return make_df(spark, feed_rows, FEED_SCHEMA)


def collect_vault_contents(vault: Vault) -> list:
    log_rows = rows(vault[CHANGE_LOG], "seq", *VALIDITY_COLUMNS, "is_first")
    change_rows = rows(vault.changes(), "seq", "counts")
    return [
        log_rows,
        change_rows,
        *(rows(vault[name]) for name in vault.model.table_names),
    ]


def versions_known_at(changes: list[tuple], known_at: int) -> set[tuple]:
    """Return the (key, start, end, seq) versions built from changes received by `known_at`."""
    changes_by_key = defaultdict(dict)
    for event_time, seq, key, is_delete, received_at in sorted(changes):
        if received_at <= known_at:
            changes_by_key[key][int(event_time)] = (seq, is_delete)
    return {
        (key, start, end, timeline[start][0])
        for key, timeline in changes_by_key.items()
        for start, end in zip(timeline, [*list(timeline)[1:], None])
        if not timeline[start][1]
    }


def test_bitemporal_history_matches_rebuild_at_every_system_time(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 5)
    rng = random.Random(4)
    arrival_patterns = {
        "RANDOM": lambda event_time: rng.randrange(60),
        "TIMELY": int,
        "REWIND": lambda event_time: 60 - int(event_time),
        "OUTAGE": lambda event_time: int(event_time) + 50 * (10 < event_time < 45),
        "ATONCE": lambda event_time: 7,
    }
    changes = [(1, 0, "SINGLE", False, 1)]
    for seq, key in enumerate(list(arrival_patterns) * 90, 1):
        event_time = rng.randrange(120) / 2
        changes.append(
            (
                event_time,
                seq,
                key,
                rng.random() < 0.2,
                arrival_patterns[key](event_time),
            )
        )
    timed_messages = [
        (
            received_at,
            (delete if is_delete else put)(
                "bookings", event_time, book_ref=key, total_amount=seq
            ),
        )
        for event_time, seq, key, is_delete, received_at in changes
    ]
    known_times_by_version = defaultdict(list)
    for known_at in range(101):
        for version in versions_known_at(changes, known_at):
            known_times_by_version[version].append(known_at)

    store = Store(spark, str(tmp_path))
    model = AIRLINE_MODEL.only("bookings")
    feed_df = deliveries(spark, timed_messages)
    feed_with_duplicates_df = feed_df.union(feed_df.filter("seq % 9 = 0"))
    bitemporal.write_bitemporal_tables(
        read_changes(feed_with_duplicates_df, model), model, store
    )
    system_time_columns = (
        "unix_seconds(known_from)",
        "coalesce(unix_seconds(known_to), 101)",
    )
    assert rows(
        store["beliefs_bookings"],
        "book_ref",
        *VALIDITY_COLUMNS,
        "seq",
        *system_time_columns
    ) == sort_rows(
        (*version, times[0], times[-1] + 1)
        for version, times in known_times_by_version.items()
    )
    for valid_at, known_at in [(30, 20), (30, 30), (12, 70), (59, 100)]:
        actual_df = bitemporal.as_known(store, "bookings", at(valid_at), at(known_at))
        assert rows(actual_df, "book_ref", "total_amount") == sorted(
            (key, seq)
            for key, start, end, seq in versions_known_at(changes, known_at)
            if start <= valid_at < (end or 99)
        )
