import random
from collections import Counter, defaultdict

import pytest

from skyledger.airline import AIRLINE_MODEL
from skyledger.sources import store as store_module
from skyledger.sources.store import Store
from skyledger.sources.streams import (
    build_kafka_options,
    read_file_stream,
    from_kafka_records,
)
from skyledger.sources.tables import FEED_SCHEMA, read_feed
from skyledger.streaming import archive, board, monitors, totals
from skyledger.streaming.loader import start_loader
from skyledger.streaming.runner import FeedReplay
from skyledger.vault.stored import Vault
from tests.support import at, delete, make_feed_rows, make_df, put, rows, write_rows


@pytest.fixture
def run_in_batches(spark, tmp_path):
    """Write each batch as a file and restart the job from its checkpoint to process it."""

    def run(start_job, open_target, batches):
        batch_ids_per_run = []
        for batch_id, batch in enumerate(batches):
            write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", batch, FEED_SCHEMA)
            stream_df = read_file_stream(spark, str(tmp_path / "inbox"))
            query = start_job(stream_df, open_target(), str(tmp_path / "progress"))
            query.awaitTermination()
            batch_ids_per_run.append(
                [progress.batchId for progress in query.recentProgress]
            )
        assert batch_ids_per_run == [[batch_id] for batch_id in range(len(batches))]
        return open_target()

    return run


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "tables"))


def test_loader_reprocesses_batch_when_checkpoint_commit_is_missing(
    spark, tmp_path, run_in_batches
):
    def open_vault():
        return Vault(spark, str(tmp_path / "vault"), AIRLINE_MODEL.only("bookings"))

    newer_row, older_row = make_feed_rows([put("bookings", 20), put("bookings", 10)])
    run_in_batches(start_loader, open_vault, [[newer_row], [older_row]])
    for commit_file in ("1", ".1.crc", "1.crc"):
        (tmp_path / "progress" / "commits" / commit_file).unlink(missing_ok=True)
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"))
    query = start_loader(stream_df, open_vault(), str(tmp_path / "progress"))
    query.awaitTermination()
    assert [(p.batchId, p.numInputRows) for p in query.recentProgress] == [(1, 1)]
    versions = rows(open_vault().history("bookings"), "load_date", "load_end_date")
    assert versions == [(at(10), at(20)), (at(20), None)]


def test_archive_deduplicates_messages_and_stores_them_unchanged(
    spark, tmp_path, run_in_batches
):
    valid, tombstone, malformed = make_feed_rows([put("seats", 1), None, "{"])
    next_day = (0, "other topic", at(90_000), "key", "")
    batches = [[valid, valid, tombstone], [next_day], [tombstone, malformed, valid]]
    path = run_in_batches(
        archive.start_archive, lambda: str(tmp_path / "archive"), batches
    )
    archived_rows = rows(
        read_feed(spark, path), "seq", "topic", "received_at", "message_key", "message"
    )
    assert archived_rows == [next_day, valid, tombstone, malformed]


def test_late_change_does_not_overwrite_or_undelete_flight(run_in_batches, open_store):
    feed_rows = make_feed_rows(
        [
            put("flights", 30, flight_id=1, status="Departed"),
            put("flights", 10, flight_id=2),
            delete("flights", 30, flight_id=2),
            put("flights", 20, flight_id=1, status="Delayed"),
            put("flights", 20, flight_id=2, status="Delayed"),
        ]
    )
    batches = [feed_rows[:2], feed_rows[2:3], feed_rows[3:]]
    store = run_in_batches(board.start_flight_board, open_store, batches)
    assert rows(store[board.FLIGHT_BOARD], "flight_id", "status") == [(1, "Departed")]


def test_change_rates_count_each_change_once_in_its_event_time_hour(
    run_in_batches, open_store
):
    late_insert, recent_insert, late_delete = make_feed_rows(
        [put("seats", 10), put("seats", 10**6), delete("seats", 20)]
    )
    store = run_in_batches(
        monitors.start_change_rates,
        open_store,
        [[recent_insert, late_insert], [late_insert, late_delete]],
    )
    assert rows(store[monitors.CHANGE_RATES]) == [
        ("seats", at(0), 1, 0, 1),
        ("seats", at(997_200), 1, 0, 0),
    ]


def test_early_segments_are_detected_by_receipt_time_only(run_in_batches, open_store):
    ticket_a, *segments, ticket_b = make_feed_rows(
        [
            delete("tickets", 1, ticket_no="A"),
            *(put("ticket_flights", 1, ticket_no=ticket) for ticket in "ABC"),
            put("tickets", 1, ticket_no="B"),
        ]
    )
    batches = [segments, [ticket_a, ticket_b], segments]
    store = run_in_batches(monitors.start_early_segments, open_store, batches)
    early_segments_df = store[monitors.EARLY_SEGMENTS]
    assert rows(early_segments_df, "ticket_no", "ticket_received_at") == [
        ("B", at(4)),
        ("C", None),
    ]


def make_random_change_batches(seed):
    """Return out-of-order batches of random changes with duplicates, and the final table state."""
    rng = random.Random(seed)
    arrival_times = [None, "2025-01-01T10:00:00Z", "2025-01-02T10:00:00Z"]
    segment_key_choices = {"ticket_no": "STUVWXYZ", "flight_id": range(12)}
    choices = {
        "flights": {
            "flight_id": range(12),
            "departure_airport": "ABC",
            "arrival_airport": "ABCD",
            "actual_arrival": arrival_times + arrival_times[1:],
        },
        "tickets": {
            "ticket_no": "STUVWXYZ",
            "passenger_id": "PQ",
            "passenger_name": "mn",
        },
        "ticket_flights": {**segment_key_choices, "amount": [0, 5, -5, 20]},
        "boarding_passes": {**segment_key_choices, "boarding_no": range(3)},
    }
    messages, final_state = [], defaultdict(dict)
    for event_time, name in enumerate(rng.choices(list(choices), [1, 1, 5, 5], k=360)):
        row = {column: rng.choice(values) for column, values in choices[name].items()}
        key = tuple(row[column] for column in AIRLINE_MODEL[name].key)
        operation = delete if rng.random() < 0.2 else put
        messages.append(operation(name, event_time, **row))
        final_state[name][key] = row
        if operation is delete:
            del final_state[name][key]
    feed_rows = make_feed_rows(messages)
    feed_rows = rng.sample(feed_rows + feed_rows[:40], 400)
    airport_rows = make_feed_rows(
        [delete("airports", 1, airport_code=code) for code in "ABC"], 1000
    )
    batches = [
        feed_rows[::3] + airport_rows[:2],
        feed_rows[1::3],
        feed_rows[2::3],
        airport_rows[2:],
    ]
    return batches, final_state


def test_passenger_totals_match_full_recompute(run_in_batches, open_store):
    batches, final_state = make_random_change_batches(1)
    amounts_by_passenger = defaultdict(list)
    for (ticket_no, flight_id), segment in final_state["ticket_flights"].items():
        ticket = final_state["tickets"].get((ticket_no,))
        if ticket and (flight_id,) in final_state["flights"]:
            amounts_by_passenger[
                ticket["passenger_id"], ticket["passenger_name"]
            ].append(segment["amount"])
    expected = sorted(
        (*passenger, len(amounts), sum(amounts))
        for passenger, amounts in amounts_by_passenger.items()
    )
    store = run_in_batches(totals.start_passenger_totals, open_store, batches)
    assert expected and rows(store[totals.PASSENGER_TOTALS]) == expected


def test_pair_traffic_matches_full_recompute(run_in_batches, open_store):
    batches, final_state = make_random_change_batches(2)
    boarding_numbers = defaultdict(set)
    for key in (
        final_state["boarding_passes"].keys() & final_state["ticket_flights"].keys()
    ):
        boarding_numbers[key[1]].add(final_state["boarding_passes"][key]["boarding_no"])
    daily_traffic = defaultdict(Counter)
    for flight in final_state["flights"].values():
        flight_id, origin, destination, arrival = flight.values()
        if boarding_numbers[flight_id] and arrival and destination not in (origin, "D"):
            direction = "out" if origin < destination else "in"
            counts = {
                f"flights_{direction}": 1,
                f"passengers_{direction}": len(boarding_numbers[flight_id]),
            }
            daily_traffic[arrival[:10], *sorted((origin, destination))].update(counts)
    mart_df = run_in_batches(totals.start_pair_traffic, open_store, batches)[
        "pair_traffic"
    ]
    expected = sorted(
        (*key, *(metrics[m] for m in mart_df.columns[3:]))
        for key, metrics in daily_traffic.items()
    )
    assert (
        expected
        and rows(mart_df, "string(flight_date)", *mart_df.columns[1:]) == expected
    )


def test_kafka_records_convert_to_feed_rows_with_unique_seq_per_topic(spark):
    kafka_df = make_df(
        spark,
        [(b"k", "é".encode(), "t", 0, 7, at(1)), (None, None, "t", 1, 7, at(2))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert rows(from_kafka_records(kafka_df)) == [
        (7, "t", at(1), "k", "é"),
        (2**48 + 7, "t", at(2), None, None),
    ]
    options = build_kafka_options("broker.invalid:9092", AIRLINE_MODEL)
    assert options["startingOffsets"] == "earliest"
    assert options["subscribe"].split(",") == [
        f"postgres.public.{name}" for name in AIRLINE_MODEL.names
    ]


def test_newest_first_replay_delivers_all_rows_in_batches(spark):
    feed_df = make_df(spark, make_feed_rows([None] * 30), FEED_SCHEMA)
    replay = FeedReplay(feed_df, newest_first=True)
    batches = [rows(read_feed(spark, folder), "seq") for folder in replay.deliveries()]
    assert len(batches) == 3 and min(map(len, batches)) >= 9
    assert [row for batch in reversed(batches) for row in batch] == rows(feed_df, "seq")


def test_loader_handles_compaction_between_batches(spark, tmp_path, run_in_batches):
    vault = Vault(
        spark, str(tmp_path / "vault"), AIRLINE_MODEL.only("sat_bookings_total_amount")
    )

    def simulate_external_compaction():
        other_store = Store(spark, vault.store.root)
        with other_store.transaction():
            for name in other_store.names:
                other_store.compact(name)
        return vault

    batches = [
        [row]
        for row in make_feed_rows(
            put("bookings", event_time) for event_time in (10, 30, 20)
        )
    ]
    run_in_batches(start_loader, simulate_external_compaction, batches)
    assert vault.store.version == 4
    assert rows(vault.history("bookings"), "load_end_date") == [
        (at(20),),
        (at(30),),
        (None,),
    ]


def test_change_rates_read_a_bounded_number_of_folders(spark, open_store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_EDIT_LAYERS", 2)
    store, day = open_store(), at(0).date()
    previous_day_row = (99, "topic", at(-1), None, put("bookings", 0))
    for row in make_feed_rows([put("bookings", 0)] * 7):
        monitors.count_changes(
            store, make_df(spark, [row, previous_day_row], FEED_SCHEMA)
        )
        files = store.read_partitions("counted_messages", [day]).inputFiles()
        assert len(files) <= 3 and all(str(day) in file for file in files)
    assert rows(store[monitors.CHANGE_RATES], "inserts") == [(8,)]


def test_archive_keeps_exported_rows_with_same_seq_and_different_keys(spark, tmp_path):
    feed_rows = [(-5, "topic", at(0), key, "{}") for key in ("a", "b", "b", None, None)]
    for _ in range(2):
        archive.archive_batch(str(tmp_path), make_df(spark, feed_rows, FEED_SCHEMA))
    assert archive.read_archive(spark, str(tmp_path)).count() == 3
