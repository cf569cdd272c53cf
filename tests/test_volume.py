"""Test that optimizations reduce shuffle and write volume without changing job results."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc import monitor
from skyledger.cdc.decode import read_changes
from skyledger.inputs import build_vault_from_feed
from skyledger.marts import refresh
from skyledger.operators import joins, temporal
from skyledger.sources.files import write_folder
from skyledger.sources.scratch import ScratchDir, materialize
from skyledger.sources.store import Store
from skyledger.sources.tables import Export, feed_path
from skyledger.streaming import totals
from skyledger.vault import audit, bitemporal, derived, history, load, log, repair
from skyledger.vault.erasure import erase_passengers
from skyledger.vault.lookup import key_history
from skyledger.vault.restore import restore
from skyledger.vault.stored import CHANGE_LOG, Vault
from tests.support import (
    DEFAULT_TIMESTAMP,
    at,
    delete,
    feed,
    make_df,
    md5,
    put,
    rows,
    write_export,
)

BOOKINGS_MODEL = AIRLINE_MODEL.only("bookings")
BOOKING_REFS = [f"B{number:05d}" for number in range(200)]
JOURNEY_MESSAGES = [
    *(put(name, 10) for name in AIRLINE_MODEL.names if name != "flights"),
    put("airports", 10, airport_code="BBB"),
    put("flights", 10, actual_arrival=DEFAULT_TIMESTAMP),
]


def get_formatted_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def find_shuffles_with_column(column_pattern: str, plan: str) -> list[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [
        columns
        for columns in exchange_inputs
        if re.search(rf"\b({column_pattern})#", columns)
    ]


def joins_on_binary_keys(plans_by_path: dict[str, str]) -> bool:
    plans = [plan for plan in plans_by_path.values() if "hash_key" in plan]
    return bool(plans) and all(re.search(r"unhex\(\w*hash_key", plan) for plan in plans)


def count_shuffled_rows(spark) -> int:
    """Return the total shuffle records written by all jobs in the current job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id"))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.fixture
def job_group(spark, request):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of each Parquet write, keyed by output path."""
    plans_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path, *args, **kwargs):
        plans_by_path[path] = get_formatted_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans_by_path


@pytest.fixture
def columns(monkeypatch):
    """Capture the column names of each Parquet write, keyed by output path."""
    columns_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_columns(writer, path, *args, **kwargs):
        columns_by_path[path] = writer._df.columns
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_columns)
    return columns_by_path


@pytest.fixture
def unruly(spark):
    """Return an out-of-order feed with bursts, duplicates, deletes, long gaps and one hot key."""
    rng, messages = random.Random(4), []
    for ref in [*BOOKING_REFS[:60] * 5, *[BOOKING_REFS[0]] * 60]:
        second = rng.choice([10, 70_000, 300_000]) + rng.randrange(12) / 4
        upsert = put("bookings", second, book_ref=ref, total_amount=rng.randrange(2))
        messages.append(
            upsert if rng.random() < 0.8 else delete("bookings", second, book_ref=ref)
        )
    feed_df = feed(spark, messages)
    return materialize(feed_df.union(feed_df.filter("seq % 7 = 0")))


@pytest.fixture(scope="module")
def journey(spark, tmp_path_factory):
    """Return a vault for the full model with one passenger on one flight."""
    vault = Vault(spark, str(tmp_path_factory.mktemp("journey")))
    load.merge_feed(vault, feed(spark, JOURNEY_MESSAGES))
    return vault


@pytest.fixture
def merged(spark, tmp_path):
    """Return a vault with many bookings, one of them updated by a second batch."""
    vault = Vault(spark, str(tmp_path / "merged"), BOOKINGS_MODEL)
    load.merge_feed(
        vault, feed(spark, [put("bookings", 10, book_ref=ref) for ref in BOOKING_REFS])
    )
    load.merge_feed(
        vault,
        feed(spark, [put("bookings", 20, book_ref=BOOKING_REFS[0])], len(BOOKING_REFS)),
    )
    return vault


def test_merge_shuffles_non_conflicting_changes_once_without_hash_keys(
    spark, tmp_path, written
):
    vault = Vault(spark, str(tmp_path), BOOKINGS_MODEL)
    load.merge_feed(vault, feed(spark, [put("bookings", 10)]))
    written.clear()
    load.merge_feed(vault, feed(spark, [put("bookings", 20)], 1))
    (plan,) = (plan for path, plan in written.items() if "/change_log/" in path)
    (shuffled_columns,) = find_shuffles_with_column("new", plan)
    assert "hash_key#" not in shuffled_columns and not find_shuffles_with_column(
        "action", plan
    )
    footers = (pq.read_metadata(file) for file in tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_stored_timeline_matches_reference_timeline(unruly):
    changes_df = materialize(read_changes(unruly, BOOKINGS_MODEL))
    stored_df = history.build_stored_timeline(changes_df)
    expected_df = history.timeline(changes_df)
    is_first = "load_date = min(load_date) OVER (PARTITION BY hash_key)"
    assert rows(stored_df, *expected_df.columns, "is_first") == rows(
        expected_df, "*", is_first
    )


def test_low_volume_keys_get_same_bitemporal_versions_with_less_shuffle(
    spark, unruly, job_group, monkeypatch
):
    changes_df = materialize(read_changes(unruly, BOOKINGS_MODEL))
    shuffled_before = count_shuffled_rows(spark)
    optimized_rows = rows(bitemporal.beliefs(changes_df, ScratchDir(spark)))
    shuffled_after = count_shuffled_rows(spark)
    monkeypatch.setattr(bitemporal, "FEW_CHANGES", 0)
    assert optimized_rows == rows(bitemporal.beliefs(changes_df, ScratchDir(spark)))
    assert (
        2 * (shuffled_after - shuffled_before)
        < count_shuffled_rows(spark) - shuffled_after
    )


def test_key_audit_does_not_copy_vault(spark, tmp_path, written):
    vault = Vault(spark, str(tmp_path), BOOKINGS_MODEL)
    load.merge_feed(
        vault, feed(spark, [put("bookings", 10, book_ref=ref) for ref in BOOKING_REFS])
    )
    written.clear()
    assert rows(audit.key_problems(vault)) == []
    assert sum(spark.read.parquet(path).count() for path in written) == 0


def test_erasure_shuffles_only_ticket_log_entries(spark, tmp_path, job_group):
    vault = Vault(spark, str(tmp_path), AIRLINE_MODEL.only("hub_bookings", "tickets"))
    upserts = [
        put("tickets", 10, passenger_id="P7"),
        *(put("bookings", 5, book_ref=r) for r in BOOKING_REFS),
    ]
    load.merge_feed(vault, feed(spark, upserts))
    shuffled_before = count_shuffled_rows(spark)
    erase_passengers(vault, make_df(spark, [("P7",)], "passenger_id string"))
    assert count_shuffled_rows(spark) - shuffled_before < len(BOOKING_REFS) / 2
    assert rows(vault["sat_tickets_passenger_id"], "passenger_id") == [(None,)]
    assert vault.timeline().count() == len(upserts)


def test_export_comparison_does_not_shuffle_hash_keys(spark, tmp_path, written):
    vault = Vault(spark, str(tmp_path / "vault"), BOOKINGS_MODEL)
    load.merge_feed(vault, feed(spark, [put("bookings", 10)]))
    export = Export(spark, write_export(tmp_path, bookings=[{}]), BOOKINGS_MODEL)
    written.clear()
    assert rows(repair.repair_from_export(vault, export, at(20))) == []
    (plan,) = written.values()
    assert find_shuffles_with_column(
        "key_text", plan
    ) and not find_shuffles_with_column("hash_key", plan)


def test_adjacent_version_merge_is_independent_of_hot_key_threshold(
    unruly, monkeypatch
):
    changes_df = materialize(read_changes(unruly, BOOKINGS_MODEL))
    columns = (
        "hash_key",
        "load_date",
        "load_end_date",
        "record",
        "1L AS version_count",
    )
    versions_df = materialize(
        history.build_stored_versions(changes_df).selectExpr(*columns)
    )
    assert rows(versions_df) == rows(history.build_versions(changes_df), *columns)
    merged_rows = rows(
        temporal.merge_adjacent_versions(versions_df, ["hash_key"], ["record"])
    )
    assert len(merged_rows) < versions_df.count()
    for limit in (0, 8):
        monkeypatch.setattr(temporal, "MAX_WINDOW_ROWS", limit)
        assert (
            rows(
                temporal.merge_adjacent_versions(versions_df, ["hash_key"], ["record"])
            )
            == merged_rows
        )


def test_chain_breaks_are_independent_of_hot_key_threshold(unruly, monkeypatch):
    chain_breaks = rows(monitor.find_chain_breaks(unruly, BOOKINGS_MODEL))
    assert chain_breaks
    for limit in (0, 8):
        monkeypatch.setattr(monitor, "MAX_WINDOW_ROWS", limit)
        assert rows(monitor.find_chain_breaks(unruly, BOOKINGS_MODEL)) == chain_breaks


@pytest.mark.parametrize("limit", [0, 8])
def test_load_and_merge_are_independent_of_time_slicing_threshold(
    spark, tmp_path, unruly, monkeypatch, limit
):
    monkeypatch.setattr(history, "MAX_UNSLICED_ROWS", limit)
    vault = Vault(spark, str(tmp_path), BOOKINGS_MODEL)
    for batch_index in (0, 1):
        load.merge_feed(vault, unruly.filter(f"seq % 2 = {batch_index}"))
    expected_df = history.timeline(read_changes(unruly, BOOKINGS_MODEL))
    is_first = "load_date = min(load_date) OVER (PARTITION BY hash_key)"
    assert rows(vault[CHANGE_LOG], *expected_df.columns, "is_first") == rows(
        expected_df, "*", is_first
    )


def test_listing_merged_vault_scans_one_satellite_for_rewritten_rows(
    spark, merged, job_group
):
    shuffled_before = count_shuffled_rows(spark)
    vault_rows = rows(merged.rows())
    assert count_shuffled_rows(spark) - shuffled_before < 2.5 * len(BOOKING_REFS)
    assert len(vault_rows) == 3 * len(BOOKING_REFS) + 2
    with merged.store.transaction():
        merged.store.compact("sat_bookings_book_date")
    assert rows(merged.rows()) == vault_rows


def test_bitemporal_write_adds_hash_keys_only_to_final_tables(
    spark, tmp_path, unruly, columns
):
    store = Store(spark, str(tmp_path))
    bitemporal.write_bitemporal_tables(
        read_changes(unruly, BOOKINGS_MODEL), BOOKINGS_MODEL, store
    )
    assert not any(
        "hash_key" in cols for path, cols in columns.items() if "/scratch-" in path
    )
    assert set(rows(store["beliefs_bookings"], "hash_key = md5(key_text)")) == {(True,)}


def test_reading_table_with_large_edits_does_not_shuffle_unchanged_rows(
    spark, merged, job_group, no_broadcasts, monkeypatch
):
    expected = rows(merged["sat_bookings_total_amount"])
    monkeypatch.setattr("skyledger.sources.store.SMALL_EDIT_BYTES", 0)
    shuffled_before = count_shuffled_rows(spark)
    assert rows(merged["sat_bookings_total_amount"]) == expected
    assert count_shuffled_rows(spark) - shuffled_before < len(BOOKING_REFS) / 10


def test_binary_and_hex_key_joins_produce_same_versions(merged):
    other_columns = "* EXCEPT (hash_key)"
    hex_df = merged.version_spans()
    binary_df = merged.packed().version_spans()
    assert rows(binary_df, "hash_key", other_columns) == rows(
        hex_df, "unhex(hash_key)", other_columns
    )


def test_mart_refresh_joins_on_binary_keys(spark, tmp_path, journey, written):
    marts = Store(spark, str(tmp_path))
    refresh.refresh_marts(journey, marts, at(20))
    assert joins_on_binary_keys(written)
    assert rows(marts["frequent_flyers"], "passenger_id", "purchase_sum") == [
        ("P1", 10)
    ]
    assert rows(marts["pair_traffic"], "airport_code", "passengers_out") == [("AAA", 1)]


def test_load_does_not_stage_or_shuffle_hash_keys(
    spark, tmp_path, unruly, written, columns
):
    unruly.write.parquet(str(tmp_path / "feed"))
    load.load_feed(
        spark, str(tmp_path / "feed"), str(tmp_path / "vault"), BOOKINGS_MODEL
    )
    assert not any(
        "hash_key" in cols for path, cols in columns.items() if "/scratch-" in path
    )
    assert not find_shuffles_with_column("hash_key", "".join(written.values()))


def test_large_batch_reads_adjacent_log_entries_without_shuffling_hash_keys(
    spark, journey, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    upserts = [put("bookings", 20, book_ref=ref) for ref in ("B1", *BOOKING_REFS)]
    periods = log.affected_periods(
        read_changes(feed(spark, upserts), AIRLINE_MODEL), "second"
    )
    (adjacent_df,) = log.read_adjacent_entries(journey, periods)
    assert not find_shuffles_with_column("hash_key", get_formatted_plan(adjacent_df))
    assert rows(adjacent_df, "key_text", "load_date") == [("B1    ", at(10))]


def test_bulk_lookup_does_not_shuffle_keys_per_table(
    spark, journey, written, no_broadcasts, monkeypatch
):
    keys = [("bookings", ref) for ref in ("B1    ", *BOOKING_REFS)]
    keys_df = make_df(spark, keys, "source_table string, key_text string")
    expected = rows(key_history(journey, keys_df))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    written.clear()
    assert rows(key_history(journey, keys_df)) == expected
    assert not find_shuffles_with_column(r"\w*hash_key", "".join(written.values()))


def test_load_and_merge_each_count_changes_once(spark, tmp_path, written):
    vault = Vault(spark, str(tmp_path), BOOKINGS_MODEL)
    for seq in (0, 2):
        written.clear()
        load.merge_feed(vault, feed(spark, [put("bookings", 10)] * 2, seq))
        assert (
            sum(
                bool(find_shuffles_with_column("_counted_hash", plan))
                for plan in written.values()
            )
            == 1
        )
    assert rows(vault.changes(), "seq", "counts") == [(n, n == 3) for n in range(4)]


def test_restore_joins_satellites_on_binary_keys(tmp_path, journey, written):
    outcomes_df = restore(journey, str(tmp_path), at(20))
    assert joins_on_binary_keys(written)
    assert rows(outcomes_df, "outcome") == [("restored",)] * len(JOURNEY_MESSAGES)


def test_large_batch_joins_stored_rows_without_shuffling_anchor_column(
    spark, tmp_path, written, no_broadcasts, monkeypatch
):
    store = Store(spark, str(tmp_path))
    totals.update_pair_traffic(store, feed(spark, JOURNEY_MESSAGES))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    written.clear()
    boarding_pass = {"ticket_no": "T2", "boarding_no": 2}
    batch = [
        put("ticket_flights", 20, ticket_no="T2"),
        put("boarding_passes", 20, **boarding_pass),
    ]
    totals.update_pair_traffic(store, feed(spark, [*batch, delete("flights", 5)], 100))
    assert not find_shuffles_with_column("anchor", next(iter(written.values())))
    assert rows(store["pair_traffic"], "flights_out", "passengers_out") == [(1, 2)]


def test_building_vault_for_selected_tables_does_not_stage_hash_keys(
    spark, tmp_path, unruly, columns
):
    unruly.write.parquet(feed_path(str(tmp_path)))
    build_vault_from_feed(spark, str(tmp_path), "bookings")
    assert not any(
        "hash_key" in cols for path, cols in columns.items() if "/vault/" not in path
    )


def test_bridge_joins_on_binary_keys_and_returns_hex_keys(journey):
    bridge_df = derived.journey_bridge(journey)
    assert joins_on_binary_keys({"bridge": get_formatted_plan(bridge_df)})
    ticket_no = "T1".ljust(13)
    keys = (f"{ticket_no},1", ticket_no, "B1    ", "1", "AAA", "BBB", f"{ticket_no},1")
    assert rows(bridge_df) == [tuple(map(md5, keys))]


def test_lookup_join_shuffles_only_input_columns(spark, no_broadcasts):
    facts_df = make_df(spark, [(1, "a"), (2, "b"), (3, None)], "fact int, key string")
    lookup_df = make_df(spark, [("a", 7), (None, 8)], "key string, value int")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], "left")
    assert [
        cols.count("#")
        for cols in find_shuffles_with_column(
            "fact|value", get_formatted_plan(joined_df)
        )
    ] == [2, 2]
    assert set(rows(joined_df)) == {("a", 1, 7), ("b", 2, None), (None, 3, None)}


def test_sorted_hash_keys_compress_below_raw_digest_size(spark, tmp_path):
    keys_df = spark.range(0, 100_000, 1, 1).selectExpr("md5(string(id)) AS hash_key")
    write_folder(keys_df.sortWithinPartitions("hash_key"), str(tmp_path / "keys"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 16 * 100_000
    )


def test_satellite_file_is_sorted_by_hash_key(spark, tmp_path, unruly):
    load.merge_feed(Vault(spark, str(tmp_path), BOOKINGS_MODEL), unruly)
    (file,) = (tmp_path / "sat_bookings_total_amount").rglob("*.parquet")
    keys = pq.ParquetFile(file).read().column(0).to_pylist()
    assert len(keys) > len(set(keys)) and keys == sorted(keys)
