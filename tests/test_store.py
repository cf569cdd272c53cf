import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from skyledger.operators import joins
from skyledger.sources import store as store_module
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.scratch import ScratchDir, get_shared_folder
from skyledger.sources.store import DELETED_COLUMN, Store, WriteConflict, write_table
from tests.support import at, make_df, rows

SCHEMA = "id int, value int"


def test_readers_have_snapshot_isolation(spark, tmp_path):
    first_df = write_table(make_df(spark, [(1, 1)], SCHEMA), str(tmp_path), "t")
    second_df = write_table(make_df(spark, [(2, 2)], SCHEMA), str(tmp_path), "t")
    assert (rows(first_df), rows(second_df)) == ([(1, 1)], [(2, 2)])
    assert Store(spark, str(tmp_path)).unused_folders() == []
    assert len(Store(spark, str(tmp_path)).unused_folders(recent_commits=1)) == 1


def test_failed_transaction_rolls_back_all_tables(spark, tmp_path):
    write_table(make_df(spark, [(1, 1)], SCHEMA), str(tmp_path), "a")
    store = Store(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.replace("a", make_df(spark, [], SCHEMA))
        store.replace("b", make_df(spark, [], SCHEMA))
        raise ZeroDivisionError
    for snapshot in (store, Store(spark, str(tmp_path))):
        assert (snapshot.names, rows(snapshot["a"])) == (["a"], [(1, 1)])


def test_stale_writer_can_only_commit_non_conflicting_tables(spark, tmp_path):
    write_table(make_df(spark, [], SCHEMA), str(tmp_path), "other")
    stale_store = Store(spark, str(tmp_path))
    write_table(make_df(spark, [(1, 1)], SCHEMA), str(tmp_path), "t")
    with pytest.raises(WriteConflict), stale_store.transaction():
        stale_store.replace("t", make_df(spark, [], SCHEMA))
    with stale_store.transaction():
        stale_store.replace("other", make_df(spark, [(2, 2)], SCHEMA))
    store = Store(spark, str(tmp_path))
    assert (rows(store["t"]), rows(store["other"])) == ([(1, 1)], [(2, 2)])


@pytest.mark.parametrize("stored_rows", [5, 30_000])
def test_upserts_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, stored_rows
):
    monkeypatch.setattr(store_module, "MAX_EDIT_LAYERS", 2)
    rng = random.Random(1)
    expected = {key: rng.randrange(10**6) for key in range(stored_rows)}
    write_table(make_df(spark, expected.items(), SCHEMA), str(tmp_path), "t")
    for step in range(6):
        edits = [(key, step, rng.random() < 0.4) for key in rng.sample(range(8), 4)]
        store = Store(spark, str(tmp_path))
        with store.transaction():
            store.upsert(
                "t",
                make_df(spark, edits, f"{SCHEMA}, {DELETED_COLUMN} boolean"),
                ["id"],
            )
        for key, value, is_deleted in edits:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert rows(store["t"]) == sorted(expected.items())
    assert store.version == 7


def test_replace_partitions_clears_empty_partitions_and_preserves_others(
    spark, tmp_path
):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    store = Store(spark, str(tmp_path))
    steps = [
        (
            [(day1, 1), (day2, 2), (day3, 3)],
            [day1, day2, day3],
            [(day1, 1), (day2, 2), (day3, 3)],
        ),
        ([(day2, 20)], [day2, day3], [(day1, 1), (day2, 20)]),
        ([], [day1, day2], []),
    ]
    for new_rows, days, expected in steps:
        with store.transaction():
            store.replace_partitions(
                "t", make_df(spark, new_rows, "day date, n int"), "day", days
            )
        assert rows(store["t"]) == expected


def test_unused_folders_excludes_live_and_uncommitted_layers(spark, tmp_path):
    def write_value(name, value):
        return write_table(make_df(spark, [(1, value)], SCHEMA), str(tmp_path), name)

    superseded_layer = Path(write_value("t", 1).inputFiles()[0]).parent.name
    stale_store = Store(spark, str(tmp_path))
    write_value("t", 2)
    concurrent_store = Store(spark, str(tmp_path))
    with concurrent_store.transaction():
        for name in ("t", "new"):
            concurrent_store.replace(name, make_df(spark, [(1, 3)], SCHEMA))
        write_value("other", 1)
        write_value("another", 1)
        assert stale_store.unused_folders(recent_commits=1) == [
            f"{tmp_path}/t/{superseded_layer}"
        ]


def test_store_deletes_only_its_own_superseded_layers(spark, tmp_path):
    write_table(make_df(spark, [(1, 1)], SCHEMA), str(tmp_path), "t")
    store = Store(spark, str(tmp_path))
    for value in (2, 3):
        with store.transaction():
            store.replace("t", make_df(spark, [(1, value)], SCHEMA))
    [other_writer_folder] = store.discard_own_unused(["t"])
    assert rows(spark.read.parquet(other_writer_folder)) == [(1, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "t")), "value") == [(1,), (3,)]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_filtered_read_reflects_updates_to_filter_column(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    store = Store(spark, str(tmp_path))
    with store.transaction():
        for edits in ([(1, 7), (2, 7), (3, 0)], [(2, 0), (3, 7)]):
            store.upsert("t", make_df(spark, edits, SCHEMA), ["id"])
    value_filter = joins.KeyFilter(make_df(spark, [(7,)], "value int"), at_most=1)
    assert rows(store.read("t", value_filter)) == [(1, 7), (3, 7)]


def test_default_session_writes_timestamp_statistics_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    session = spark.newSession()
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    stored_df = write_table(
        make_df(session, [(at(5),)], "time timestamp").coalesce(1), str(tmp_path), "t"
    )
    column = pq.read_metadata(stored_df.inputFiles()[0]).row_group(0).column(0)
    assert column.statistics.min == at(5)
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_scratch_dir_is_created_in_shared_folder_and_deletes_only_itself(
    spark, tmp_path
):
    with ScratchDir(spark) as scratch:
        folder = Path(scratch.path("x")).parent
        assert rows(scratch.keep(spark.range(1))) == [(0,)]
    assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert folder.parent.exists() and not folder.exists()
    HadoopFileSystem(spark, str(tmp_path)).remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
