"""Properties of the physical plans that small inputs wouldn't otherwise reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skyledger import catalog
from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.inputs import read_input_changes, build_vault_from_feed
from skyledger.marts import pairs, refresh
from skyledger.operators import joins
from skyledger.sources.store import Store, write_table
from skyledger.sources.tables import feed_path
from skyledger.vault import load
from skyledger.vault.bucketed import BucketedVault, write_bucketed
from skyledger.vault.history import build_versions
from tests.support import at, final_plan, rows

JOIN_QUERIES = (
    "airport_traffic",
    "airport_pairs",
    "airport_daily_trend",
    "boarding_conflicts",
    "booking_curve",
    "check_orphans",
    "earliest_arrivals",
    "frequent_flyers",
    "pair_traffic_restatement",
    "pair_traffic_unaligned",
    "segment_timeline",
    "ticket_booking_as_of",
)


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def strict(spark):
    """Return a session with automatic broadcast joins disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def written(strict, monkeypatch):
    """Capture the formatted plan of every Parquet write in the `strict` session."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if writer._df.sparkSession is strict:
            execution = writer._df._jdf.queryExecution()
            plans.append(
                strict._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def shuffled_columns(plans: list[str]) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_queries_use_equi_joins_and_no_python_udfs(strict, written, folder, name):
    plan = final_plan(catalog.queries()[name](strict, folder)) + "".join(written)
    assert "Join" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    "name", ["spend_percent_rank", "route_punctuality", "tier_migration"]
)
def test_exact_ranks_avoid_single_partition_shuffle(spark, folder, name):
    assert "SinglePartition" not in final_plan(catalog.queries()[name](spark, folder))


def test_history_parses_json_once_and_never_partitions_windows_by_key_alone(
    spark, folder
):
    plan = final_plan(
        build_versions(
            read_input_changes(spark, folder, AIRLINE_MODEL.only("bookings"))
        )
    )
    assert plan.count("from_json(") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffle_keys) == 3
    assert all(len(keys.split(", ")) == 3 for keys in shuffle_keys)


def test_decoder_codegen_stays_under_jit_method_size_limit(strict, folder):
    changes_df = read_input_changes(strict, folder, AIRLINE_MODEL)
    strict.conf.set("spark.sql.adaptive.enabled", "false")
    stages = changes_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        0
        < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8000
    )


def test_daily_mart_pushes_filters_down_to_scan(spark, folder):
    vault = build_vault_from_feed(spark, folder, *pairs.VAULT_TABLES)
    flights_df = pairs.filter_by_arrival_date(
        vault.current("flights", "actual_arrival"), at(0).date()
    )
    scan = flights_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert (
        "IsNull(load_end_date)" in pushed_filters
        and "LessThan(actual_arrival" in pushed_filters
    )


def test_rebuild_shuffles_wide_rows_only_for_change_log_and_does_not_cache(
    strict, written, folder, tmp_path
):
    load.load_feed(
        strict, feed_path(folder), str(tmp_path), AIRLINE_MODEL.only("bookings")
    )
    plans = "".join(written)
    wide_shuffle_counts = [
        sum("record#" in columns for columns in shuffled_columns([plan]))
        for plan in written
    ]
    # Overruled changes shuffle for a join and a distinct. The change log shuffles to count
    # conflicting changes and to compute validity dates for all changes.
    assert sorted(filter(None, wide_shuffle_counts)) == [2, 2]
    assert "InMemoryRelation" not in plans and plans.count("from_json(") == 1
    assert re.search(
        r"rangepartitioning\(source_table#[^,]+, md5\([^,]+, slice#", plans
    )


def test_daily_mart_scans_arrivals_once_and_prunes_before_shuffle(
    strict, written, folder, tmp_path
):
    vault = build_vault_from_feed(strict, folder, *pairs.VAULT_TABLES)
    written.clear()
    refresh.load_previous_day(vault, str(tmp_path), EXPORT_TIMESTAMP)
    flights_plan, segments_plan, mart_plan = written
    assert "".join(written).count("/sat_flights_actual_arrival/") == 1
    assert shuffled_columns([flights_plan, segments_plan]) == []
    assert len(re.findall("BroadcastHashJoin LeftSemi", segments_plan + mart_plan)) == 4
    assert not any(
        "segment_hash_key" in columns for columns in shuffled_columns([mart_plan])
    )


def test_bucketed_vault_joins_entity_tables_without_shuffle(strict, folder, tmp_path):
    vault = build_vault_from_feed(strict, folder, "tickets")
    path = str(tmp_path / "copy")
    write_bucketed(vault, path, buckets=4)
    for table in strict.catalog.listTables(pattern="*_tickets_*"):
        strict.sql(f"DROP TABLE {table.name}")
    bucketed_vault = BucketedVault(strict, path, vault.model)
    for read in (
        lambda v: v.current("tickets"),
        lambda v: v.as_of("tickets", EXPORT_TIMESTAMP),
    ):
        plan = final_plan(read(bucketed_vault))
        assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
        assert rows(read(bucketed_vault)) == rows(read(vault))
    with pytest.raises(FileExistsError):
        write_bucketed(vault, path)


def test_key_filter_broadcasts_bloom_filter_above_key_limit(
    strict, tmp_path, monkeypatch
):
    write_table(strict.range(100), str(tmp_path), "t")
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    store = Store(strict, str(tmp_path))
    at_limit_plan, over_limit_plan = (
        final_plan(store.read("t", joins.KeyFilter(strict.range(n), n)))
        for n in (10, 11)
    )
    assert re.findall(
        r"BroadcastHashJoin .*\[(\w+)#\d+L\], LeftSemi", at_limit_plan
    ) == ["id"]
    assert re.findall(
        r"BroadcastHashJoin .*\[(\w+)#\d+L\], LeftSemi", over_limit_plan
    ) == ["_word"]
