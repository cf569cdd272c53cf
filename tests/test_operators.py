"""Test the skew-resistant operators against naive reference implementations."""

import random
import statistics
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.operators import ordered, temporal
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import with_lag_lead, with_running_aggregate
from skyledger.operators.ranking import exact_median, with_rank
from tests.support import at, final_plan, make_df, sort_rows, rows

VERSION_COUNTS_BY_KEY = {"hot": 900, "pair": 2, "lone": 1}
BURST_OFFSETS = [*range(0, 200_000, 9000), 65_530, 10**6, 10**11]


@pytest.fixture
def points(spark):
    rng = random.Random(1)
    data = [
        (key, position, rng.choice([None, *range(-5, 20)]))
        for key, count in VERSION_COUNTS_BY_KEY.items()
        for position in rng.sample(range(-500, 500), count)
    ]
    return make_df(spark, data, "key string, position int, value int")


def random_versions(seed, counts_by_key=VERSION_COUNTS_BY_KEY):
    """Generate version histories with bursts, long gaps, deletes and low-cardinality values."""
    rng = random.Random(seed)
    versions = []
    for key, count in counts_by_key.items():
        times = sorted(
            {rng.choice(BURST_OFFSETS) + rng.randrange(40) for _ in range(count)}
        )
        for start, end in pairwise([*times, None]):
            if rng.random() < 0.9:
                versions.append(
                    (key, at(start), at(end), rng.choice([None, 1, 1, 1, 1, 1, 1]))
                )
    return versions


def make_versions_df(spark, versions, value_col="value"):
    schema = (
        f"key string, load_date timestamp, load_end_date timestamp, {value_col} int"
    )
    return make_df(spark, versions, schema)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_lag_lead_matches_window_functions(points, width):
    result_df = with_lag_lead(
        points,
        ["key"],
        ["position"],
        f"floor(position / {width})",
        {"a": "value"},
        {"b": "value"},
    )
    window = "OVER (PARTITION BY key ORDER BY position)"
    assert rows(result_df) == rows(
        points, "*", f"lag(value) {window}", f"lead(value) {window}"
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
@pytest.mark.parametrize(("aggregate", "empty"), [("sum", "0"), ("max", "NULL")])
def test_running_aggregate_matches_window_functions(points, width, aggregate, empty):
    bucket_expr = f"floor(position / {width})"
    result_df = with_running_aggregate(
        points, ["key"], ["position DESC"], bucket_expr, aggregate, "value"
    )
    preceding_frame = (
        "ORDER BY position DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert rows(result_df) == rows(
        points,
        "*",
        f"coalesce({aggregate}(value) OVER (PARTITION BY key {preceding_frame}), {empty})",
        f"{aggregate}(value) OVER (PARTITION BY key)",
    )


def test_ties_share_a_rank(points):
    non_null_df = points.filter("value IS NOT NULL").select("value")
    values = [value for value, in rows(non_null_df)]
    expected = [
        (value, sum(other > value for other in values), len(values)) for value in values
    ]
    assert rows(with_rank(non_null_df, "value", slice_width=4)) == expected


def test_medians_are_exact(spark):
    groups = {
        "odd": [5, -1, 9],
        "even": [1, 2, 30, 40],
        "ties": [7, 7, 7, 8],
        "one": [3],
    }
    data = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        make_df(spark, data, "key string, value int"), ["key"], "value", 4
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_as_of_join_returns_version_valid_at_each_timestamp(spark):
    versions = random_versions(1)
    times = {at(-5), at(10**8), *(version[1] for version in random_versions(2))}
    probes = [
        (key, time) for key in (*VERSION_COUNTS_BY_KEY, "unknown") for time in times
    ]
    versions_df = make_versions_df(spark, versions).selectExpr(
        "* EXCEPT (value)", "load_date AS started"
    )

    def find_version_start(key, time):
        matches = (
            s
            for k, s, e, _ in versions
            if k == key and s <= time and (e is None or time < e)
        )
        return next(matches, None)

    probes_df = make_df(spark, probes, "key string, time timestamp")
    joined_df = temporal.as_of_join(probes_df, "time", versions_df, ["key"])
    assert rows(joined_df) == sort_rows(
        (key, time, find_version_start(key, time)) for key, time in probes
    )


def test_overlap_join_finds_each_overlap_once(spark):
    left = random_versions(3, {"hot": 9, "pair": 300, "lone": 1})
    right = random_versions(4)
    expected = []
    for key, start, end, value in left:
        for right_key, right_start, right_end, right_value in right:
            overlap_end = min(filter(None, (end, right_end)), default=None)
            if key == right_key and (
                not overlap_end or max(start, right_start) < overlap_end
            ):
                expected.append(
                    (key, max(start, right_start), overlap_end, value, right_value)
                )
    input_dfs = make_versions_df(spark, left), make_versions_df(spark, right, "other")
    assert rows(temporal.overlap_join(*input_dfs, ["key"])) == sort_rows(expected)


def test_merge_adjacent_versions_spans_buckets_and_is_idempotent(spark):
    versions = random_versions(5)
    versions += [("flat", at(n * 9000), at(n * 9000 + 9000), 1) for n in range(50)]
    expected = []
    for key, key_versions in groupby(versions, lambda version: version[0]):
        runs = []
        for _, start, end, value in key_versions:
            if runs and runs[-1][2:4] == (start, value):
                runs[-1] = (key, runs[-1][1], end, value, runs[-1][4] + 1)
            else:
                runs.append((key, start, end, value, 1))
        expected += runs
    versions_df = make_versions_df(spark, versions).selectExpr(
        "*", "1L AS version_count"
    )
    merged_df = temporal.merge_adjacent_versions(versions_df, ["key"], ["value"])
    assert rows(merged_df) == sort_rows(expected)
    assert rows(
        temporal.merge_adjacent_versions(merged_df, ["key"], ["value"])
    ) == sort_rows(expected)


def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    counts_df = facts_df.groupBy("key").agg(F.count("*"))
    assert "skew=true" in final_plan(lookup_join(facts_df, counts_df, ["key"]))


def test_hot_key_burst_is_range_partitioned_by_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    burst_df = session.range(8000).selectExpr("'hot' AS key", "0 AS time", "id")
    sizes = rows(
        ordered._with_range_id(burst_df, ["key", "time", "id"])
        .groupBy("_range")
        .count()
    )
    assert len(sizes) == 8 and max(size for _, size in sizes) < 2000
    lag_lead_cols = ({"before": "id"}, {"after": "id"})
    lag_lead_df = with_lag_lead(burst_df, ["key"], ["time", "id"], None, *lag_lead_cols)
    ids = [None, *range(8000), None]
    assert rows(lag_lead_df, "id", "before", "after") == list(
        zip(ids[1:], ids, ids[2:])
    )
    running_sum_df = with_running_aggregate(
        burst_df, ["key"], ["time", "id"], None, "sum", "id"
    )
    assert rows(running_sum_df, "id", "preceding") == [
        (n, n * (n - 1) // 2) for n in range(8000)
    ]
