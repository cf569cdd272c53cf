import random
from collections import Counter

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc import monitor
from skyledger.cdc.decode import read_changes
from skyledger.cdc.queries import approx_delivery_lag, approx_hot_keys
from skyledger.sources.tables import FEED_SCHEMA
from tests.support import (
    at,
    delete,
    feed,
    make_df,
    image,
    message,
    put,
    rows,
    write_rows,
)


def test_chain_breaks_detect_lost_messages(spark):
    def make_update(second, old_amount, new_amount):
        images = (
            image("bookings", total_amount=amount)
            for amount in (old_amount, new_amount)
        )
        return message("bookings", second * 1000, *images)

    messages = [
        put("bookings", 100, total_amount=1),
        put("bookings", 100, total_amount=1),
        make_update(200, 1.0, 2),
        make_update(300, 9, 3),
        make_update(400, "3", 4),
        put("bookings", 500, total_amount=5),
        delete("bookings", 600, total_amount=5),
        make_update(700, 5, 6),
    ]
    breaks = monitor.find_chain_breaks(feed(spark, messages), AIRLINE_MODEL)
    assert rows(breaks, "seq", "problem") == [
        (3, "before_differs"),
        (4, "before_differs"),
        (5, "already_live"),
        (7, "not_live"),
    ]


def test_changes_with_same_arrival_time_are_not_late_relative_to_each_other(spark):
    arrivals = [(0, 100, 50), (1, 100, 40), (2, 9000, 45), (2, 9000, 45), (3, 9001, 50)]
    deliveries = [
        (seq, "t", at(arrival_time), None, put("bookings", event_time))
        for seq, arrival_time, event_time in arrivals
    ]
    changes = read_changes(
        make_df(spark, deliveries, FEED_SCHEMA), AIRLINE_MODEL.only("hub_bookings")
    )
    assert rows(monitor.find_late_changes(changes), "seq", "behind_ms") == [(2, 5000)]


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(1)
    lags = sorted([-5] + [int(rng.expovariate(0.01)) for _ in range(4000)])
    deliveries = [
        (n, "t", at(10 + lag), None, put("seats", 10)) for n, lag in enumerate(lags)
    ]
    duplicates_and_tombstone = [deliveries[-1]] * 500 + [(-1, "t", at(0), None, None)]
    write_rows(
        tmp_path / "change_feed.parquet",
        deliveries + duplicates_and_tombstone,
        FEED_SCHEMA,
    )

    [(_, _, count, max_lag_ms, *estimates)] = rows(
        approx_delivery_lag(spark, str(tmp_path))
    )
    assert (count, max_lag_ms) == (len(lags), 1000 * lags[-1])
    for quantile, estimate in zip((0.5, 0.99), estimates):
        assert (
            estimate / 1000
            in lags[int((quantile - 0.005) * count) : int((quantile + 0.005) * count)]
        )


def test_approx_hot_keys_match_exact_counts(spark, tmp_path):
    keys = (
        [("a", "hot")] * 3000
        + [("b", "hot")] * 100
        + [("a", "")] * 150
        + [("a", "warm")] * 40
    )
    keys += [("a", str(number)) for number in range(10_000 - len(keys))]
    expected = sorted(
        (*key, count) for key, count in Counter(keys).items() if count >= 100
    )
    keys += [("a", None)] * 5000
    random.Random(1).shuffle(keys)
    deliveries = [(0, topic, at(0), key, None) for topic, key in keys]
    for part in range(4):
        path = tmp_path / "change_feed.parquet" / f"{part}.parquet"
        write_rows(path, deliveries[part::4], FEED_SCHEMA)
    assert rows(approx_hot_keys(spark, str(tmp_path))) == expected
