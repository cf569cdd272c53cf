"""Test the marts on small airline datasets against hand-calculated results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.snapshot import export_to_messages
from skyledger.marts import dashboards, flyers, pairs, queries, refresh
from skyledger.plans.queries import dashboard_datasets
from skyledger.plans.warehouse import run_daily_load
from skyledger.sources.jdbc import jdbc_sink
from skyledger.sources.store import Store
from skyledger.sources.tables import Export, feed_path
from skyledger.vault import load
from tests.support import at, feed, make_df, put, rows, write_export

ARRIVAL = datetime.fromisoformat("2024-06-22T19:10:25-07:00")
ROUTES = [
    ("MSK", "SPB"),
    ("MSK", "IST"),
    ("SPB", "KZN"),
    ("KZN", "IST"),
    ("IST", "SPB"),
]

# (passenger, flight, amount) for 15 tickets, each with one segment and a boarding pass.
SALES = [
    (1, 1, 100),
    (2, 1, 200),
    (3, 1, 1000),
    (4, 2, 300),
    (5, 2, 432),
    (2, 2, 625),
    (6, 3, 2345),
    (7, 4, 234),
    (8, 4, 134),
    (9, 4, 75),
    (10, 4, 134),
    (1, 5, 363),
    (2, 5, 534),
    (5, 5, 764),
    (7, 5, 632),
]


def flight(flight_id, origin, destination, arrival):
    route = {"departure_airport": origin, "arrival_airport": destination}
    return {"flight_id": flight_id, "actual_arrival": arrival, **route}


@pytest.fixture(scope="module")
def airline(spark, tmp_path_factory):
    """Write SALES as an export and an equivalent CDC insert feed, and return their directory."""
    ticket_sales = [(f"ticket_{n}", n, *sale) for n, sale in enumerate(SALES, start=1)]
    export_dir = write_export(
        tmp_path_factory.mktemp("airline"),
        airports=[
            {"airport_code": code} for code in ("MSK", "SPB", "IST", "KZN", "ZZZ")
        ],
        flights=[flight(n, *route, ARRIVAL) for n, route in enumerate(ROUTES, start=1)],
        tickets=[
            {"ticket_no": t, "passenger_id": f"pas_{p}"}
            for t, _, p, _, _ in ticket_sales
        ],
        ticket_flights=[
            {"ticket_no": t, "flight_id": f, "amount": a}
            for t, _, _, f, a in ticket_sales
        ],
        boarding_passes=[
            {"ticket_no": t, "flight_id": f, "boarding_no": n}
            for t, n, _, f, _ in ticket_sales
        ],
    )
    export_to_messages(Export(spark, export_dir), ARRIVAL).write.parquet(
        feed_path(export_dir)
    )
    return export_dir


@pytest.fixture(scope="module")
def warehouse(spark, airline, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    return run_daily_load(spark, feed_path(airline), path, datetime(2024, 6, 24))


def test_airport_traffic(spark, airline):
    queries.airport_traffic(spark, airline)
    assert rows(spark.sql("SELECT * FROM airport_traffic")) == [
        ("IST", 1, 4, 2, 7),
        ("KZN", 1, 4, 1, 1),
        ("MSK", 2, 6, 0, 0),
        ("SPB", 1, 1, 2, 7),
        ("ZZZ", 0, 0, 0, 0),
    ]


def test_hash_keys(warehouse):
    hash_keys = set(rows(warehouse.vault.rows(), "vault_table", "hash_key"))
    assert hash_keys >= {
        ("hub_airports_data", "389dae31a38c484ca612d5aea2632097"),
        ("hub_flights", "c4ca4238a0b923820dcc509a6f75849b"),
        ("hub_tickets", "89ec463476f091aa909974db0882604c"),
        ("hub_boarding_passes", "f51741ac12bb103a9a95f744a76360ec"),
        ("link_flights_airport_data_departure", "e482a680ab64587e53f702a94e0e1354"),
        ("link_flights_ticket_flights", "4dedcbe81eced9943a938aa2de4abb3e"),
        ("link_ticket_flights_boarding_passes", "30a4299f78692072992d46aeebc3d5a3"),
    }


def test_frequent_flyers(warehouse):
    mart_df = warehouse.marts["frequent_flyers"]
    assert set(rows(mart_df, "created_at")) == {(datetime(2024, 6, 24),)}
    assert rows(mart_df.drop("created_at", "passenger_name")) == [
        ("pas_1", 2, 463, "IST", "SPB", "50+"),
        ("pas_10", 1, 134, "KZN", "IST", "50+"),
        ("pas_2", 3, 1359, "MSK", "SPB", "25"),
        ("pas_3", 1, 1000, "MSK", "SPB", "50"),
        ("pas_4", 1, 300, "MSK", "IST", "50+"),
        ("pas_5", 2, 1196, "IST", "IST", "25"),
        ("pas_6", 1, 2345, "SPB", "KZN", "5"),
        ("pas_7", 2, 866, "IST", "IST", "50"),
        ("pas_8", 1, 134, "KZN", "IST", "50+"),
        ("pas_9", 1, 75, "KZN", "IST", "50+"),
    ]


def test_pair_traffic_uses_utc_dates(warehouse):
    day = date(2024, 6, 23)
    assert rows(warehouse.marts["pair_traffic"].drop("created_at")) == [
        (day, "IST", "KZN", 1, 0, 4, 0),
        (day, "IST", "MSK", 1, 0, 3, 0),
        (day, "IST", "SPB", 0, 1, 0, 4),
        (day, "KZN", "SPB", 1, 0, 1, 0),
        (day, "MSK", "SPB", 0, 1, 0, 3),
    ]


def test_vault_and_marts_can_be_queried_together(spark, warehouse):
    warehouse.publish()
    assert rows(dashboards.query_airport_overview(spark).drop("city")) == [
        ("IST", 4, 7, 3, 0, 2525),
        ("KZN", 4, 1, 3, 0, 343),
        ("MSK", 6, 0, 3, 0, 2659),
        ("SPB", 1, 7, 1, 1, 2345),
        ("ZZZ", 0, 0, 0, 0, 0),
    ]


def test_deliver_overwrites_every_table_in_its_target_schema(warehouse, monkeypatch):
    jdbc_calls = {}

    def fake_jdbc(_writer, url, table, mode, properties):
        jdbc_calls[table] = (url, mode, properties["truncate"])

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    warehouse.deliver(jdbc_sink("jdbc:none", "vault"), jdbc_sink("jdbc:none", "marts"))
    tables = [f"vault.{name}" for name in AIRLINE_MODEL.table_names]
    tables += ["marts.frequent_flyers", "marts.pair_traffic"]
    assert jdbc_calls == dict.fromkeys(tables, ("jdbc:none", "overwrite", "true"))


def test_chart_totals_reconcile_with_marts(spark, airline):
    charts_df = dashboard_datasets(spark, airline)
    totals = rows(
        charts_df.groupBy("dashboard", "measure", "chart").sum("value").drop("chart")
    )
    total_spend = sum(amount for _, _, amount in SALES)
    assert totals == sorted(
        3
        * [
            ("airport_traffic", "flights", 5),
            ("airport_traffic", "passengers", 15),
            ("frequent_flyers", "passengers", 10),
            ("frequent_flyers", "segments", 15),
            ("frequent_flyers", "spend", total_spend),
        ]
    )
    assert ("frequent_flyers", "spend_tier", "25", "spend", 1359 + 1196) in rows(
        charts_df
    )


def test_passenger_on_tier_boundary_gets_higher_tier(spark):
    ranked_df = flyers.with_spend_rank(spark.range(21).selectExpr("id * 300 AS spend"))
    tier_sizes = dict(rows(ranked_df.groupBy("customer_group").count()))
    assert tier_sizes == {"5": 2, "10": 1, "25": 3, "50": 5, "50+": 10}
    single_row_df = flyers.with_spend_rank(spark.range(1).toDF("spend"))
    assert rows(single_row_df) == [(0, 1, 0.0, "5")]


def test_name_variants_rank_separately_by_unrounded_spend_but_share_top_airports(spark):
    segments_df = make_df(
        spark,
        [
            ("P", "Ann", Decimal("10.50"), "BBB", "CCC"),
            ("P", "ANN", Decimal("10.51"), "BBB", "AAA"),
            ("P", "ann", Decimal("-0.50"), "AAA", "DDD"),
        ],
        "passenger_id string, passenger_name string, amount decimal(10,2), "
        "departure_airport string, arrival_airport string",
    )
    assert rows(flyers.frequent_flyers(segments_df)) == [
        ("P", "ANN", 1, 11, "BBB", "AAA", "5"),
        ("P", "Ann", 1, 11, "BBB", "AAA", "50"),
        ("P", "ann", 1, -1, "BBB", "AAA", "50+"),
    ]


@pytest.fixture
def shuttle(tmp_path):
    """Write an export of A-B and B-A flights over three days, plus some the pair mart excludes."""
    day1, day2, day3 = (datetime(2025, 1, day, 12, tzinfo=UTC) for day in (1, 2, 3))
    boarding_numbers = {
        (1, "A", "B", day1): [1, 2, 2],
        (2, "A", "B", day2): [1, 2, 3],
        (3, "B", "A", day1): [1],
        (4, "B", "A", day3): [1, 2, 3, 4],
        (5, "A", "B", day1): [],
        (6, "A", "A", day1): [1],
        (7, "A", "?", day1): [1],
        (8, "A", "C", None): [1],
    }
    passes = [
        {"ticket_no": f"T{seat}", "flight_id": flight_args[0], "boarding_no": number}
        for flight_args, numbers in boarding_numbers.items()
        for seat, number in enumerate(numbers)
    ]
    return write_export(
        tmp_path / "shuttle",
        airports=[{"airport_code": code} for code in "ABC"],
        flights=[flight(*flight_args) for flight_args in boarding_numbers],
        ticket_flights=[
            {name: p[name] for name in ("ticket_no", "flight_id")} for p in passes
        ],
        boarding_passes=[*passes, {"ticket_no": "no segment", "flight_id": 5}],
    )


def test_legacy_pair_mart_does_not_join_directions_on_date(spark, shuttle):
    mart_df = queries.pair_traffic_unaligned(spark, shuttle)
    assert rows(mart_df, "day(flight_date)", "passengers_in", "passengers_out") == [
        (1, 1, 2),
        (1, 4, 2),
        (2, 1, 3),
        (2, 4, 3),
    ]


@pytest.mark.parametrize("by_day", [True, False])
def test_restatement_overwrites_only_changed_days(spark, shuttle, tmp_path, by_day):
    model = AIRLINE_MODEL.only(*pairs.VAULT_TABLES)
    marts_path = str(tmp_path / "marts")
    vault = load.load_export(spark, shuttle, str(tmp_path / "vault"), at(0), model)
    columns = ("day(flight_date)", "passengers_in", "passengers_out", "day(created_at)")
    mart_df = refresh.refresh_pair_traffic(
        vault, marts_path, datetime(2025, 1, 5), by_day
    )
    assert rows(mart_df, *columns) == [(1, 1, 2, 5), (2, 0, 3, 5), (3, 4, 0, 5)]

    correction = put("flights", 10, **flight(4, "B", "A", "2025-01-02T23:59:59Z"))
    load.merge_feed(vault, feed(spark, [correction]))
    deltas_df = refresh.restate_pair_traffic(
        vault, marts_path, datetime(2025, 1, 6), date(2025, 1, 5)
    )
    assert rows(deltas_df, "day(flight_date)", "passengers_in_delta") == [
        (2, 4),
        (3, -4),
    ]
    assert rows(Store(spark, marts_path)[pairs.MART], *columns) == [
        (1, 1, 2, 5),
        (2, 4, 3, 6),
    ]
