"""End-to-end tests that run jobs through the CLI, as a scheduler would."""

import json
import shlex
from datetime import date

import pytest

from skyledger import catalog, cli
from skyledger.sources.store import Store
from skyledger.sources.tables import FEED_SCHEMA
from tests.support import at, make_feed_rows, message, rows, write_export, write_rows

# Two tables that share column names but use different types.
SHOP_DECLARATION = {
    "entities": [
        {
            "name": "clients",
            "key": ["id"],
            "columns": {"id": "varchar(8)", "rank": "double?"},
        },
        {
            "name": "orders",
            "key": ["id"],
            "columns": {"id": "int", "client": "varchar(8)", "rank": "boolean"},
            "links": [
                {
                    "name": "link_order_client",
                    "parent": "clients",
                    "columns": ["client"],
                }
            ],
        },
    ]
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, replacing ``~`` with the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_custom_model_vault_is_loaded_streamed_audited_extended_and_compacted(
    spark, tmp_path, run, capsys
):
    (tmp_path / "shop.json").write_text(json.dumps(SHOP_DECLARATION))
    deliveries = make_feed_rows(
        [
            message("clients", 1000, after={"id": "1", "rank": 0.5}),
            message(
                "orders",
                1000,
                after={"id": 1, "client": "1", "rank": True, "note": "gift"},
            ),
            message("orders", 2000, after={"id": "1", "client": "1", "rank": True}),
            message("orders", 3000, after={"id": 1, "client": "2", "rank": False}),
            message("clients", 4000, after={"id": "1", "rank": "0.5"}),
        ]
    )
    write_rows(tmp_path / "first" / "0.parquet", deliveries[:2], FEED_SCHEMA)
    write_rows(tmp_path / "later" / "0.parquet", deliveries[2:], FEED_SCHEMA)
    vault_args = "--vault ~/vault --model ~/shop.json"

    run(f"load-feed --feed ~/first {vault_args}")
    run(f"stream-feed --feed ~/later --progress ~/progress {vault_args}")
    run(f"merge-feed --feed ~/later {vault_args}")
    run(f"audit-vault --target ~/findings {vault_args}")
    assert "interval_problems: 0\norphan_links: 1\n" in capsys.readouterr().out
    run(f"add-satellite --feed ~/first --entity orders --attribute note {vault_args}")
    run("compact --target ~/vault --keep 1")
    assert f"{tmp_path}/vault/sat_orders_rank/" in capsys.readouterr().out

    store = Store(spark, str(tmp_path / "vault"))
    assert rows(store["sat_clients_rank"], "rank") == [(0.5,)]
    assert rows(store["sat_orders_rank"], "load_end_date", "rank") == [
        (at(3), True),
        (None, False),
    ]
    assert rows(store["sat_orders_note"], "load_date", "note") == [
        (at(1), "gift"),
        (at(3), None),
    ]
    assert rows(store["quarantine"], "seq", "fault") == [(2, "bad_row"), (4, "bad_row")]


def test_bitemporal_lookup_load_rollback_and_key_history(spark, tmp_path, run):
    (tmp_path / "shop.json").write_text(json.dumps(SHOP_DECLARATION))
    upserts = (
        message("clients", 1000 * n, after={"id": "1", "rank": n}) for n in (2, 1)
    )
    write_rows(tmp_path / "feed.parquet", make_feed_rows(upserts), FEED_SCHEMA)
    write_rows(
        tmp_path / "keys", [("clients", "1")], "source_table string, key_text string"
    )
    vault_args = "--vault ~/vault --model ~/shop.json"
    format_timestamp = "1970-01-01T00:00:0{}".format

    run(f"merge-feed --feed ~/feed.parquet --key-digits 2 {vault_args}")
    run(f"record-beliefs --target ~/beliefs {vault_args}")
    time_args = f"--time {format_timestamp(1)} --known-at {format_timestamp(1)}"
    run(f"as-known --beliefs ~/beliefs --entity clients {time_args} --target ~/known")
    assert rows(spark.read.parquet(str(tmp_path / "known")), "id", "rank") == [
        ("1", 1.0)
    ]
    run(
        f"withdraw-load --since {format_timestamp(1)} --until {format_timestamp(2)} {vault_args}"
    )
    run(f"key-history --keys ~/keys --target ~/history {vault_args}")
    history = spark.read.parquet(str(tmp_path / "history"))
    assert rows(history, "load_date", "number_value") == [(at(2), 2.0), (at(2), None)]


def test_marts_are_built_from_vault_path(spark, tmp_path, run):
    write_export(
        tmp_path / "export",
        airports=[{"airport_code": "AAA"}, {"airport_code": "BBB"}],
        flights=[{"actual_arrival": at(100)}],
        tickets=[{}],
        ticket_flights=[{}],
        boarding_passes=[{}],
    )
    run("load-export --export ~/export --vault ~/vault --time 1970-01-02")
    for job in ("frequent-flyers", "pair-traffic", "pair-traffic-daily"):
        run(f"{job} --vault ~/vault --marts ~/marts --time 1970-01-02")
    marts = Store(spark, str(tmp_path / "marts"))
    assert rows(marts["frequent_flyers"], "passenger_id", "purchase_sum") == [
        ("P1", 10)
    ]
    assert rows(marts["pair_traffic"], "flight_date", "passengers_out") == [
        (date(1970, 1, 1), 1)
    ]
    assert rows(marts["pair_traffic_daily"]) == rows(marts["pair_traffic"])


def test_queries_are_listed_and_run_by_name(spark, tmp_path, run, capsys):
    run("list")
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(catalog.queries())
    write_export(tmp_path / "data", ticket_flights=[{}])
    run("query --name tickets_per_flight --data ~/data --target ~/result")
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(1, 1)]
