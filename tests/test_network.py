"""Test graph jobs against brute-force solutions. All contact details are synthetic."""

import json
import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from skyledger.network import queries, routes
from skyledger.operators.pagerank import pagerank
from tests.support import at, make_df, rows, table, write_export


def solve_pagerank(nodes, edges, damping):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition.T, teleport),
        )
    )


def test_companion_groups_match_brute_force_connected_components(spark, tmp_path):
    rng = random.Random(1)
    parties = [{f"chain{a}", f"chain{b}"} for a, b in pairwise(range(150))]
    parties += [{f"group{n}" for n in range(300)}, {"alone"}, {"alone"}, {"é", "z", ""}]
    parties += [{f"p{rng.randrange(200)}" for _ in range(2)} for _ in range(90)]
    bookings = [
        (str(n), p)
        for n, party in enumerate(parties)
        for p in (*party, *party, "UNKNOWN")
    ]
    tickets = [
        {"ticket_no": str(n), "book_ref": book_ref, "passenger_id": passenger}
        for n, (book_ref, passenger) in enumerate(bookings)
    ]
    groups = []
    for party in parties:
        merged_group = party.union(*(group for group in groups if group & party))
        groups = [group for group in groups if not group & party] + [merged_group]
    expected = [
        (passenger, min(group), len(group), sum(party <= group for party in parties))
        for group in groups
        for passenger in group
    ]
    result_df = queries.travel_companion_groups(
        spark, write_export(tmp_path, tickets=tickets)
    )
    assert rows(result_df) == sorted(expected)


def test_identity_groups_link_transitively_on_valid_contacts_only(spark, tmp_path):
    linked = [
        ("a", {"email": " Ann@Mail.Example "}),
        ("b", {"email": "ann@mail.example", "phone": "1"}),
        ("c", {"phone": "1"}),
    ]
    household = [(f"home{n}", {"phone": "2"}) for n in range(10)] * 2
    unlinked = [
        ("d", {"email": "1"}),
        ("e", {"phone": 1}),
        ("f", {"note": {"phone": "1"}}),
        ("g", {"email": "É", "phone": " "}),
        ("h", {"email": "é", "phone": ""}),
        ("i", [{"phone": "1"}]),
        ("j", None),
        *((f"client{n}", {"phone": "3"}) for n in range(11)),
    ]
    contacts = [*linked, *household, *unlinked, ("UNKNOWN", {"phone": "2"})]
    tickets = [
        {
            "ticket_no": str(n),
            "passenger_id": passenger,
            "contact_data": data and json.dumps(data),
        }
        for n, (passenger, data) in enumerate(contacts)
    ]
    expected = {(passenger, "a", 3) for passenger, _ in linked}
    expected |= {(passenger, "home0", 10) for passenger, _ in household}
    expected |= {(passenger, passenger, 1) for passenger, _ in unlinked}
    result_df = queries.passenger_identity_groups(
        spark, write_export(tmp_path, tickets=tickets)
    )
    assert rows(result_df) == sorted(expected)


def test_fewest_legs_has_no_hop_limit(spark):
    stops = [f"{i % 14:02}" for i in range(15)]
    cycle = [{"departure_airport": a, "arrival_airport": b} for a, b in pairwise(stops)]
    shortcut = {
        "departure_airport": "00",
        "arrival_airport": "07",
        "status": "Cancelled",
    }
    result_df = routes.compute_fewest_legs(
        table(spark, "flights", [*cycle, *cycle, shortcut])
    )
    assert rows(result_df) == [
        (f"{a:02}", f"{b:02}", (b - a) % 14)
        for a in range(14)
        for b in range(14)
        if a != b
    ]


def test_layover_must_be_at_least_30_minutes_and_may_span_days(spark):
    timetable = [
        ("A", "B", -1, 10),
        ("A", "B", 0, 60),
        ("B", "C", 89, 100),
        ("B", "C", 90, 5000),
        ("B", "C", 3000, 3100),
        ("B", "D", 90, 120),
        ("C", "E", 90_000, 90_000),
    ]
    columns = (
        "departure_airport",
        "arrival_airport",
        "scheduled_departure",
        "scheduled_arrival",
    )
    flights = [
        dict(zip(columns, (a, b, at(60 * dep), at(60 * arr))))
        for a, b, dep, arr in timetable
    ]
    result_df = routes.compute_earliest_arrivals(
        table(spark, "flights", flights), at(0)
    )
    minutes = {
        a + b: (time - at(0)) / timedelta(minutes=1) for a, b, time in rows(result_df)
    }
    assert minutes == {"AB": 60, "AC": 3100, "AD": 120, "BC": 100, "BD": 120}


def test_far_future_flight_does_not_inflate_timetable_row_count(spark, monkeypatch):
    far_future = 253_400_000_000
    columns = (
        "departure_airport",
        "arrival_airport",
        "scheduled_departure",
        "scheduled_arrival",
    )
    legs = [("A", "B", at(0), at(60)), ("B", "C", at(far_future), at(far_future + 60))]
    timetables = []
    monkeypatch.setattr(routes, "materialize", lambda df: timetables.append(df) or df)
    flights_df = table(spark, "flights", [dict(zip(columns, leg)) for leg in legs])
    result_df = routes.compute_earliest_arrivals(flights_df, at(0))
    assert rows(result_df) == [
        ("A", "B", at(60)),
        ("A", "C", at(far_future + 60)),
        ("B", "C", at(far_future + 60)),
    ]
    assert timetables[0].count() == 3


def test_airport_pagerank_matches_closed_form_solution(spark, tmp_path):
    disconnected_edges = [("D", "E", 1), ("E", "D", 5)]
    valid_edges = [
        ("A", "B", 3),
        ("A", "B", 1),
        ("A", "C", 1),
        ("B", "A", 2),
        *disconnected_edges,
    ]
    all_edges = [*valid_edges, ("A", "A", 9), ("A", "?", 9), ("C", "F", 0)]
    export_dir = write_export(
        tmp_path,
        airports=[{"airport_code": code} for code in "ABCDEF"],
        flights=[
            {"flight_id": n, "departure_airport": a, "arrival_airport": b}
            for n, (a, b, _) in enumerate(all_edges)
        ],
        ticket_flights=[
            {"flight_id": n, "ticket_no": str(seat)}
            for n, (_, _, seats_sold) in enumerate(all_edges)
            for seat in range(seats_sold)
        ],
    )
    expected = solve_pagerank(list("ABCDEF"), valid_edges, 0.85)
    assert dict(rows(queries.airport_pagerank(spark, export_dir))) == pytest.approx(
        expected, abs=1e-11
    )


def test_pagerank_respects_custom_damping_and_tolerance(spark):
    edges = [(1, 2, 1), (2, 1, 3), (2, 3, 1)]
    scores_df = pagerank(
        spark.range(4).toDF("node"),
        make_df(spark, edges, "source bigint, target bigint, weight int"),
        damping=0.2,
        tolerance=1e-4,
    )
    assert dict(rows(scores_df)) == pytest.approx(
        solve_pagerank([0, 1, 2, 3], edges, 0.2), abs=1e-4
    )
