import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from skyledger.reports.queries import approx_distinct_passengers, approx_tier_cutoffs
from tests.support import rows, write_export


def test_approx_monthly_passengers_are_within_tolerance_of_exact_count(spark, tmp_path):
    rng = random.Random(1)
    flights = [
        {
            "flight_id": day,
            "departure_airport": "HUB" if day else "FAR",
            "scheduled_departure": datetime(2025, 1, 20, tzinfo=UTC)
            + timedelta(days=day),
        }
        for day in range(25)
    ]
    trips = [(0, ""), (0, " "), (0, "a"), (0, "A")]
    trips += [(rng.randrange(1, 25), str(rng.randrange(6000))) for _ in range(20_000)]
    folder = write_export(
        tmp_path,
        flights=flights,
        tickets=[
            {"ticket_no": str(n), "passenger_id": p} for n, (_, p) in enumerate(trips)
        ],
        ticket_flights=[
            {"ticket_no": "no ticket"},
            *(
                {"ticket_no": str(n), "flight_id": day}
                for n, (day, _) in enumerate(trips)
            ),
        ],
    )
    passengers_by_group = defaultdict(list)
    for day, passenger in trips:
        _, airport, departure = flights[day].values()
        passengers_by_group[airport, departure.date().replace(day=1)].append(passenger)

    actual = rows(approx_distinct_passengers(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in passengers_by_group.items()
    )
    for airport, month, _, estimate in actual:
        assert abs(estimate / len(set(passengers_by_group[airport, month])) - 1) < 0.03


def test_approx_tier_cutoffs_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(1)
    spends = (
        [Decimal(int(rng.lognormvariate(9, 1))) / 100 for _ in range(9000)]
        + [0] * 999
        + [-5]
    )
    folder = write_export(
        tmp_path,
        tickets=[
            {"ticket_no": str(n), "passenger_name": str(n)}
            for n in range(len(spends) + 1)
        ],
        ticket_flights=[
            {"ticket_no": str(n), "amount": spend} for n, spend in enumerate(spends)
        ],
    )
    ranked_spends = sorted(spends, reverse=True)
    actual = rows(
        approx_tier_cutoffs(spark, folder),
        "int(customer_group)",
        "passengers",
        "cutoff",
    )
    assert [row[:2] for row in actual] == [
        (percent, 10_000) for percent in (5, 10, 25, 50)
    ]
    for percent, _, cutoff in actual:
        assert cutoff in ranked_spends[100 * percent - 50 : 100 * percent + 50]


def test_approx_tier_cutoffs_are_empty_without_spend(spark, tmp_path):
    assert rows(approx_tier_cutoffs(spark, write_export(tmp_path, tickets=[{}]))) == []
