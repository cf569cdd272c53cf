"""Test that each model beats a naive baseline on held-out data and handles edge cases."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from skyledger.models import queries
from skyledger.models.customers import recommend_destinations
from tests.support import assert_equals_sql, make_df, rows, connect_duckdb, write_export

SALES_JOIN_SQL = """ticket_flights JOIN flights USING (flight_id)
    JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)"""
EARLY = datetime(2025, 4, 1, tzinfo=UTC)
LATE = datetime(2025, 4, 20, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def ask(folder):
    conn = connect_duckdb(folder)
    return lambda query: conn.sql(query).fetchall()


def area_under_roc(scored_df, label_col):
    assert all(0 <= probability <= 1 for probability, in rows(scored_df, "probability"))
    labeled_pdf = scored_df.where(f"{label_col} IS NOT NULL").toPandas()
    ranks = labeled_pdf.probability.rank()
    num_positives = labeled_pdf[label_col].sum()
    u_statistic = (
        ranks[labeled_pdf[label_col]].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labeled_pdf) - num_positives)


def test_no_show_model_meets_auc_threshold(spark, folder):
    scored_df = queries.no_show_model(spark, str(folder))
    expected_sql = """SELECT ticket_no, flight_id, seat_no IS NULL AS no_show
        FROM ticket_flights JOIN flights USING (flight_id)
        LEFT JOIN boarding_passes USING (ticket_no, flight_id)
        WHERE status = 'Arrived' AND scheduled_departure >= '2025-04-10'"""
    assert_equals_sql(scored_df.drop("probability"), folder, expected_sql)
    assert area_under_roc(scored_df, "no_show") >= 0.65


def test_delay_model_meets_auc_threshold(spark, folder):
    scored_df = queries.flight_delay_model(spark, str(folder))
    expected_sql = """SELECT flight_id,
            epoch(actual_departure) - epoch(scheduled_departure) > 900 AS delayed
        FROM flights WHERE scheduled_departure >= '2025-04-10'"""
    assert_equals_sql(scored_df.drop("probability"), folder, expected_sql)
    assert area_under_roc(scored_df, "delayed") >= 0.66


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fare_model_beats_median_baseline(spark, data_root, scale):
    export_dir = data_root / scale
    scored_df = queries.fare_model(spark, str(export_dir))
    expected_sql = f"SELECT ticket_no, flight_id, amount FROM {SALES_JOIN_SQL} WHERE book_date >= '2025-04-10'"
    assert_equals_sql(scored_df.drop("predicted_amount"), export_dir, expected_sql)
    median_sql = f"SELECT median(amount)::DOUBLE FROM {SALES_JOIN_SQL} WHERE book_date < '2025-04-10'"
    [(median,)] = connect_duckdb(export_dir).sql(median_sql).fetchall()
    amounts, predicted = np.array(
        rows(scored_df, "double(amount)", "predicted_amount")
    ).T
    assert predicted.min() >= 0
    assert np.abs(amounts - predicted).mean() <= 0.5 * np.abs(amounts - median).mean()


def test_demand_forecast_beats_seasonal_naive_baseline(spark, folder, ask):
    boardings = ask("""SELECT departure_airport, scheduled_departure::DATE, count(*)
        FROM flights JOIN boarding_passes USING (flight_id) GROUP BY ALL""")
    actual = Counter(
        {(airport, day.toordinal()): count for airport, day, count in boardings}
    )
    forecasts = rows(queries.airport_demand_forecast(spark, str(folder)))
    assert len(forecasts) == 7 * len(ask("FROM airports"))
    errors, naive_errors = [], []
    for airport, day, passengers, forecast in forecasts:
        assert passengers == actual[airport, day.toordinal()] and forecast >= 0
        errors.append(passengers - forecast)
        naive_errors.append(passengers - actual[airport, day.toordinal() - 7])
    assert np.linalg.norm(errors) < np.linalg.norm(naive_errors)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_passenger_clusters_have_low_within_cluster_variance(spark, data_root, scale):
    clusters_df = queries.passenger_clusters(spark, str(data_root / scale))
    expected_sql = """SELECT passenger_id, count(*) AS segments, sum(amount) AS spend,
            avg((fare_conditions = 'Business')::INTEGER) AS business_share
        FROM ticket_flights JOIN tickets USING (ticket_no)
        WHERE passenger_id <> 'UNKNOWN' GROUP BY ALL"""
    assert_equals_sql(clusters_df.drop("cluster_id"), data_root / scale, expected_sql)
    features = ("ln(1 + segments)", "ln(1 + spend)", "business_share")
    matrix = np.array(rows(clusters_df, "cluster_id", *features))
    labels, points = matrix[:, 0].astype(int), matrix[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_recommendations_beat_popularity_baseline(spark, folder, ask):
    train_visits = defaultdict(set)
    holdout_visits = defaultdict(set)
    visits_sql = f"""SELECT passenger_id, arrival_airport, book_date < '2025-04-10'
        FROM {SALES_JOIN_SQL} WHERE passenger_id <> 'UNKNOWN'"""
    for passenger, airport, is_train in ask(visits_sql):
        (train_visits if is_train else holdout_visits)[passenger].add(airport)
    visitor_counts = Counter(
        airport for visited in train_visits.values() for airport in visited
    )
    by_popularity = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )
    recs = defaultdict(list)
    for passenger, rank, airport in rows(
        queries.destination_recommendations(spark, str(folder))
    ):
        recs[passenger].append(airport)
        assert rank == len(recs[passenger])
    assert recs.keys() == train_visits.keys()
    hit_deltas = []
    for passenger, visited in train_visits.items():
        candidates = [airport for airport in by_popularity if airport not in visited]
        assert len(set(recs[passenger]) & set(candidates)) == len(recs[passenger]) == 3
        if relevant := holdout_visits[passenger] & set(candidates):
            hit_deltas.append(
                bool(relevant & set(recs[passenger]))
                - bool(relevant & set(candidates[:3]))
            )
    assert np.mean(hit_deltas) > 0.05


@pytest.fixture(scope="module")
def two_classes(tmp_path_factory):
    """Write an export where Business pays 400 and boards, and Economy pays 100 and is a no-show.

    Flight 1 is in the training period and flight 2 is in the holdout period.
    """
    sales = [
        {
            "ticket_no": f"{flight}{fare[0]}{n}",
            "flight_id": flight,
            "fare_conditions": fare,
        }
        for flight in (1, 2)
        for fare in ("Business", "Economy")
        for n in range(60)
    ]
    edge_cases = [{"ticket_no": "1 free", "flight_id": 1, "amount": 0}]
    edge_cases.append(
        {
            "ticket_no": "2 new class",
            "flight_id": 2,
            "fare_conditions": "",
            "amount": -1,
        }
    )
    business = [sale for sale in sales if sale["fare_conditions"] == "Business"]
    return write_export(
        tmp_path_factory.mktemp("two_classes"),
        airports=[{"airport_code": "AAA"}, {"airport_code": "IDL"}],
        flights=[
            {"flight_id": 1, "scheduled_departure": EARLY, "status": "Arrived"},
            {"flight_id": 2, "scheduled_departure": LATE, "status": "Arrived"},
        ],
        bookings=[
            {"book_ref": "1", "book_date": EARLY},
            {"book_ref": "2", "book_date": LATE},
        ],
        tickets=[
            {
                "ticket_no": ticket_no,
                "passenger_id": ticket_no,
                "book_ref": ticket_no[0],
            }
            for ticket_no in (sale["ticket_no"] for sale in sales + edge_cases)
        ],
        ticket_flights=[{**s, "amount": 400 if s in business else 100} for s in sales]
        + edge_cases,
        boarding_passes=[
            {key: s[key] for key in ("ticket_no", "flight_id")} for s in business
        ],
    )


def test_models_learn_synthetic_patterns_and_score_unseen_class_in_between(
    spark, two_classes
):
    scores = dict(
        rows(queries.no_show_model(spark, two_classes), "ticket_no", "probability")
    )
    assert scores["2B0"] < 0.2 < scores["2 new class"] < 0.8 < scores["2E0"]
    fares = dict(
        rows(queries.fare_model(spark, two_classes), "ticket_no", "predicted_amount")
    )
    expected = {"2E0": 100, "2 new class": 200, "2B0": 400}
    assert {ticket: fares[ticket] for ticket in expected} == pytest.approx(
        expected, rel=0.1
    )
    nonzero_forecast_df = queries.airport_demand_forecast(spark, two_classes).where(
        "forecast <> 0"
    )
    assert rows(nonzero_forecast_df) == [("AAA", LATE.date(), 60, 60)]


def test_clustering_groups_identical_passengers_and_separates_dissimilar_ones(
    spark, two_classes
):
    clusters_df = queries.passenger_clusters(spark, two_classes)
    assignments = set(rows(clusters_df, "greatest(spend, 0)", "cluster_id"))
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 3


def test_recommendations_rank_by_home_airport_and_may_be_fewer_than_three(spark):
    visited = {
        "ann": "AAB",
        "bob": "AA",
        "cat": "CD",
        "dan": "CCD",
        "eve": "CCD",
        "": "ABCCD",
    }
    visits = [
        (passenger, airport)
        for passenger, codes in visited.items()
        for airport in codes
    ]
    recs_df = recommend_destinations(
        make_df(spark, visits, "passenger_id string, airport_code string")
    )
    recs = defaultdict(str)
    for passenger, _, airport in rows(recs_df):
        recs[passenger] += airport
    assert recs == {"ann": "CD", "bob": "BCD", "cat": "AB", "dan": "AB", "eve": "AB"}


def test_delay_model_does_not_leak_holdout_labels(spark, tmp_path):
    def score_flights(export_name, actual_departure):
        history = [("AAA", EARLY), ("AAA", LATE), ("BBB", EARLY), ("BBB", None)]
        flights = [(airport, EARLY, departed_at) for airport, departed_at in history]
        flights += [
            (airport, LATE, actual_departure) for airport in ("AAA", "BBB", "NEW")
        ]
        columns = (
            "flight_id",
            "departure_airport",
            "scheduled_departure",
            "actual_departure",
        )
        records = [dict(zip(columns, (i, *flight))) for i, flight in enumerate(flights)]
        scored_df = queries.flight_delay_model(
            spark, write_export(tmp_path / export_name, flights=records)
        )
        return [score for _, score in rows(scored_df, "flight_id", "probability")]

    high_risk, low_risk, unseen_risk = score_flights("unflown", None)
    assert 0 < low_risk < unseen_risk < high_risk < 1
    assert score_flights("late", LATE.replace(hour=5)) == pytest.approx(
        [high_risk, low_risk, unseen_risk]
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    export_dir = write_export(
        tmp_path,
        airports=[{}],
        flights=[{"scheduled_departure": LATE, "status": "Arrived"}],
        bookings=[{"book_date": LATE}],
        tickets=[{}],
        ticket_flights=[{"amount": -5}, {"ticket_no": "no ticket"}],
    )
    assert (
        rows(queries.no_show_model(spark, export_dir), "no_show", "probability")
        == [(True, 0)] * 2
    )
    assert rows(queries.fare_model(spark, export_dir), "predicted_amount") == [(0,)]
    assert (
        rows(queries.airport_demand_forecast(spark, export_dir), "forecast")
        == [(0,)] * 7
    )
    assert rows(queries.passenger_clusters(spark, export_dir)) == [("P1", 1, -5, 0, 0)]
    assert rows(queries.destination_recommendations(spark, export_dir)) == []
