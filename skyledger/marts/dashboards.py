"""Dashboard datasets derived from the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all, unnest

_TIER_SUMMARY_SQL = """
SELECT customer_group,
       count(*) AS passengers,
       sum(flights_number) AS flights_number,
       sum(purchase_sum) AS spend,
       min(purchase_sum) AS min_spend,
       max(purchase_sum) AS max_spend,
       try_divide(sum(purchase_sum), sum(sum(purchase_sum)) OVER ()) AS spend_share
FROM frequent_flyers
GROUP BY customer_group
"""

_AIRPORT_OVERVIEW_SQL = """
WITH traffic AS (
    SELECT ends.code AS airport_code, sum(ends.departed) AS departed, sum(ends.arrived) AS arrived
    FROM pair_traffic
    LATERAL VIEW stack(2, airport_code, passengers_out, passengers_in,
                          linked_airport_code, passengers_in, passengers_out
                      ) ends AS code, departed, arrived
    GROUP BY ends.code
), home AS (
    SELECT popular_departure AS airport_code,
           count(*) AS flyers,
           count_if(customer_group = '5') AS top_flyers,
           sum(purchase_sum) AS spend
    FROM frequent_flyers
    GROUP BY popular_departure
)
SELECT airport_code,
       cities.city,
       coalesce(traffic.departed, 0) AS passengers_departed,
       coalesce(traffic.arrived, 0) AS passengers_arrived,
       coalesce(home.flyers, 0) AS home_flyers,
       coalesce(home.top_flyers, 0) AS top_flyers,
       coalesce(home.spend, 0) AS home_spend
FROM hub_airports_data AS hub
LEFT JOIN sat_airport_data_city AS cities
    ON cities.hub_airports_data_hash_key = hub.hash_key AND cities.load_end_date IS NULL
LEFT JOIN traffic USING (airport_code)
LEFT JOIN home USING (airport_code)
"""


def query_tier_summary(spark: SparkSession) -> DataFrame:
    """Query the published frequent flyer mart for the size and revenue share of each spend tier."""
    return spark.sql(_TIER_SUMMARY_SQL)


def query_airport_overview(spark: SparkSession) -> DataFrame:
    """Query the published vault and marts for each airport's traffic and home flyer totals."""
    return spark.sql(_AIRPORT_OVERVIEW_SQL)


def compute_daily_trend(pair_mart: DataFrame) -> DataFrame:
    """Compute passengers, rolling 7-day total and rank per airport and day in the mart's range."""
    daily_totals = (
        pair_mart.selectExpr(
            "explode(array(airport_code, linked_airport_code)) AS airport_code",
            "flight_date",
            "passengers_in + passengers_out AS passengers",
        )
        .groupBy("airport_code", "flight_date")
        .agg(F.expr("sum(passengers) AS passengers"))
    )
    date_range = pair_mart.selectExpr(
        "sequence(min(flight_date), max(flight_date))"
    ).scalar()
    date_spine = (
        daily_totals.select("airport_code").distinct().withColumn("days", date_range)
    )
    window_7d = "PARTITION BY airport_code ORDER BY flight_date ROWS 6 PRECEDING"
    return (
        date_spine.selectExpr("airport_code", "explode(days) AS flight_date")
        .join(daily_totals, ["airport_code", "flight_date"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"sum(passengers) OVER ({window_7d}) AS passengers_7d",
            "rank() OVER (PARTITION BY flight_date ORDER BY passengers DESC) AS day_rank",
        )
    )


def chart_points(flyer_mart: DataFrame, pair_mart: DataFrame) -> DataFrame:
    """Return both dashboards' chart data in long format: dashboard, chart, label, measure, value."""
    flyer_charts = _aggregate_chart_data(
        flyer_mart,
        "frequent_flyers",
        labels={
            "spend_tier": "customer_group",
            "home_airport": "popular_departure",
            "favourite_destination": "popular_arrival",
        },
        measures={
            "passengers": "1",
            "segments": "flights_number",
            "spend": "purchase_sum",
        },
    )
    traffic_charts = _aggregate_chart_data(
        pair_mart,
        "airport_traffic",
        labels={
            "day": "string(flight_date)",
            "weekday": "date_format(flight_date, 'EEEE')",
            "airport_pair": "airport_code || '-' || linked_airport_code",
        },
        measures={
            "flights": "flights_in + flights_out",
            "passengers": "passengers_in + passengers_out",
        },
    )
    return union_all([flyer_charts, traffic_charts])


def _aggregate_chart_data(
    mart: DataFrame, dashboard: str, labels: dict[str, str], measures: dict[str, str]
) -> DataFrame:
    """Sum the measures grouped by each label expression, in a single scan of the mart."""
    exploded = unnest(
        mart,
        (f"{expr} AS {name}" for name, expr in measures.items()),
        (f"'{chart}' AS chart, {label} AS label" for chart, label in labels.items()),
    )
    totals = exploded.groupBy("chart", "label").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    points = totals.unpivot(["chart", "label"], list(measures), "measure", "value")
    return points.selectExpr(f"'{dashboard}' AS dashboard", "*")
