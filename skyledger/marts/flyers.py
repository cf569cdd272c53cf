"""Frequent flyer mart: segment count, spend, top airports and spend tier per passenger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import unnest
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import over_clause
from skyledger.operators.ranking import with_rank
from skyledger.sources.scratch import materialize
from skyledger.vault.stored import VaultTables

MART_NAME = "frequent_flyers"
PASSENGER_KEY = ("passenger_id", "passenger_name")
DIRECTIONS = ("departure", "arrival")

VAULT_TABLES = (
    "link_ticket_flights_tickets",
    "link_flights_ticket_flights",
    "sat_ticket_flights_amount",
    "sat_tickets_passenger_id",
    "sat_tickets_passenger_name",
    "sat_flights_departure_airport",
    "sat_flights_arrival_airport",
)

# Each tier is named after its percentile cutoff, e.g. "5" is the top 5% of spenders.
TIER_PERCENTS = (5, 10, 25, 50)
LAST_TIER = "50+"

# Spend is ranked in range buckets of this width, each with at most 50,000 distinct amounts.
_SPEND_SLICE_WIDTH = 500


def get_current_segments(vault: VaultTables) -> DataFrame:
    """Return current segments with a current ticket and flight, adding passenger and airports."""
    segments = vault.current("ticket_flights", "amount", "ticket", "flight")
    tickets = vault.current_as("ticket", "tickets", *PASSENGER_KEY)
    flights = vault.current_as(
        "flight", "flights", "departure_airport", "arrival_airport"
    )
    return lookup_join(
        lookup_join(segments, flights, ["flight_hash_key"]),
        tickets,
        ["ticket_hash_key"],
    )


def aggregate_passenger_totals(
    segments: DataFrame, group_cols: Sequence[str] = PASSENGER_KEY
) -> DataFrame:
    """Compute the segment count and unrounded spend per passenger."""
    return segments.groupBy(*group_cols).agg(*_total_agg_exprs())


def _total_agg_exprs() -> list[Column]:
    return [F.expr("count(*) AS flights_number"), F.expr("sum(amount) AS spend")]


def count_segments_by_airport(segments: DataFrame) -> DataFrame:
    """Count segments per passenger id, direction and airport."""
    direction_exprs = (
        f"'{direction}' AS direction, {direction}_airport AS airport_code"
        for direction in DIRECTIONS
    )
    return (
        unnest(segments, ["passenger_id"], direction_exprs)
        .groupBy("passenger_id", "direction", "airport_code")
        .agg(F.expr("count(*) AS segment_count"))
    )


def rank_airports(segments: DataFrame) -> DataFrame:
    """Rank airports by segment count for each passenger id and direction.

    Counts are pre-aggregated, so a window partition holds one row per airport, not per segment.
    """
    window = over_clause(
        ["passenger_id", "direction"], ["segment_count DESC", "airport_code"]
    )
    return count_segments_by_airport(segments).selectExpr(
        "*", f"row_number() {window} AS airport_rank"
    )


def get_top_airports(airport_counts: DataFrame) -> DataFrame:
    """Return the most frequent departure and arrival airport for each passenger id.

    Expects the schema of ``count_segments_by_airport``. Ties go to the smallest airport code.
    """
    expr_template = "min(IF(direction = '{0}', struct(-segment_count, airport_code), NULL)).airport_code"
    agg_exprs = (
        F.expr(f"{expr_template.format(direction)} AS popular_{direction}")
        for direction in DIRECTIONS
    )
    return airport_counts.groupBy("passenger_id").agg(*agg_exprs)


def with_spend_rank(
    spend_totals: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add exact ``spend_rank``, ``gmv_percentile`` and ``customer_group``. Scans the input twice."""
    # Integer comparison ensures that a passenger exactly on a cutoff stays in the higher tier.
    tier_cases = (
        f"WHEN 100 * ahead <= {p} * (population - 1) THEN '{p}'" for p in TIER_PERCENTS
    )
    return with_rank(
        spend_totals, "spend", _SPEND_SLICE_WIDTH, partition_cols
    ).selectExpr(
        *spend_totals.columns,
        "ahead + 1 AS spend_rank",
        "ahead / greatest(population - 1, 1) AS gmv_percentile",
        f"CASE {' '.join(tier_cases)} ELSE '{LAST_TIER}' END AS customer_group",
    )


def with_purchase_sum(spend_totals: DataFrame) -> DataFrame:
    """Add ``purchase_sum``, the spend rounded half away from zero; a cast alone would truncate."""
    return spend_totals.selectExpr("*", "bigint(round(spend)) AS purchase_sum")


def frequent_flyers(segments: DataFrame) -> DataFrame:
    """Build the frequent flyer mart, with one row per passenger id and name.

    Top airports are computed per passenger id, across all of its names. Grouping sets aggregate by
    name, departure airport and arrival airport in a single scan of the segments.
    """
    dimensions = ("passenger_name", "departure_airport", "arrival_airport")
    grouping_sets = [("passenger_id", dimension) for dimension in dimensions]
    totals = materialize(
        segments.groupingSets(grouping_sets, "passenger_id", *dimensions).agg(
            *_total_agg_exprs()
        )
    )
    spend_totals = totals.filter("passenger_name IS NOT NULL").drop(*dimensions[1:])
    airport_counts = totals.filter("passenger_name IS NULL").selectExpr(
        "passenger_id",
        "IF(arrival_airport IS NULL, 'departure', 'arrival') AS direction",
        "coalesce(departure_airport, arrival_airport) AS airport_code",
        "flights_number AS segment_count",
    )
    ranked = with_purchase_sum(with_spend_rank(spend_totals))
    return lookup_join(
        ranked, get_top_airports(airport_counts), ["passenger_id"]
    ).select(
        *PASSENGER_KEY,
        "flights_number",
        "purchase_sum",
        "popular_departure",
        "popular_arrival",
        "customer_group",
    )
