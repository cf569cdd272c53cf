"""Entry points for the mart jobs. Each runs on a directory containing the airline's tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, RUN_TIMESTAMP
from skyledger.functions import literals
from skyledger.inputs import read_input_changes, build_vault_from_feed
from skyledger.marts import airports, dashboards, flyers, pairs, refresh
from skyledger.sources.scratch import ScratchDir, materialize
from skyledger.sources.tables import Export
from skyledger.vault import load
from skyledger.vault.bucketed import write_bucketed
from skyledger.vault.stored import Vault, VaultTables

# Three nightly runs, followed by a rerun of the second one.
DAILY_RUN_TIMES = (
    datetime(2025, 4, 29, tzinfo=UTC),
    datetime(2025, 4, 30, tzinfo=UTC),
    datetime(2025, 5, 1, tzinfo=UTC),
    datetime(2025, 4, 30, 6, tzinfo=UTC),
)
PUBLICATION_TIME = datetime(2025, 4, 22, tzinfo=UTC)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of departing and arriving flights and ticketed passengers per airport."""
    tables = Export(spark, data_dir).tables("airports", "flights", "ticket_flights")
    airports.build_airport_traffic(*tables).createOrReplaceTempView(airports.VIEW_NAME)
    return spark.table(airports.VIEW_NAME)


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current segments with passenger and airports, joined via the vault's active links."""
    return _get_segments_with_keys(
        build_vault_from_feed(spark, data_dir, *flyers.VAULT_TABLES)
    )


def bucketed_passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``passenger_segments`` on a bucketed copy, so an entity's tables join with no shuffle."""
    vault = build_vault_from_feed(spark, data_dir, *flyers.VAULT_TABLES)
    return _get_segments_with_keys(
        write_bucketed(vault, ScratchDir(spark).path("bucketed"))
    )


def _get_segments_with_keys(vault: VaultTables) -> DataFrame:
    segments = flyers.get_current_segments(vault).join(
        vault.hub("ticket_flights"), "hash_key"
    )
    return segments.select(
        "ticket_no", "flight_id", *flyers.PASSENGER_KEY, "amount", *pairs.ROUTE_COLUMNS
    )


def frequent_flyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the required vault tables, then build and write the frequent flyer mart."""
    vault = build_vault_from_feed(spark, data_dir, *flyers.VAULT_TABLES)
    return refresh.refresh_frequent_flyers(
        vault, ScratchDir(spark).path("marts"), RUN_TIMESTAMP
    )


def customer_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frequent flyer mart and query the size and revenue share of each spend tier."""
    frequent_flyers(spark, data_dir).createOrReplaceTempView(flyers.MART_NAME)
    return dashboards.query_tier_summary(spark)


def pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the required vault tables, then build and write the pair mart for all dates."""
    vault = build_vault_from_feed(spark, data_dir, *pairs.VAULT_TABLES)
    return refresh.refresh_pair_traffic(
        vault, ScratchDir(spark).path("marts"), RUN_TIMESTAMP
    )


def pair_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load at each of ``DAILY_RUN_TIMES`` and return the daily pair mart."""
    vault = build_vault_from_feed(spark, data_dir, *pairs.VAULT_TABLES)
    mart_path = ScratchDir(spark).path("marts")
    for run_time in DAILY_RUN_TIMES:
        mart = refresh.load_previous_day(vault, mart_path, run_time)
    return mart


def pair_traffic_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pair mart at ``PUBLICATION_TIME``, then restate it with late-arriving data."""
    scratch = ScratchDir(spark)
    vault = Vault(spark, scratch.path("vault"), AIRLINE_MODEL.only(*pairs.VAULT_TABLES))
    changes = scratch.keep(read_input_changes(spark, data_dir, vault.model))
    before_publication = f"received_at < {literals.timestamp(PUBLICATION_TIME)}"
    mart_path = scratch.path("marts")
    load.rebuild(vault, changes.filter(before_publication))
    refresh.refresh_pair_traffic(vault, mart_path, PUBLICATION_TIME, by_day=True)
    load.merge(vault, changes.filter(f"NOT {before_publication}"))
    return refresh.restate_pair_traffic(
        vault, mart_path, RUN_TIMESTAMP, PUBLICATION_TIME.date()
    )


def airport_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily passengers, rolling 7-day total and rank from the pair mart."""
    return dashboards.compute_daily_trend(pair_traffic(spark, data_dir))


def route_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boarded passengers and flights per directed route and arrival date in the export."""
    export = Export(spark, data_dir)
    passes, segments = export.tables("boarding_passes", "ticket_flights")
    boardings = passes.join(segments, ["ticket_no", "flight_id"], "left_semi")
    return pairs.aggregate_daily_routes(
        pairs.with_passenger_counts(export["flights"], boardings, "flight_id")
    )


def airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in each direction for every unordered airport pair, to show service gaps."""
    return pairs.count_flights_by_pair(
        *Export(spark, data_dir).tables("airports", "flights")
    )


def pair_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join outbound and inbound daily route totals as the legacy pair mart does."""
    totals = pairs.between(
        route_day_totals(spark, data_dir), Export(spark, data_dir)["airports"]
    )
    return pairs.join_directions(materialize(totals))


def active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``pair_directions`` to rows with an arrival date in at least one direction."""
    return pairs.drop_undated_rows(pair_directions(spark, data_dir))


def pair_traffic_unaligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy version of the pair mart, which doesn't join the two directions on date."""
    return pairs.fill_missing(active_pairs(spark, data_dir))
