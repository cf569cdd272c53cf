"""Pipeline entry points that run on a directory containing the airline tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import EXPORT_TIMESTAMP, RUN_TIMESTAMP
from skyledger.inputs import build_vault_from_feed
from skyledger.marts import dashboards, flyers, pairs, refresh
from skyledger.plans.warehouse import run_daily_load, bootstrap_from_export
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store, write_table
from skyledger.sources.tables import feed_path


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily warehouse load, then query the airport overview from the vault and marts."""
    run_daily_load(
        spark, feed_path(data_dir), ScratchDir(spark).path("warehouse"), RUN_TIMESTAMP
    )
    return dashboards.query_airport_overview(spark)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the export, publish its views, and query the airport overview."""
    bootstrap_from_export(
        spark, data_dir, ScratchDir(spark).path("warehouse"), EXPORT_TIMESTAMP
    )
    return dashboards.query_airport_overview(spark)


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts, then write and publish the data points for every dashboard chart."""
    marts = Store(spark, ScratchDir(spark).path("marts"))
    vault = build_vault_from_feed(
        spark, data_dir, *flyers.VAULT_TABLES, *pairs.VAULT_TABLES
    )
    refresh.refresh_marts(vault, marts, RUN_TIMESTAMP)
    points = dashboards.chart_points(marts[flyers.MART_NAME], marts[pairs.MART])
    write_table(points, marts.root, "chart_points").createOrReplaceTempView(
        "chart_points"
    )
    return spark.table("chart_points")
