"""The warehouse directory (the vault and its derived marts) and the pipelines that load it."""

from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.marts.refresh import refresh_marts
from skyledger.session import run_concurrently
from skyledger.sources.jdbc import TableSink
from skyledger.sources.store import Store
from skyledger.streaming.loader import start_loader
from skyledger.vault.load import load_export, load_feed
from skyledger.vault.stored import Vault

_VAULT_DIR = "vault"


class Warehouse:
    """The committed state of ``<path>/vault`` and ``<path>/marts``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.vault = Vault(spark, f"{path}/{_VAULT_DIR}")
        self.marts = Store(spark, f"{path}/marts")

    def refresh(self, run_time: datetime) -> Self:
        """Rebuild both marts from the vault, then publish all tables."""
        refresh_marts(self.vault, self.marts, run_time)
        self.publish()
        return self

    def publish(self) -> None:
        """Make all vault tables and marts queryable by name in SQL."""
        self.vault.publish()
        self.marts.publish()

    def deliver(self, vault_sink: TableSink, mart_sink: TableSink) -> None:
        """Write every vault table and mart to an external sink, such as a reporting database."""
        writes = [
            (vault_sink, self.vault, name) for name in self.vault.model.table_names
        ]
        writes += [(mart_sink, self.marts, name) for name in self.marts.names]
        jobs = [partial(sink, name, tables[name]) for sink, tables, name in writes]
        run_concurrently(self.spark, jobs)


def bootstrap_from_export(
    spark: SparkSession, export_path: str, warehouse_path: str, export_time: datetime
) -> Warehouse:
    """Run the initial load from an export of the source tables, before any feed exists."""
    load_export(spark, export_path, f"{warehouse_path}/{_VAULT_DIR}", export_time)
    return Warehouse(spark, warehouse_path).refresh(export_time)


def run_daily_load(
    spark: SparkSession, feed_path: str, warehouse_path: str, run_time: datetime
) -> Warehouse:
    """Load the vault from the full feed, refresh both marts, and publish all tables.

    Each step overwrites its output in a single commit, so an interrupted run is safe to retry.
    """
    load_feed(spark, feed_path, f"{warehouse_path}/{_VAULT_DIR}")
    return Warehouse(spark, warehouse_path).refresh(run_time)


def run_incremental_load(
    feed: DataFrame, warehouse_path: str, run_time: datetime
) -> Warehouse:
    """Like ``run_daily_load``, but merge only a streaming feed's new records since the last run."""
    warehouse = Warehouse(feed.sparkSession, warehouse_path)
    start_loader(feed, warehouse.vault, f"{warehouse_path}/progress").awaitTermination()
    return warehouse.refresh(run_time)
