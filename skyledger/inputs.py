"""Input loaders for the predefined queries, which receive only a directory of airline tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.cdc.decode import read_changes
from skyledger.model import Model
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.tables import feed_path, read_feed
from skyledger.vault import history, load
from skyledger.vault.stored import Vault


def read_input_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(data_dir))


def read_input_changes(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    return read_changes(read_input_feed(spark, data_dir), model)


def read_input_versions(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Build the version history of the named entities or vault tables directly from the feed."""
    return history.build_versions(
        read_input_changes(spark, data_dir, AIRLINE_MODEL.only(*names))
    )


def build_vault_from_feed(spark: SparkSession, data_dir: str, *names: str) -> Vault:
    """Load the named entities or vault tables from the feed into a new vault."""
    vault = Vault(spark, ScratchDir(spark).path("vault"), AIRLINE_MODEL.only(*names))
    with ScratchDir(spark) as scratch:
        changes_df = read_input_changes(spark, data_dir, vault.model)
        load.rebuild(
            vault,
            load.stage_changes(scratch, changes_df, vault.precision),
            reversible=False,
        )
    return vault


def build_vault_from_export(spark: SparkSession, data_dir: str, *names: str) -> Vault:
    """Load the named entities or vault tables from the export into a new vault."""
    vault_path = ScratchDir(spark).path("vault")
    return load.load_export(
        spark, data_dir, vault_path, EXPORT_TIMESTAMP, AIRLINE_MODEL.only(*names)
    )
