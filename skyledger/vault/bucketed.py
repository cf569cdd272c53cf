"""A read-optimized, bucketed copy of the vault in which a hub's tables join without a shuffle.

Every hub, satellite and link is bucketed and sorted by the hash key of its owning entity. This
costs one shuffle per table at write time. Assembling a wide row then needs no shuffle, regardless
of how many satellites it spans or how often it is queried.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import session
from skyledger.airline import AIRLINE_MODEL
from skyledger.functions import literals
from skyledger.model import Model
from skyledger.operators.joins import KeyFilter
from skyledger.sources.files import HadoopFileSystem
from skyledger.vault.stored import Vault, VaultTables
from skyledger.vault.tables import VaultTable, entity_tables

# Stores the bucket count. It is written last, so an incomplete copy can't be opened.
_BUCKETS_MARKER_FILE = "_BUCKETS"


class BucketedVault(VaultTables):
    """Reader for a copy written by ``write_bucketed``. It can be opened from any Spark session.

    Spark gets bucketing metadata only from its catalog, so each table is registered on first read.
    """

    def __init__(self, spark: SparkSession, path: str, model: Model = AIRLINE_MODEL):
        self.spark = session.configure(spark)
        self.model = model
        self._path = path.rstrip("/")
        self._buckets = int(
            HadoopFileSystem(spark, path).read_text(
                f"{self._path}/{_BUCKETS_MARKER_FILE}"
            )
        )
        self._tables = {
            table.name: table for entity in model for table in entity_tables(entity)
        }

    def read(self, table_name: str, key_filter: KeyFilter | None = None) -> DataFrame:
        table_path = f"{self._path}/{table_name}"
        bucket_key = self._tables[table_name].hub_key
        if not self.spark.catalog.tableExists(_catalog_name(table_path)):
            schema_ddl = self.spark.read.parquet(table_path).schema.toDDL()
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {_catalog_name(table_path)} ({schema_ddl}) USING parquet
                CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self._buckets} BUCKETS
                LOCATION {literals.text(table_path)}""")
        df = self.spark.table(_catalog_name(table_path))
        return key_filter.narrow(df) if key_filter else df


def write_bucketed(
    vault: Vault, path: str, buckets: int | None = None
) -> BucketedVault:
    """Write a bucketed copy of one vault commit to ``path``, which must not already exist.

    Defaults to one bucket per key prefix of the vault, and at least one per core.
    """
    spark, path = vault.spark, path.rstrip("/")
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    buckets = buckets or max(
        16**vault.partitioning.digits, spark.sparkContext.defaultParallelism
    )

    def copy_table(table: VaultTable) -> None:
        writer = vault[table.name].repartition(buckets, table.hub_key).write
        writer = writer.bucketBy(buckets, table.hub_key).sortBy(table.hub_key)
        table_path = f"{path}/{table.name}"
        writer.saveAsTable(_catalog_name(table_path), "parquet", path=table_path)

    tables = (table for entity in vault.model for table in entity_tables(entity))
    session.run_concurrently(spark, [partial(copy_table, table) for table in tables])
    fs.create_text(f"{path}/{_BUCKETS_MARKER_FILE}", str(buckets))
    return BucketedVault(spark, path, vault.model)


def _catalog_name(table_path: str) -> str:
    return f"{table_path.rpartition('/')[2]}_{hashlib.sha256(table_path.encode()).hexdigest()[:16]}"
