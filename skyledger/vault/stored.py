"""Read a stored vault as individual tables, joined wide rows, or a union of all tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.decode import QUARANTINE_TABLE
from skyledger.functions import keys, literals
from skyledger.model import Entity, Model, ModelError
from skyledger.operators.frames import union_all
from skyledger.operators.joins import KeyFilter, lookup_join
from skyledger.operators.temporal import is_valid_at, open_versions
from skyledger.sources.partitions import Partitioning, drop_partition_column
from skyledger.sources.store import Store
from skyledger.vault.tables import key_column, parent_column, entity_tables

# All effective changes, including deletes. Merges use it to sequence late-arriving changes.
CHANGE_LOG = "change_log"
# Changes superseded by a later change with the same load date.
SUPERSEDED_CHANGES = "overruled_changes"
# Changes that were rolled back from the vault.
ROLLED_BACK_CHANGES = "withdrawn_changes"
# Exported rows that couldn't be loaded.
REJECTED_KEYS = "set_aside"
# Hashes of the passenger IDs whose personal data must not be stored in the vault.
ERASED_IDS = "erased_ids"
_AUXILIARY_TABLES = {
    CHANGE_LOG,
    SUPERSEDED_CHANGES,
    ROLLED_BACK_CHANGES,
    QUARANTINE_TABLE,
    REJECTED_KEYS,
    ERASED_IDS,
}
# Metadata recorded on each change log write, for the tables projected from the log.
_WRITE_METADATA_COLUMNS = ("starts_hub_row", "action", "old_end_date", "is_vacated")


def log_period(end_date_expr: str) -> str:
    """Return SQL for an entry's end month, or 'open' (which sorts after all months) if it has none."""
    return f"coalesce(date_format({end_date_expr}, 'yyyy-MM'), 'open')"


LOG_PARTITIONING = Partitioning("hash_key", "source_table", log_period("load_end_date"))


class VaultTables(ABC):
    """Read access to a model's hubs, links and satellites, individually or joined into wide rows."""

    model: Model

    @abstractmethod
    def read(self, table_name: str, among: KeyFilter | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``among``."""

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.read(table_name)

    def packed(self) -> "VaultTables":
        """Return a view with 16-byte binary hash keys, which halves their shuffle size in joins."""
        return _BinaryKeyTables(self)

    def hub(self, entity_name: str) -> DataFrame:
        """Return an entity's hash keys with their business keys and ``hub_load_date``."""
        entity = self.model[entity_name]
        return self[entity.hub].selectExpr(
            "hash_key", "load_date AS hub_load_date", *entity.key
        )

    def current(
        self, entity_name: str, *part_names: str, among: KeyFilter | None = None
    ) -> DataFrame:
        """Return an entity's current rows with the given attributes and links (all by default).

        A link is selected by its role and adds ``<role>_link_key`` and ``<role>_hash_key``. If
        ``among`` is given, each table is filtered to those keys before the join.
        """
        base_df, *other_dfs = map(
            open_versions, self._parts(self.model[entity_name], part_names, among)
        )
        value_dfs = (df.drop("load_date", "load_end_date") for df in other_dfs)
        return reduce(
            lambda acc, df: acc.join(df, "hash_key", "left"), value_dfs, base_df
        )

    def current_as(
        self,
        role: str,
        entity_name: str,
        *part_names: str,
        among: KeyFilter | None = None,
    ) -> DataFrame:
        """Return ``current`` rows with the key aliased to ``<role>_hash_key``, for joining to a link."""
        return self.current(entity_name, *part_names, among=among).selectExpr(
            f"hash_key AS {role}_hash_key",
            "* EXCEPT (hash_key, load_date, load_end_date)",
        )

    def as_of(self, entity_name: str, as_of_time: datetime) -> DataFrame:
        """Return a point-in-time snapshot of an entity's key, attributes and ``load_date``."""
        entity = self.model[entity_name]
        is_valid = is_valid_at(literals.timestamp(as_of_time))
        base_df, *other_dfs = (
            df.filter(is_valid) for df in self._parts(entity, entity.attributes)
        )
        value_dfs = (df.drop("load_date", "load_end_date") for df in other_dfs)
        wide_df = reduce(
            lambda acc, df: acc.join(df, "hash_key", "left"), value_dfs, base_df
        )
        keyed_df = wide_df.join(self.hub(entity_name), "hash_key")
        return keyed_df.select("load_date", *entity.key, *entity.attributes)

    def version_spans(self) -> DataFrame:
        """Return the source table, keys, hub load date and validity interval of every version."""

        def get_entity_spans(entity: Entity) -> DataFrame:
            versions_df = self._parts(entity, entity.attributes[:1])[0]
            return lookup_join(
                versions_df, self.hub(entity.name), ["hash_key"]
            ).selectExpr(
                f"'{entity.name}' AS source_table",
                "hash_key",
                f"{keys.key_text(entity.key_columns)} AS key_text",
                "load_date",
                "load_end_date",
                "hub_load_date",
            )

        return union_all(
            get_entity_spans(entity)
            for entity in self.model
            if entity.attributes or entity.links
        )

    def history(self, entity_name: str) -> DataFrame:
        """Rebuild all versions of an entity as wide rows from its hub, satellites and links."""
        entity = self.model[entity_name]
        base_df, *other_dfs = self._parts(entity, ())
        value_dfs = (df.drop("load_end_date") for df in other_dfs)
        join_keys = ["hash_key", "load_date"]
        wide_df = reduce(
            lambda acc, df: acc.join(df, join_keys, "left"), value_dfs, base_df
        )
        return lookup_join(wide_df, self.hub(entity_name), ["hash_key"]).selectExpr(
            "hash_key",
            "hub_load_date",
            "load_date",
            "load_end_date",
            *entity.key,
            *entity.attributes,
            *(f"{link.role}_link_key" for link in entity.links),
            *(f"{link.role}_hash_key" for link in entity.links),
        )

    def publish(self) -> None:
        """Register every hub, link and satellite as a temporary view."""
        for name in self.model.table_names:
            self[name].createOrReplaceTempView(name)

    def _parts(
        self, entity: Entity, part_names: Sequence[str], among: KeyFilter | None = None
    ) -> list[DataFrame]:
        sources = {name: (entity.satellite(name), name) for name in entity.attributes}
        for link in entity.links:
            sources[link.role] = (
                link.name,
                f"{key_column(link.name)} AS {link.role}_link_key",
                f"{parent_column(entity, link)} AS {link.role}_hash_key",
            )
        common_exprs = (
            f"{key_column(entity.hub)} AS hash_key",
            "load_date",
            "load_end_date",
        )
        selected = (sources[name] for name in part_names or sources)
        return [
            self.read(name, among).selectExpr(*common_exprs, *value_exprs)
            for name, *value_exprs in selected
        ]


class _BinaryKeyTables(VaultTables):
    def __init__(self, tables: VaultTables):
        self.model, self._tables = tables.model, tables
        parent_columns = (
            parent_column(entity, link)
            for entity in self.model
            for link in entity.links
        )
        self._keys = {
            "hash_key",
            *map(key_column, self.model.table_names),
            *parent_columns,
        }

    def packed(self) -> VaultTables:
        return self

    def read(self, table_name: str, among: KeyFilter | None = None) -> DataFrame:
        df = self._tables.read(table_name, among)
        return df.withColumns({c: F.unhex(c) for c in df.columns if c in self._keys})


class Vault(VaultTables):
    """The vault stored at ``path``. All reads through one instance see the same commit.

    Tables are partitioned by a hash key prefix whose length scales with the vault's size. If the
    vault is expected to grow, set ``key_digits`` to start with a longer prefix and reduce rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model = AIRLINE_MODEL,
        precision: str = "second",
        key_digits: int = 0,
    ):
        self.spark = spark
        self.model = model
        self.precision = precision
        self.key_digits = key_digits
        self.store = Store(spark, path)

    def read(self, table_name: str, among: KeyFilter | None = None) -> DataFrame:
        return drop_partition_column(self.store.read(table_name, among))

    @property
    def partitioning(self) -> Partitioning:
        """The partitioning scheme of the stored change log."""
        return LOG_PARTITIONING.as_stored(self.store, CHANGE_LOG)

    @property
    def is_loaded(self) -> bool:
        return CHANGE_LOG in self.store

    def check_fit(self) -> None:
        """Raise ``ModelError`` if the stored vault was built with a different model or precision."""
        mismatched_tables = (set(self.store.names) - _AUXILIARY_TABLES) ^ set(
            self.model.table_names
        )
        if mismatched_tables:
            raise ModelError(
                f"model and stored vault differ in {', '.join(sorted(mismatched_tables))}"
            )
        if (stored_precision := self.store.properties["precision"]) != self.precision:
            raise ModelError(
                f"the stored vault has load dates to the {stored_precision}"
            )

    def timeline(self) -> DataFrame:
        """Return the stored changes with end dates, for jobs that consume changes or versions."""
        return self[CHANGE_LOG].drop("is_first", *_WRITE_METADATA_COLUMNS)

    def changes(self) -> DataFrame:
        """Return every distinct loaded change, with ``counts`` false for superseded changes."""
        if SUPERSEDED_CHANGES not in self.store:
            raise ModelError("the vault was built without its overruled changes")
        effective_df = self.timeline().selectExpr("*", "TRUE AS counts")
        superseded_df = self[SUPERSEDED_CHANGES].selectExpr("*", "FALSE AS counts")
        return effective_df.unionByName(superseded_df, allowMissingColumns=True)

    def rows(self, *extra_exprs: str) -> DataFrame:
        """Return each stored row's table, key, validity interval and source, plus ``extra_exprs``."""
        versioned_entities = [
            entity for entity in self.model if entity.attributes or entity.links
        ]
        link_keys = [
            key_column(link.name)
            for entity in versioned_entities
            for link in entity.links
        ]
        owner_keys = [
            f"IF(record_source = '{entity.name}', {key_column(entity.hub)}, NULL)"
            for entity in versioned_entities
        ]
        select_exprs = (
            "table_name AS vault_table",
            f"coalesce({', '.join(['hash_key', *owner_keys])}) AS _owner",
            f"coalesce({', '.join([*link_keys, '_owner'])}) AS own_key",
            "load_date",
            f"{'load_end_date' if versioned_entities else 'timestamp(NULL)'} AS load_end_date",
            "record_source",
            "IF(hash_key IS NULL, unix_micros(load_date), 0) AS _version",
            *extra_exprs,
        )
        row_key = ("_owner", "_version", "vault_table")
        table_groups = (
            entity_tables(entity) for entity in self.model if entity.attributes
        )
        base_satellite_by_table = {
            other.name: base.name
            for _, base, *others in table_groups
            for other in others
        }
        union_df = self.store.stacked(
            self.model.table_names, select_exprs, row_key, base_satellite_by_table
        )
        return union_df.drop("_owner", "_version").withColumnRenamed(
            "own_key", "hash_key"
        )

    def summary(self) -> DataFrame:
        """Return row counts, key counts and the load date range per table, including empty tables."""
        stats_df = (
            self.rows()
            .groupBy("vault_table")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count(DISTINCT unhex(hash_key)) AS key_count"),
                F.expr("count_if(load_end_date IS NULL) AS open_rows"),
                F.expr("min(load_date) AS first_load_date"),
                F.expr("max(load_date) AS last_load_date"),
            )
        )
        name_literals = literals.texts(self.model.table_names)
        tables_df = self.spark.sql(
            f"SELECT explode(array({name_literals})) AS vault_table"
        )
        return tables_df.join(stats_df, "vault_table", "left").fillna(0)
