"""Look up the full stored history of a set of business keys."""

from pyspark.sql import DataFrame

from skyledger.cdc.records import ENTITY_KEY
from skyledger.functions import literals
from skyledger.model import Column, Entity
from skyledger.operators.frames import union_all
from skyledger.operators.joins import ApproximateKeyFilter, lookup_join
from skyledger.sources.partitions import AffectedBucket
from skyledger.sources.scratch import ScratchDir
from skyledger.vault.stored import Vault
from skyledger.vault.tables import VaultTable, parent_column, entity_tables

_VALUE_COLUMN_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp",
}


def key_history(vault: Vault, keys: DataFrame) -> DataFrame:
    """Return all vault rows for each distinct ``source_table`` and padded ``key_text`` in ``keys``.

    This includes the key's hub row and all versions in its satellites and in the links its table
    owns. A satellite's value is in ``text_value``, ``number_value`` or ``time_value``, depending on
    its type. For a link, ``text_value`` is the parent hub's hash key. An unmatched key, including a
    null one, produces a single row with a null ``vault_table``.

    Reads only the requested entities' tables, pruned to the keys' hash prefix partitions.
    """
    scratch = ScratchDir(vault.spark)
    partitioning = vault.partitioning
    requested_keys = keys.select("source_table", "key_text").distinct()
    requested_keys = scratch.keep(
        requested_keys.selectExpr("*", "md5(key_text) AS hash_key")
    )
    is_valid_key = f"source_table IN ({literals.texts(vault.model.names)}) AND key_text IS NOT NULL"
    buckets = partitioning.touched(requested_keys.filter(is_valid_key))
    buckets_by_entity = {
        e: [b.ungrouped() for b in buckets if b.group == e.name] for e in vault.model
    }
    entities = [
        entity for entity in vault.model if buckets_by_entity[entity]
    ] or vault.model.entities[:1]
    stored_rows = scratch.keep(
        union_all(
            _read_stored_rows(
                vault,
                entity,
                requested_keys,
                buckets_by_entity[entity],
                partitioning.digits,
            )
            for entity in entities
        )
    )
    unmatched_keys = requested_keys.join(
        stored_rows.filter("is_hub"), list(ENTITY_KEY), "left_anti"
    )
    rows = lookup_join(stored_rows, requested_keys, ENTITY_KEY).unionByName(
        unmatched_keys, allowMissingColumns=True
    )
    validity_columns = ("load_date", "load_end_date")
    return rows.select(
        "source_table",
        "key_text",
        "vault_table",
        *validity_columns,
        *_VALUE_COLUMN_TYPES,
    )


def _read_stored_rows(
    vault: Vault,
    entity: Entity,
    requested_keys: DataFrame,
    buckets: list[AffectedBucket],
    digits: int,
) -> DataFrame:
    entity_keys = requested_keys.filter(f"source_table = '{entity.name}'")
    key_count = sum(b.rows for b in buckets)
    columns_by_table = {
        entity.satellite(a): {_value_column(entity[a]): a} for a in entity.attributes
    }
    columns_by_table |= {
        link.name: {"text_value": parent_column(entity, link)} for link in entity.links
    }

    def read_table_rows(table: VaultTable) -> DataFrame:
        partition_filter = table.partitioning(digits).within(buckets)
        key_filter = ApproximateKeyFilter(
            entity_keys.selectExpr(f"hash_key AS {table.hub_key}"),
            key_count,
            partition_filter,
        )
        value_columns = columns_by_table.get(table.name, {})
        return vault.read(table.name, key_filter).selectExpr(
            f"{table.hub_key} AS hash_key",
            f"'{entity.name}' AS source_table",
            f"'{table.name}' AS vault_table",
            f"{table.is_hub} AS is_hub",
            "load_date",
            f"{'timestamp(NULL)' if table.is_hub else 'load_end_date'} AS load_end_date",
            *(
                f"{type_}({value_columns.get(name, 'NULL')}) AS {name}"
                for name, type_ in _VALUE_COLUMN_TYPES.items()
            ),
        )

    return union_all(map(read_table_rows, entity_tables(entity)))


def _value_column(column: Column) -> str:
    if column.kind in ("date", "timestamp"):
        return "time_value"
    return (
        "text_value" if column.spark_type in ("string", "boolean") else "number_value"
    )
