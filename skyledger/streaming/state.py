"""State for incremental aggregation: the current rows and the changes a micro-batch makes to them.

Each row is stored once per lookup column, partitioned by a hash of that column's value, so a batch
reads only the partitions containing rows it can affect.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.decode import read_changes
from skyledger.cdc.records import (
    CHANGE_ORDER,
    ENTITY_KEY,
    case_by_entity,
    field,
    select_entity_rows,
)
from skyledger.model import Entity, Model
from skyledger.operators.frames import union_all
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.ordered import last_per_key
from skyledger.sources.partitions import KeyedTable, Partitioning
from skyledger.sources.scratch import ScratchDir, cached
from skyledger.sources.store import Store

# Deletes are kept as tombstones so that an older change can't restore a deleted key.
CURRENT_ROWS = KeyedTable(
    "current_rows",
    ("anchor", "filed_by", "hash_key"),
    Partitioning("anchor", "filed_by"),
)


class BatchState:
    """Current rows before and after a batch. ``lookup_columns`` maps each entity to its indexes."""

    def __init__(
        self,
        store: Store,
        scratch: ScratchDir,
        batch: DataFrame,
        model: Model,
        lookup_columns: Mapping[str, Sequence[str]],
    ):
        self._store = store
        self._model = model
        self._lookups = lookup_columns
        self._is_first = CURRENT_ROWS.name not in store
        with cached(
            read_changes(batch, model).drop("received_at", "key_text")
        ) as changes:
            candidates = changes.selectExpr("*", "FALSE AS is_stored")
            if not self._is_first:
                lookup_keys = self._filed(changes, 1).select(*CURRENT_ROWS.key)
                stored = CURRENT_ROWS.matching(store, lookup_keys, loosely=True)
                candidates = candidates.union(
                    stored.selectExpr(*changes.columns, "TRUE")
                )
            binary_keyed = candidates.withColumn("hash_key", F.unhex("hash_key"))
            latest = last_per_key(
                binary_keyed, ENTITY_KEY, [*CHANGE_ORDER, "is_stored"]
            )
            updates = latest.filter("NOT is_stored").drop("is_stored")
            updates = updates.withColumn("hash_key", F.lower(F.hex("hash_key")))
            self._newer, self._size = scratch.keep_counted(updates)

    def record(self) -> None:
        """Upsert the batch's rows into the state table. Later lookups see them as prior state."""
        num_indexes = max(map(len, self._lookups.values()))
        CURRENT_ROWS.upsert(
            self._store, self._filed(self._newer, num_indexes), num_indexes * self._size
        )

    def changed(self, column_expr: str, *entity_names: str) -> DataFrame:
        """Select an expression from the entities' rows that the batch changed or deleted."""
        return union_all(
            select_entity_rows(self._newer, self._model[n]).selectExpr(column_expr)
            for n in entity_names
        )

    def flagged(
        self, df: DataFrame, flag_column: str, key_expr: str, *entity_names: str
    ) -> DataFrame:
        """Add a boolean column marking the rows whose join key matches a ``changed`` row."""
        changed_keys = self.changed(key_expr, *entity_names)
        flags = changed_keys.distinct().selectExpr("*", f"TRUE AS {flag_column}")
        joined = df.join(
            broadcast_if_small(flags, self._size), changed_keys.columns, "left"
        )
        return joined.fillna({flag_column: False})

    def hub(self, entity_name: str) -> DataFrame:
        """Return all keys seen, even deleted ones. ``was`` marks those known before the batch."""
        entity = self._model[entity_name]
        seen_keys = select_entity_rows(self._newer, entity).selectExpr(
            *entity.key, "FALSE AS was"
        )
        if not self._is_first:
            stored = select_entity_rows(self._stored(entity_name, {}), entity)
            seen_keys = seen_keys.union(stored.selectExpr(*entity.key, "TRUE"))
        return seen_keys.groupBy(*entity.key).agg(F.expr("bool_or(was) AS was"))

    def rows(
        self, entity_name: str, prefix: str, **key_filters: DataFrame
    ) -> DataFrame:
        """Return the rows current before (``<prefix>_was``) or after (``<prefix>_is``) the batch.

        ``key_filters`` maps lookup columns to DataFrames containing a column of the same name. If
        given, only the stored rows that match one of those values are read.
        """
        columns = [
            f"{field(c)} AS {c.name}" for c in self._model[entity_name].kept_columns
        ]

        def select_active(
            changes: DataFrame, was_current: str, is_current: str
        ) -> DataFrame:
            active = changes.filter(
                f"source_table = '{entity_name}' AND operation <> 'delete'"
            )
            return active.selectExpr(
                *columns,
                f"{was_current} AS {prefix}_was",
                f"{is_current} AS {prefix}_is",
            )

        new_rows = select_active(self._newer, was_current="FALSE", is_current="TRUE")
        if self._is_first:
            return new_rows
        old_rows = self.flagged(
            self._stored(entity_name, key_filters), "replaced", "hash_key", entity_name
        )
        return new_rows.union(
            select_active(old_rows, was_current="TRUE", is_current="NOT replaced")
        )

    def _stored(
        self, entity_name: str, key_filters: Mapping[str, DataFrame]
    ) -> DataFrame:
        if not key_filters:
            return CURRENT_ROWS.group(
                self._store, f"{entity_name}.{self._lookups[entity_name][0]}"
            )
        index_keys = (
            df.selectExpr(*_index_key_exprs(entity_name, c, c))
            for c, df in key_filters.items()
        )
        matched = CURRENT_ROWS.matching(self._store, union_all(index_keys).distinct())
        return (
            last_per_key(matched, ["hash_key"], ["filed_by"])
            if len(key_filters) > 1
            else matched
        )

    def _filed(self, changes: DataFrame, num_indexes: int) -> DataFrame:
        """Explode each change into one row for each of its first ``num_indexes`` lookup columns."""

        def index_keys_expr(entity: Entity) -> str:
            columns = entity.pick(self._lookups[entity.name][:num_indexes])
            key_exprs = (
                ", ".join(_index_key_exprs(entity.name, c.name, field(c)))
                for c in columns
            )
            return (
                f"array({', '.join(f'struct({key_expr})' for key_expr in key_exprs)})"
            )

        return changes.selectExpr(
            "*", f"inline({case_by_entity(self._model, index_keys_expr)})"
        )


def _index_key_exprs(entity_name: str, column: str, value_expr: str) -> tuple[str, str]:
    return (
        f"md5(string({value_expr})) AS anchor",
        f"'{entity_name}.{column}' AS filed_by",
    )
