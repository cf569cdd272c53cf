"""Track the latest change per key, for jobs that need current state without history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.cdc.records import CHANGE_ORDER, ENTITY_KEY
from skyledger.operators.ordered import first_per_key, last_per_key
from skyledger.sources.partitions import KeyedTable, Partitioning
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store

LATEST_CHANGES = KeyedTable(
    "latest_changes", ENTITY_KEY, Partitioning("hash_key", "source_table")
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key by ``CHANGE_ORDER``, including deletes."""
    return last_per_key(changes, ENTITY_KEY, CHANGE_ORDER)


def current_rows(changes: DataFrame) -> DataFrame:
    return latest_changes(changes).filter("operation <> 'delete'")


def advance_latest_changes(
    store: Store, scratch: ScratchDir, changes: DataFrame
) -> DataFrame:
    """Upsert and return each key's latest change, if it is newer than the stored one.

    Only the key and ordering columns are stored, not the row data. Deletes are tracked too, so a
    late-arriving older change can't restore a deleted key.
    """
    newest_first = [f"{column} DESC" for column in CHANGE_ORDER]
    incoming = changes.drop("received_at", "key_text")
    newer_changes = scratch.keep(
        _select_rows_to_upsert(store, LATEST_CHANGES, incoming, newest_first),
        "source_table",
    )
    LATEST_CHANGES.upsert(
        store, newer_changes.select(*ENTITY_KEY, *CHANGE_ORDER), newer_changes.count()
    )
    return newer_changes


def upsert_first_per_key(
    store: Store,
    scratch: ScratchDir,
    table: KeyedTable,
    incoming: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert so the table holds the first row per key by ``order_by``. Return the upserted rows."""
    upserts, row_count = scratch.keep_counted(
        _select_rows_to_upsert(store, table, incoming, order_by)
    )
    table.upsert(store, upserts, row_count)
    return upserts


def _select_rows_to_upsert(
    store: Store, table: KeyedTable, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row per key, unless a stored row sorts before it or ties with it.

    ``incoming`` is scanned several times. The table scan is pruned to the partitions of its keys.
    """
    candidates = incoming.selectExpr("*", "TRUE AS _is_new")
    if table.name in store:
        existing = table.matching(store, incoming.select(*table.key).distinct())
        existing = existing.selectExpr("*", "FALSE AS _is_new")
        candidates = candidates.unionByName(existing, allowMissingColumns=True)
    first_rows = first_per_key(candidates, table.key, [*order_by, "_is_new"])
    return first_rows.filter("_is_new").drop("_is_new")
