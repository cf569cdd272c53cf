"""Write entries to the change log and project the hubs, links and satellites from them.

The projections read the newly written files. Each row stays in its hash key bucket, so no
additional shuffle is needed. The caller is responsible for opening the transaction.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import run_concurrently
from skyledger.sources.partitions import Partitioning, grow, record_row_count
from skyledger.sources.store import DELETED_COLUMN
from skyledger.vault.history import STARTS_VERSION, VERSION_KEY
from skyledger.vault.log import CHANGE_COLUMNS
from skyledger.vault.stored import CHANGE_LOG, LOG_PARTITIONING, Vault
from skyledger.vault.tables import VaultTable, entity_tables

_MIN_TASK_ROWS = 100_000


def replace_history(
    vault: Vault,
    timeline_df: DataFrame,
    row_counts: Mapping[str, int],
    in_key_ranges: bool = False,
) -> DataFrame:
    """Overwrite the vault with a timeline that includes ``is_first``, and report its versions.

    ``row_counts`` is an upper bound on each entity's rows and determines partition granularity. Set
    ``in_key_ranges`` to skip the shuffle when the input is already partitioned by key range.
    """
    store = vault.store
    total_rows = sum(row_counts.values())
    partitioning = replace(LOG_PARTITIONING, digits=vault.key_digits).sized(total_rows)
    entries = timeline_df.selectExpr(
        *VERSION_KEY,
        "load_end_date",
        *CHANGE_COLUMNS,
        "is_first",
        "is_first AS starts_hub_row",
        f"IF({STARTS_VERSION}, 'added', NULL) AS action",
        "timestamp(NULL) AS old_end_date",
        "FALSE AS is_vacated",
        f"{partitioning.label} AS {partitioning.column}",
    )
    entries = entries if in_key_ranges else partitioning.clustered(entries)
    store.replace(CHANGE_LOG, entries, partitioning.column)
    record_row_count(store, CHANGE_LOG, total_rows)
    written_df = store.last_written(CHANGE_LOG)
    row_counts = dict.fromkeys(vault.model.names, 0) | row_counts
    write_table = partial(replace_table, vault, partitioning.digits)
    _project(vault, written_df, partitioning, row_counts, write_table)
    return _build_write_report(written_df)


def replace_table(
    vault: Vault, digits: int, table: VaultTable, entries: DataFrame
) -> None:
    """Overwrite a hub, link or satellite from the log entries that satisfy its ``has_row`` filter.

    The log splits a key's versions across periods. Sorting them together improves compression.
    """
    partitioning = table.partitioning(digits)
    table_df = partitioning.labelled(
        entries.filter(table.has_row).selectExpr(*table.projection)
    )
    sort_columns = filter(None, (partitioning.column, *table.key))
    vault.store.replace(
        table.name, table_df.sortWithinPartitions(*sort_columns), partitioning.column
    )


def edit_history(
    vault: Vault, entries: DataFrame, in_key_ranges: bool = False
) -> DataFrame:
    """Upsert the output of ``find_changed_entries`` and report the affected versions.

    Entries flagged ``is_vacated`` are deleted, along with the rows projected from them. If the
    vault has outgrown its partitions, it is rewritten with finer partitioning.
    """
    store = vault.store
    partitioning = vault.partitioning
    updates_df = _assign_partitions(entries, partitioning)
    updates_df = updates_df if in_key_ranges else partitioning.clustered(updates_df)
    store.upsert(
        CHANGE_LOG, updates_df, (*VERSION_KEY, partitioning.column), partitioning.column
    )

    def upsert_table(table: VaultTable, entity_df: DataFrame) -> None:
        deleted_expr = f"is_vacated OR NOT ({table.has_row}) AS {DELETED_COLUMN}"
        table_partitioning = table.partitioning(partitioning.digits)
        table_df = table_partitioning.labelled(
            entity_df.selectExpr(*table.projection, deleted_expr)
        )
        store.upsert(table.name, table_df, table.key, table_partitioning.column)

    written_df = store.last_written(CHANGE_LOG)
    row_counts = count_rows_by_entity(written_df)
    _project(vault, written_df, partitioning, row_counts, upsert_table)
    if grow(store, CHANGE_LOG, partitioning, sum(row_counts.values())) != partitioning:
        replace_history(
            vault, vault[CHANGE_LOG], count_rows_by_entity(vault[CHANGE_LOG])
        )
    return _build_write_report(written_df)


def count_rows_by_entity(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("source_table").count().collect())


def _assign_partitions(entries: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Assign each entry a partition, adding a tombstone in its old partition if it has moved."""
    periods_expr = (
        f"array_distinct(array_compact(array({partitioning.period}, old_period)))"
    )
    exploded_df = entries.selectExpr(
        "*", f"posexplode({periods_expr}) AS (copy, period)"
    )
    column_exprs = {
        **{
            name: f"IF(copy = 0, {name}, NULL)"
            for name in ("record", "action", "starts_hub_row")
        },
        DELETED_COLUMN: "copy > 0 OR is_vacated",
        partitioning.column: replace(partitioning, period="period").label,
    }
    assigned_df = exploded_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return assigned_df.drop("old_period", "copy", "period")


def _project(
    vault: Vault,
    written_df: DataFrame,
    partitioning: Partitioning,
    row_counts: Mapping[str, int],
    write_table: Callable[[VaultTable, DataFrame], None],
) -> None:
    jobs = []
    for entity_name, row_count in row_counts.items():
        num_tasks = max(math.ceil(row_count / _MIN_TASK_ROWS), 1)
        entity_df = written_df.filter(partitioning.in_group(entity_name)).coalesce(
            num_tasks
        )
        hub_df, versions_df = entity_df.filter("starts_hub_row"), entity_df.filter(
            "action IS NOT NULL"
        )
        tables = entity_tables(vault.model[entity_name])
        jobs += [
            partial(write_table, table, hub_df if table.is_hub else versions_df)
            for table in tables
        ]
    run_concurrently(vault.spark, jobs)


def _build_write_report(written_df: DataFrame) -> DataFrame:
    return written_df.filter("action IS NOT NULL").selectExpr(
        "source_table",
        "hash_key",
        "load_date",
        "action",
        "old_end_date",
        f"IF({STARTS_VERSION} AND NOT is_vacated, load_end_date, NULL) AS new_end_date",
    )
