"""Maintain a replica of the source database from an export and the changes captured after it."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from skyledger.cdc.decode import QUARANTINE_TABLE, split, stage_feed
from skyledger.cdc.latest import advance_latest_changes
from skyledger.cdc.records import MESSAGE_KEY, select_entity_rows
from skyledger.functions import literals
from skyledger.model import Entity, Model
from skyledger.session import run_concurrently
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import DELETED_COLUMN, Store
from skyledger.sources.tables import Export

_MIN_ROWS_PER_TASK = 100_000


def create_replica(export: Export, replica_path: str) -> Store:
    """Initialize a replica from the exported tables, adding a null ``changed_at`` column."""
    replica = Store(export.spark, replica_path)

    def copy_table(name: str) -> None:
        replica.replace(
            name, export[name].selectExpr("*", "CAST(NULL AS TIMESTAMP) AS changed_at")
        )

    with replica.transaction():
        replica.drop(replica.names)
        run_concurrently(
            export.spark, [partial(copy_table, name) for name in export.model.names]
        )
    return replica


def apply_feed(
    replica: Store, feed: DataFrame, model: Model, export_time: datetime
) -> None:
    """Apply upserts and deletes to all tables atomically. Batches may be replayed or out of order.

    A batch reads only its keys' partitions of ``LATEST_CHANGES`` and writes only its own rows.
    """

    def merge_entity(latest: DataFrame, entity: Entity, row_count: int) -> None:
        updates = select_entity_rows(latest, entity).selectExpr(
            *entity.column_names,
            "load_date AS changed_at",
            f"operation = 'delete' AS {DELETED_COLUMN}",
        )
        replica.upsert(
            entity.name,
            updates.coalesce(row_count // _MIN_ROWS_PER_TASK + 1),
            entity.key,
        )

    with ScratchDir(replica.spark) as scratch, replica.refresh().transaction():
        changes, rejected = split(scratch.keep(stage_feed(feed, model)))
        post_export_changes = changes.filter(
            f"ts_ms > {literals.epoch_millis(export_time)}"
        )
        newer_changes = advance_latest_changes(replica, scratch, post_export_changes)
        row_counts = newer_changes.groupBy("source_table").count().collect()
        jobs = [
            partial(merge_entity, newer_changes, model[name], row_count)
            for name, row_count in row_counts
        ]
        jobs.append(partial(replica.upsert, QUARANTINE_TABLE, rejected, MESSAGE_KEY))
        run_concurrently(replica.spark, jobs)
