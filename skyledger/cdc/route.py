"""Write the feed's changes to one typed change table per source table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.decode import read_changes
from skyledger.cdc.records import select_entity_rows
from skyledger.functions import json_values
from skyledger.model import Entity, Model
from skyledger.session import run_concurrently
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import Store


def build_change_table(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's changes, deduplicated to one row per message.

    Deletes are validated only on their key, so any invalid attribute values are set to null.
    """
    cleaned_columns = {
        column.name: F.expr(
            f"IF({json_values.is_valid_value(column.name, column)}, {column.name}, NULL)"
        )
        for column in entity.pick(entity.attributes)
    }
    return select_entity_rows(changes, entity).withColumns(cleaned_columns).distinct()


def write_change_tables(feed: DataFrame, model: Model, path: str) -> Store:
    """Overwrite the ``<source table>_changes`` table for each entity."""
    store = Store(feed.sparkSession, path)

    def write_table(changes: DataFrame, entity: Entity) -> None:
        store.replace(f"{entity.name}_changes", build_change_table(changes, entity))

    with ScratchDir(store.spark) as scratch, store.transaction():
        staged_changes = scratch.keep(read_changes(feed, model), "source_table")
        run_concurrently(
            store.spark,
            [partial(write_table, staged_changes, entity) for entity in model],
        )
    return store
