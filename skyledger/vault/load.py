"""Load the vault: full rebuilds, incremental merges, export loads and satellite backfills.

A load computes the affected history once for all entities and writes it to the change log. Hubs,
satellites and links are projections of those log entries, so they need no additional shuffle.
Loads are atomic and idempotent.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.decode import QUARANTINE_TABLE, read_changes, split, stage_feed
from skyledger.cdc.records import (
    LOAD_DATE_EXPRESSIONS,
    MESSAGE_KEY,
    field,
    with_hash_key,
)
from skyledger.cdc.snapshot import export_to_changes, find_invalid_keys
from skyledger.functions import literals
from skyledger.model import Model
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.session import run_concurrently
from skyledger.sources.scratch import ScratchDir, cached, materialize
from skyledger.sources.tables import Export, read_feed
from skyledger.vault import log, write
from skyledger.vault.erasure import without_erased, without_erased_texts
from skyledger.vault.history import (
    CHANGE_KEY,
    VERSION_KEY,
    find_collision_hashes,
    overruled_changes,
    build_stored_timeline,
)
from skyledger.vault.stored import (
    CHANGE_LOG,
    ERASED_IDS,
    SUPERSEDED_CHANGES,
    REJECTED_KEYS,
    ROLLED_BACK_CHANGES,
    Vault,
)
from skyledger.vault.tables import satellite_table

_LOG_COLUMNS = (*VERSION_KEY, *log.CHANGE_COLUMNS)


def load_feed(
    spark: SparkSession,
    feed_path: str,
    vault_path: str,
    model: Model = AIRLINE_MODEL,
    precision: str = "second",
) -> Vault:
    """Build or replace the vault from a complete feed. Invalid messages are quarantined."""
    vault = Vault(spark, vault_path, model, precision)
    staged = stage_feed(read_feed(spark, feed_path), model, precision)
    with ScratchDir(spark) as scratch:
        rebuild(vault, *split(stage_changes(scratch, staged, precision)))
    return vault


def merge_feed(vault: Vault, feed: DataFrame) -> DataFrame:
    """Decode and ``merge`` a batch of the raw feed. Invalid messages are quarantined."""
    staged = stage_feed(feed, vault.model, vault.precision)
    with ScratchDir(vault.spark) as scratch:
        return merge(vault, *split(stage_changes(scratch, staged, vault.precision)))


def stage_changes(scratch: ScratchDir, changes: DataFrame, precision: str) -> DataFrame:
    """Materialize changes so they are decoded once. Hash keys and load dates are derived on read."""
    materialized = scratch.keep(changes.drop("hash_key", "load_date"))
    with_load_date = materialized.withColumn(
        "load_date", F.expr(LOAD_DATE_EXPRESSIONS[precision])
    )
    return with_hash_key(with_load_date).select(*changes.columns)


def load_export(
    spark: SparkSession,
    export_path: str,
    vault_path: str,
    load_time: datetime,
    model: Model = AIRLINE_MODEL,
    precision: str = "second",
) -> Vault:
    """Run ``load_tables`` on a directory with one Parquet table per entity."""
    vault = Vault(spark, vault_path, model, precision)
    load_tables(vault, Export(spark, export_path, model), load_time)
    return vault


def load_tables(vault: Vault, export: Export, load_time: datetime) -> None:
    """Load every exported row as an insert. An initial load shuffles only the keys.

    Rows with a null, oversized or duplicate key are skipped, and their keys are recorded in
    ``REJECTED_KEYS``.
    """
    inserts = without_erased(
        vault, export_to_changes(export, load_time, vault.precision)
    )
    with cached(find_invalid_keys(inserts, vault.model)) as invalid_keys:
        if invalid_keys.count():
            _record_rejected_keys(vault, invalid_keys, load_time)
            keyed_inserts = inserts.filter("key_text IS NOT NULL")
            inserts = lookup_join(
                keyed_inserts, invalid_keys, ["source_table", "key_text"], "left_anti"
            )
        if vault.is_loaded:
            merge(vault, inserts)
        else:
            timeline = inserts.selectExpr(
                "*", "TRUE AS is_first", "timestamp(NULL) AS load_end_date"
            )
            _replace(
                vault,
                inserts,
                timeline,
                inserts.select(*_LOG_COLUMNS).filter("FALSE"),
                None,
            )


def rebuild(
    vault: Vault,
    changes: DataFrame,
    rejected: DataFrame | None = None,
    reversible: bool = True,
) -> DataFrame:
    """Replace the vault with the history built from ``changes``, and return a report like ``merge``.

    Superseded changes, which are required to roll back a load, are stored only if ``reversible``
    is set. ``changes`` is scanned multiple times.
    """
    vault.store.refresh()
    sanitized = without_erased(vault, changes).select(*_LOG_COLUMNS)
    with ScratchDir(vault.spark) as scratch:
        collision_hashes = (
            scratch.keep(find_collision_hashes(sanitized)) if reversible else None
        )
        superseded = (
            overruled_changes(sanitized, collision_hashes) if reversible else None
        )
        timeline = build_stored_timeline(sanitized, vault.precision, collision_hashes)
        return _replace(
            vault, changes, timeline, superseded, rejected, in_key_ranges=True
        )


def merge(
    vault: Vault, changes: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Merge changes, including late-arriving ones, with the same result as a full rebuild.

    Reads only the partitions containing the changed keys, recomputes end dates only for the affected
    versions, and writes only the versions that differ. Returns those versions, labeled 'added',
    'changed' or 'removed'. ``changes`` is scanned multiple times.
    """
    vault.store.refresh()
    if not vault.is_loaded:
        return rebuild(vault, changes, rejected)
    vault.check_fit()
    sanitized = without_erased(vault, changes).select(*_LOG_COLUMNS)
    with ScratchDir(vault.spark) as scratch:
        with cached(log.affected_periods(changes, vault.precision)) as periods:
            logged = union_all(
                map(scratch.keep, log.read_adjacent_entries(vault, periods))
            )
        candidates = sanitized.union(logged.select(*_LOG_COLUMNS))
        collision_hashes = scratch.keep(find_collision_hashes(candidates))
        entries = log.merge_log_entries(
            logged, sanitized, vault.precision, collision_hashes
        )
        write_history = partial(write.edit_history, vault, entries, in_key_ranges=True)
        superseded = (
            overruled_changes(candidates, collision_hashes)
            if SUPERSEDED_CHANGES in vault.store
            else None
        )
        with vault.store.transaction():
            return _write_all(vault, write_history, superseded, rejected)


def add_satellite(
    vault: Vault, feed: DataFrame, entity_name: str, attribute_name: str, data_type: str
) -> Vault:
    """Add a satellite for a new attribute, backfilled from the stored versions' source messages.

    Existing hubs, links and satellites are not rewritten. Returns the vault with the extended model.
    """
    vault.check_fit()
    model = vault.model.with_attribute(entity_name, attribute_name, data_type)
    satellite = satellite_table(model[entity_name], attribute_name)
    new_column = model[entity_name][attribute_name]
    values = materialize(
        read_changes(feed, model.only(satellite.name))
        .selectExpr(*MESSAGE_KEY, "source_table", f"{field(new_column)} AS value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    fields = (
        f"{'value' if column.slot == new_column.slot else field(column)} AS {column.slot}"
        for column in model.kept_columns
    )
    record = F.expr(f"struct({', '.join(fields)})")

    def backfill(changes: DataFrame) -> DataFrame:
        with_value = changes.join(values, [*MESSAGE_KEY, "source_table"])
        return with_value.withColumn("record", record).drop("value")

    store = vault.store
    partitioning = vault.partitioning
    entity_filter = partitioning.in_group(entity_name)
    with store.transaction():
        entries = partitioning.clustered(
            backfill(store[CHANGE_LOG].filter(entity_filter))
        )
        store.upsert(CHANGE_LOG, entries, (*VERSION_KEY, partitioning.column))
        if SUPERSEDED_CHANGES in store:
            store.upsert(
                SUPERSEDED_CHANGES, backfill(store[SUPERSEDED_CHANGES]), CHANGE_KEY
            )
        entries = partitioning.clustered(store[CHANGE_LOG].filter(entity_filter))
        write.replace_table(vault, partitioning.digits, satellite, entries)
    return Vault(vault.spark, store.root, model, vault.precision, vault.key_digits)


def _record_rejected_keys(
    vault: Vault, invalid_keys: DataFrame, load_time: datetime
) -> None:
    """Store an export's invalid keys, overwriting only the partition for ``load_time``."""
    ts_ms = literals.epoch_millis(load_time)
    timestamped = invalid_keys.selectExpr("*", f"{ts_ms}L AS ts_ms")
    with vault.store.transaction():
        vault.store.replace_partitions(REJECTED_KEYS, timestamped, "ts_ms", [ts_ms])


def _replace(
    vault: Vault,
    changes: DataFrame,
    timeline: DataFrame,
    superseded: DataFrame | None,
    rejected: DataFrame | None,
    in_key_ranges: bool = False,
) -> DataFrame:
    def write_history() -> DataFrame:
        return write.replace_history(
            vault, timeline, write.count_rows_by_entity(changes), in_key_ranges
        )

    with vault.store.transaction():
        vault.store.drop(
            set(vault.store.names) - {ERASED_IDS, REJECTED_KEYS, ROLLED_BACK_CHANGES}
        )
        vault.store.properties["precision"] = vault.precision
        return _write_all(vault, write_history, superseded, rejected)


def _write_all(
    vault: Vault,
    write_history: Callable[[], DataFrame],
    superseded: DataFrame | None,
    rejected: DataFrame | None,
) -> DataFrame:
    jobs = [write_history]
    if superseded is not None:
        jobs.append(
            partial(vault.store.upsert, SUPERSEDED_CHANGES, superseded, CHANGE_KEY)
        )
    if rejected is not None:
        rejected = without_erased_texts(vault, rejected)
        jobs.append(
            partial(vault.store.upsert, QUARANTINE_TABLE, rejected, MESSAGE_KEY)
        )
    return run_concurrently(vault.spark, jobs)[0]
