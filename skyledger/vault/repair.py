"""Repair a stored vault by recovering changes that were missing or corrupted in its feed."""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.cdc.decode import QUARANTINE_TABLE
from skyledger.cdc.mend import decode_with_repairs
from skyledger.cdc.records import (
    ENTITY_KEY,
    LOAD_DATE_EXPRESSIONS,
    MESSAGE_KEY,
    TEXT_KEY,
    to_change_records,
    with_hash_key,
)
from skyledger.cdc.snapshot import export_to_changes, find_invalid_keys
from skyledger.functions import literals
from skyledger.operators.joins import KeyFilter
from skyledger.operators.temporal import is_valid_at
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.store import DELETED_COLUMN
from skyledger.sources.tables import Export
from skyledger.vault.erasure import without_erased
from skyledger.vault.history import STARTS_VERSION, VERSION_KEY
from skyledger.vault.load import merge
from skyledger.vault.stored import CHANGE_LOG, Vault, log_period

# Identifies change log entries generated by reconciling the vault against an export.
REPAIR_TOPIC = "export_repair"


def repair_from_export(
    vault: Vault, export: Export, export_time: datetime
) -> DataFrame:
    """Merge and return a correction for each key where the export and vault differ at ``export_time``.

    Keys that already have a change at that load date are skipped, so the repair is idempotent. Later
    changes still apply. Raises ``ValueError`` if the export has a null, oversized or duplicate key.
    """
    vault.store.refresh()
    exported = without_erased(
        vault, export_to_changes(export, export_time, vault.precision)
    )
    if invalid_keys := find_invalid_keys(exported, vault.model).take(5):
        raise ValueError(f"the export has faulty keys, such as {invalid_keys}")
    ts_ms_literal = f"{literals.epoch_millis(export_time)}L"
    load_date = LOAD_DATE_EXPRESSIONS[vault.precision].replace("ts_ms", ts_ms_literal)
    join_keys = list(TEXT_KEY)
    stored = (
        vault.timeline()
        .filter(is_valid_at(load_date))
        .selectExpr(
            *join_keys,
            f"IF({STARTS_VERSION}, record, NULL) AS stored",
            "load_date AS stored_at",
        )
    )
    compared = exported.select(*join_keys, "record").join(stored, join_keys, "full")
    mismatches = compared.filter(
        f"NOT record <=> stored AND NOT stored_at <=> {load_date}"
    )
    repairs, repair_count = ScratchDir(vault.spark).keep_counted(
        with_hash_key(mismatches).selectExpr(
            *ENTITY_KEY,
            "key_text",
            f"'{REPAIR_TOPIC}' AS topic",
            "-1L AS seq",
            f"{literals.timestamp(export_time)} AS received_at",
            f"{ts_ms_literal} AS ts_ms",
            f"{load_date} AS load_date",
            "IF(stored IS NULL, 'insert', IF(record IS NULL, 'delete', 'update')) AS operation",
            "coalesce(record, stored) AS record",
        )
    )
    if repair_count:
        merge(vault, repairs)
    return repairs


def replay_quarantine(vault: Vault) -> DataFrame:
    """Atomically move quarantined messages that ``decode_with_repairs`` recovers into the vault.

    Returns each retried message with its ``fault`` and ``remaining_fault``. Recovered messages also
    have the change columns, a ``starts_version`` flag, and that version's ``load_end_date``.
    """
    scratch = ScratchDir(vault.spark)
    retryable = vault.store.refresh()[QUARANTINE_TABLE].filter(
        "fault <> 'malformed' AND message IS NOT NULL"
    )
    decoded = decode_with_repairs(retryable, vault.model)
    validated = scratch.keep(
        to_change_records(decoded, vault.model, vault.precision, "fault")
    )
    changes = validated.filter("fault IS NULL").drop("fault")
    if change_count := changes.count():
        tombstone_columns = (
            "string(NULL) AS fault",
            "string(NULL) AS message",
            f"TRUE AS {DELETED_COLUMN}",
        )
        merge(
            vault,
            changes,
            changes.selectExpr(*MESSAGE_KEY, "received_at", *tombstone_columns),
        )
    partitioning = vault.partitioning
    partition_filter = partitioning.within(
        partitioning.touched(changes, log_period("load_date"))
    )
    logged = vault.read(
        CHANGE_LOG,
        KeyFilter(changes.select(*VERSION_KEY), change_count, partition_filter),
    )
    versions = logged.filter(STARTS_VERSION).selectExpr(
        *MESSAGE_KEY, "TRUE AS starts_version", "load_end_date"
    )
    recovered = changes.join(versions, list(MESSAGE_KEY), "left").fillna(
        {"starts_version": False}
    )
    faults = retryable.select(*MESSAGE_KEY, "fault").join(
        validated.selectExpr(*MESSAGE_KEY, "fault AS remaining_fault"),
        list(MESSAGE_KEY),
    )
    return faults.join(recovered, list(MESSAGE_KEY), "left")
