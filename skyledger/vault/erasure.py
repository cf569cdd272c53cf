"""Erase passenger PII from the vault and prevent later changes from restoring it.

The vault stores a digest of every erased passenger id, and each load nulls the PII in ticket changes
with a matching id. Keys, dates and other values are preserved, so no versions are added or removed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.airline import PII_COLUMNS, PLACEHOLDER_PASSENGER
from skyledger.cdc.decode import QUARANTINE_TABLE
from skyledger.cdc.records import MESSAGE_KEY, field
from skyledger.functions import literals
from skyledger.model import ModelError
from skyledger.operators.frames import select_once
from skyledger.operators.joins import lookup_join, with_match_flag
from skyledger.session import run_concurrently
from skyledger.vault.stored import (
    CHANGE_LOG,
    ERASED_IDS,
    SUPERSEDED_CHANGES,
    ROLLED_BACK_CHANGES,
    Vault,
)
from skyledger.vault.tables import satellite_table
from skyledger.vault.write import replace_table

# Replaces PII in a quarantined message. It is a valid value for every PII column, so the message
# can still be replayed, and loads treat it as an erased id.
_ERASED_PLACEHOLDER = '"(erased)"'

# Matches passenger ids as JSON values, even in a truncated message. Any character of the field name
# may be written as a Unicode escape.
_ID_FIELD_PATTERN = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "passenger_id"
)
_ID_VALUE_PATTERN = rf'"{_ID_FIELD_PATTERN}"\s*:\s*("(?:[^"\\]|\\.){{0,200}}"|-?\d+)'


def erase_passengers(vault: Vault, requests: DataFrame) -> list[str]:
    """Erase the PII from every ticket version with a requested ``passenger_id``.

    Ids must match exactly; null and placeholder ids are ignored. Superseded, rolled-back and
    quarantined changes are also redacted. Nothing is written if there are no new ids.

    Affected tables are rewritten, and their old directories are deleted if this ``vault`` instance
    wrote them. The remaining directories are returned: erasure is complete only once they have
    been deleted too.
    """
    store = vault.store.refresh()
    vault.check_fit()
    tickets = vault.model["tickets"]
    if "passenger_id" not in tickets.attributes:
        raise ModelError("the vault doesn't track passenger ids")
    pii_satellites = [
        satellite_table(tickets, a) for a in tickets.attributes if a in PII_COLUMNS
    ]
    redactors = {
        SUPERSEDED_CHANGES: without_erased,
        ROLLED_BACK_CHANGES: without_erased,
        QUARANTINE_TABLE: without_erased_texts,
    }
    valid_requests = requests.filter(F.col("passenger_id") != PLACEHOLDER_PASSENGER)
    new_digests = valid_requests.selectExpr(_digest_expr("passenger_id")).distinct()
    if ERASED_IDS in store:
        new_digests = new_digests.join(store[ERASED_IDS], "digest", "left_anti")
    if not new_digests.isEmpty():
        with store.transaction():
            store.append(ERASED_IDS, new_digests)
            partitioning = vault.partitioning
            change_log = store[CHANGE_LOG]
            is_ticket = partitioning.in_group("tickets")
            redacted = partitioning.clustered(
                without_erased(vault, change_log.filter(is_ticket))
            )
            other_changes = change_log.filter(f"NOT {is_ticket}")
            # Rows are read already clustered by partition, unless the table has edits to merge.
            other_changes = (
                partitioning.clustered(other_changes)
                if store.has_edits(CHANGE_LOG)
                else other_changes
            )
            store.replace(
                CHANGE_LOG, other_changes.union(redacted), partitioning.column
            )
            ticket_changes = store[CHANGE_LOG].filter(is_ticket)
            rewrite_table = partial(replace_table, vault, partitioning.digits)
            jobs = [
                partial(rewrite_table, satellite, ticket_changes)
                for satellite in pii_satellites
            ]
            for name in redactors.keys() & store.names:
                jobs.append(
                    partial(store.replace, name, redactors[name](vault, store[name]))
                )
            run_concurrently(vault.spark, jobs)
    return store.discard_own_unused(
        [CHANGE_LOG, *redactors, *(table.name for table in pii_satellites)]
    )


def without_erased(vault: Vault, changes: DataFrame) -> DataFrame:
    """Return the changes with the PII of erased passengers set to null."""
    if ERASED_IDS not in vault.store:
        return changes
    tickets = vault.model["tickets"]
    ticket_changes = changes.filter("source_table = 'tickets'")
    passenger_id = field(tickets["passenger_id"])
    ticket_changes = ticket_changes.selectExpr("*", _digest_expr(passenger_id))
    record = F.col("record")
    is_erased = f"erased OR {passenger_id} = {literals.text(_ERASED_PLACEHOLDER)}"
    for column in tickets.kept_columns:
        if column.name in PII_COLUMNS:
            value = F.expr(f"IF({is_erased}, NULL, {field(column)})")
            record = record.withField(column.slot, value)
    redacted = with_match_flag(
        ticket_changes, ["digest"], vault[ERASED_IDS], "erased"
    ).withColumn("record", record)
    return changes.filter("source_table <> 'tickets'").unionByName(
        redacted.select(*changes.columns)
    )


def without_erased_texts(vault: Vault, messages: DataFrame) -> DataFrame:
    """Return the messages with PII redacted from the before/after images of erased passengers.

    The rest of each message is preserved so it can still be replayed. An affected message is nulled
    entirely only if it isn't valid JSON or contains an erased passenger id outside its row images.
    """
    if ERASED_IDS not in vault.store:
        return messages
    extracted_ids = messages.selectExpr(
        *MESSAGE_KEY, f"explode({_extract_ids_expr('message')}) AS id"
    )
    erased_ids = lookup_join(
        extracted_ids.selectExpr("*", _digest_expr("id")), vault[ERASED_IDS], ["digest"]
    )
    erased_ids = erased_ids.groupBy(*MESSAGE_KEY).agg(
        F.collect_set("id").alias("erased_ids")
    )
    redacted_expr = f"IF(erased_ids IS NULL, NULL, to_json({_redact_message_expr('try_parse_json(message)')}))"
    with_redacted = select_once(
        lookup_join(messages, erased_ids, MESSAGE_KEY, "left"),
        "*",
        f"{redacted_expr} AS blanked",
    )
    message_expr = f"""CASE
        WHEN erased_ids IS NULL THEN message
        WHEN NOT arrays_overlap({_extract_ids_expr("blanked")}, erased_ids) THEN blanked END"""
    return with_redacted.withColumn("message", F.expr(message_expr)).select(
        *messages.columns
    )


def _extract_ids_expr(message_expr: str) -> str:
    matches = f"regexp_extract_all({message_expr}, {literals.text(_ID_VALUE_PATTERN)})"
    return f"transform({matches}, value -> string(try_parse_json(value)))"


def _redact_message_expr(message_expr: str) -> str:
    """Build SQL that redacts the PII of ``erased_ids`` in a parsed message, enveloped or not."""

    def transform_fields(object_expr: str, var: str, value_expr: str) -> str:
        """Apply ``value_expr`` to each field of an object, bound as ``<var>_key`` and ``<var>``."""
        fields = f"try_cast({object_expr} AS map<string, variant>)"
        transformed = f"transform_values({fields}, ({var}_key, {var}) -> {value_expr})"
        return f"coalesce(to_variant_object({transformed}), {object_expr})"

    def redact_row_image(var: str) -> str:
        passenger_id = f"try_variant_get({var}, '$.passenger_id', 'string')"
        is_erased = f"{var}_key IN ('before', 'after') AND array_contains(erased_ids, {passenger_id})"
        is_pii = f"cell_key IN ({literals.texts(PII_COLUMNS)})"
        redacted_value = (
            f"IF({is_pii}, CAST({literals.text(_ERASED_PLACEHOLDER)} AS VARIANT), cell)"
        )
        return (
            f"IF({is_erased}, {transform_fields(var, 'cell', redacted_value)}, {var})"
        )

    payload = transform_fields("part", "inner_part", redact_row_image("inner_part"))
    return transform_fields(
        message_expr,
        "part",
        f"IF(part_key = 'payload', {payload}, {redact_row_image('part')})",
    )


def _digest_expr(passenger_id: str) -> str:
    return f"unhex(sha2({passenger_id}, 256)) AS digest"
