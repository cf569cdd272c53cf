"""Convert exported rows to inserts, to bootstrap a vault or repair a feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.records import to_change_records, case_by_entity, field
from skyledger.functions import json_values, keys, literals
from skyledger.model import Entity, Model
from skyledger.operators.frames import union_all
from skyledger.sources.tables import TOPIC_PREFIX, Export

_JSON_OPTIONS = """map(
    'ignoreNullFields', 'false',
    'timeZone', 'UTC',
    'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")"""


def export_to_changes(
    export: Export, export_time: datetime, precision: str = "second"
) -> DataFrame:
    """Convert each exported row to an insert at ``export_time``, without a JSON round trip."""
    inserts = union_all(
        export[entity.name].selectExpr(
            *_insert_metadata_columns(entity, export_time),
            f"{_record_struct(export.model, entity)} AS record",
        )
        for entity in export.model
    )
    return to_change_records(inserts, export.model, precision)


def find_invalid_keys(inserts: DataFrame, model: Model) -> DataFrame:
    """Find null, too-long or duplicate keys in ``export_to_changes`` output, with a ``problem``."""
    key_is_valid = case_by_entity(
        model,
        lambda e: " AND ".join(
            json_values.is_valid_value(field(c), c) for c in e.key_columns
        ),
    )
    problem_expr = f"""CASE
        WHEN key_text IS NULL THEN 'null_key'
        WHEN NOT bool_and({key_is_valid}) THEN 'key_too_long'
        WHEN count(*) > 1 THEN 'repeated_key' END AS problem"""
    by_key = inserts.groupBy("source_table", "key_text")
    return by_key.agg(F.expr(problem_expr), F.expr("count(*) AS row_count")).filter(
        "problem IS NOT NULL"
    )


def export_to_messages(export: Export, export_time: datetime) -> DataFrame:
    """Convert each exported row to a feed row, plus its table, key text, operation and time."""
    return union_all(
        export[entity.name].selectExpr(
            *_insert_metadata_columns(entity, export_time),
            f"{keys.key_text(entity.key_columns)} AS key_text",
            f"to_json({_image_struct(entity, entity.key)}, {_JSON_OPTIONS}) AS message_key",
            f"to_json({_envelope_struct(entity, export_time)}, {_JSON_OPTIONS}) AS message",
        )
        for entity in export.model
    )


def _insert_metadata_columns(entity: Entity, export_time: datetime) -> list[str]:
    # A negative seq can't collide with a topic offset, and gives precedence to a real change in the
    # same millisecond. Hashing avoids global row numbering and is deterministic across reruns.
    ts_ms = f"{literals.epoch_millis(export_time)}L"
    seq = f"-1 - shiftrightunsigned(xxhash64({ts_ms}, {keys.key_text(entity.key_columns)}), 1)"
    return [
        f"'{TOPIC_PREFIX}{entity.name}' AS topic",
        f"{seq} AS seq",
        f"{literals.timestamp(export_time)} AS received_at",
        f"'{entity.name}' AS source_table",
        "'insert' AS operation",
        f"{ts_ms} AS ts_ms",
    ]


def _record_struct(model: Model, entity: Entity) -> str:
    value_exprs = {
        column.slot: keys.trim_char_padding(column, column.name)
        for column in entity.kept_columns
    }
    fields = (
        f"{value_exprs.get(c.slot, 'NULL')}::{c.spark_type} AS {c.slot}"
        for c in model.kept_columns
    )
    return f"struct({', '.join(fields)})"


def _image_struct(entity: Entity, column_names: Sequence[str]) -> str:
    fields = (
        f"{keys.pad_char(c, c.name)} AS {c.name}" for c in entity.pick(column_names)
    )
    return f"struct({', '.join(fields)})"


def _envelope_struct(entity: Entity, export_time: datetime) -> str:
    return f"""named_struct(
        'schema', named_struct('type', 'struct', 'name', '{TOPIC_PREFIX}{entity.name}.Envelope'),
        'payload', named_struct(
            'before', CAST(NULL AS STRING),
            'after', {_image_struct(entity, entity.column_names)},
            'source', named_struct('table', '{entity.name}'),
            'op', 'r',
            'ts_ms', {literals.epoch_millis(export_time)}L))"""
