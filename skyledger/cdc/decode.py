"""Decode raw CDC messages into typed change records and classify invalid messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc.records import MESSAGE_KEY, to_change_records, case_by_entity, field
from skyledger.functions import json_values, literals
from skyledger.model import Column, Entity, Model
from skyledger.operators.frames import select_once, repartition_to_cores
from skyledger.sources.tables import TOPIC_PREFIX

QUARANTINE_TABLE = "quarantine"

# Error codes for messages that may contain a change to load. The other codes mark normal traffic
# with no change data: tombstones, heartbeats and tables outside the model.
REPAIRABLE_ERRORS = ("malformed", "no_payload", "bad_time", "bad_row")

# Messages are compared by digest to avoid shuffling their full text.
MESSAGE_DIGEST = "unhex(sha2(message, 256))"

_DELIVERY_COLUMNS = (*MESSAGE_KEY, "received_at", "message")

_MAX_EPOCH_MILLIS = 253_402_300_799_999
_IS_VALID_TIMESTAMP = f"ts_ms >= 0 AND ts_ms <= {_MAX_EPOCH_MILLIS}"

_PAYLOAD = f"{json_values.get_parsed_object('parsed')}.payload"
_BEFORE = f"{_PAYLOAD}.before"
_AFTER = f"{_PAYLOAD}.after"
_OPERATION = f"""CASE
    WHEN {_AFTER} IS NOT NULL THEN IF({_BEFORE} IS NULL, 'insert', 'update')
    WHEN {_BEFORE} IS NOT NULL THEN 'delete' END"""


def _image_field_types(model: Model) -> dict[str, str]:
    """Map each row image field to its parse type. An image may come from any source table."""
    types: dict[str, str] = {}
    for column in model.columns:
        parse_type = json_values.field_type(column)
        types[column.name] = (
            parse_type
            if types.get(column.name, parse_type) == parse_type
            else "variant"
        )
    return types


def message_schema(model: Model) -> str:
    """Return the DDL schema of the message fields needed for decoding."""
    image = f"struct<{', '.join(f'{n}: {type_}' for n, type_ in _image_field_types(model).items())}>"
    images = f"before: {image}, after: {image}"
    return f"payload: struct<{images}, source: struct<table: string>, ts_ms: bigint>"


def decode(feed: DataFrame, model: Model, with_old_image: bool = False) -> DataFrame:
    """Parse and validate every feed row in a single pass. Supports streaming DataFrames.

    Adds ``fault`` (null for a valid change), ``source_table``, ``operation``, ``ts_ms``, the typed
    ``record`` and, if ``with_old_image`` is set, the untyped ``old_image``.
    """
    return validate_payloads(
        parse_payloads(feed, model), model, *(["old_image"] if with_old_image else [])
    )


def parse_payloads(feed: DataFrame, model: Model) -> DataFrame:
    """Parse each message's payload into columns, with the row data as the untyped ``image``."""
    parse_expr = json_values.parse_object("message", message_schema(model))
    return (
        repartition_to_cores(feed)
        .selectExpr(*_DELIVERY_COLUMNS, f"{parse_expr} AS parsed")
        .selectExpr(
            *_DELIVERY_COLUMNS,
            f"{json_values.is_object('parsed', 'message')} AS is_object",
            f"{_PAYLOAD} IS NOT NULL AS has_payload",
            f"{_PAYLOAD}.source.table AS source_table",
            f"{_OPERATION} AS operation",
            f"{_PAYLOAD}.ts_ms AS ts_ms",
            f"coalesce({_AFTER}, {_BEFORE}) AS image",
            f"{_BEFORE} AS old_image",
        )
    )


def validate_payloads(
    payloads: DataFrame, model: Model, *extra_columns: str
) -> DataFrame:
    """Validate parsed payloads, adding the typed ``record`` and the ``fault`` error code."""
    fault_expr = f"""CASE
        WHEN message IS NULL THEN 'tombstone'
        WHEN NOT is_object THEN 'malformed'
        WHEN NOT has_payload THEN 'no_payload'
        WHEN (source_table IN ({literals.texts(model.names)})) IS NOT TRUE THEN 'other_table'
        WHEN operation IS NULL THEN 'no_image'
        WHEN ({_IS_VALID_TIMESTAMP}) IS NOT TRUE THEN 'bad_time'
        WHEN ({case_by_entity(model, _row_is_valid)}) IS NOT TRUE THEN 'bad_row' END"""
    return select_once(
        with_typed_record(payloads, model, "image", "record"),
        *_DELIVERY_COLUMNS,
        f"{fault_expr} AS fault",
        "source_table",
        "operation",
        f"IF({_IS_VALID_TIMESTAMP}, ts_ms, NULL) AS ts_ms",
        "record",
        *extra_columns,
    )


def with_typed_record(
    df: DataFrame, model: Model, image_col: str, output_col: str
) -> DataFrame:
    """Add a row image as a typed struct of all model columns. Invalid strings are retained.

    Timestamps use a separate projection, or the generated method would be too large to compile.
    """
    field_types = _image_field_types(model)
    value_exprs = {
        c: f"{json_values.value(f'{image_col}.{c.name}', field_types[c.name], c)} AS {c.slot}"
        for c in model.columns
    }
    timestamp_slots = {
        column: column.slot for column in value_exprs if column.kind == "timestamp"
    }
    with_timestamps = select_once(df, "*", *map(value_exprs.get, timestamp_slots))
    record_expr = (
        f"struct({', '.join((value_exprs | timestamp_slots).values())}) AS {output_col}"
    )
    return select_once(with_timestamps, *df.columns, record_expr)


def _row_is_valid(entity: Entity) -> str:
    def column_is_valid(column: Column) -> str:
        has_valid_value = json_values.is_valid_value(field(column), column)
        is_absent = json_values.is_absent(f"image.{column.name}")
        return (
            f"({has_valid_value} OR {is_absent})"
            if column.nullable
            else has_valid_value
        )

    strict_attributes = [
        c for c in entity.columns if c.name not in entity.key and not c.lenient
    ]
    key_is_valid = " AND ".join(map(column_is_valid, entity.key_columns))
    attributes_are_valid = (
        " AND ".join(map(column_is_valid, strict_attributes)) or "TRUE"
    )
    return f"{key_is_valid} AND (operation = 'delete' OR {attributes_are_valid})"


def prefilter_messages(feed: DataFrame, model: Model) -> DataFrame:
    """Filter out messages that can't belong to a model table, before parsing them.

    The payload determines the source table, so other topics are searched too. In JSON, a table
    name either appears verbatim or contains ``\\u00..`` escapes, so no valid change is dropped.
    """
    topics = literals.texts(TOPIC_PREFIX + name for name in model.names)
    search_terms = [f'"{name}"' for name in model.names] + ["\\u00"]
    contains_term = " OR ".join(
        f"contains(message, {literals.text(term)})" for term in search_terms
    )
    return feed.filter(f"topic IN ({topics}) OR {contains_term}")


def read_changes(feed: DataFrame, model: Model, precision: str = "second") -> DataFrame:
    """Return the feed's changes to the model's tables, without deduplicating redeliveries."""
    return extract_changes(
        decode(prefilter_messages(feed, model), model), model, precision
    )


def extract_changes(
    decoded: DataFrame, model: Model, precision: str = "second"
) -> DataFrame:
    """Return the valid decoded messages as change records with keys and load dates."""
    return to_change_records(decoded.filter("fault IS NULL"), model, precision)


def stage_feed(feed: DataFrame, model: Model, precision: str = "second") -> DataFrame:
    """Return valid changes and repairable messages, to be materialized and passed to ``split``."""
    is_valid_or_repairable = (
        f"fault IS NULL OR fault IN ({literals.texts(REPAIRABLE_ERRORS)})"
    )
    error_columns = ("fault", "IF(fault IS NULL, NULL, message) AS message")
    return to_change_records(
        decode(feed, model).filter(is_valid_or_repairable),
        model,
        precision,
        *error_columns,
    )


def split(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a staged feed into valid changes and deduplicated rows to quarantine."""
    rejected = staged.filter("fault IS NOT NULL")
    return (
        staged.filter("fault IS NULL").drop("fault", "message"),
        rejected.select(*MESSAGE_KEY, "received_at", "fault", "message").distinct(),
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return each rejected message with its error code and delivery count."""
    return (
        decoded.filter("fault IS NOT NULL")
        .groupBy("topic", "seq", "received_at", "fault", "message")
        .agg(F.expr("count(*) AS deliveries"))
        .select("topic", "seq", "received_at", "fault", "deliveries", "message")
    )
