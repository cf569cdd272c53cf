"""Intermediate results of staging the feed and the export, for tracing rows into the vault."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.airline import AIRLINE_MODEL, EXPORT_TIMESTAMP
from skyledger.cdc import decode
from skyledger.cdc.records import MESSAGE_KEY, case_by_entity, field, project_record
from skyledger.cdc.snapshot import export_to_changes
from skyledger.functions import keys
from skyledger.inputs import read_input_changes, read_input_feed
from skyledger.model import Column
from skyledger.operators.frames import select_once, union_all
from skyledger.sources.tables import Export

_HAS_PAYLOAD = "fault IS NULL OR fault NOT IN ('tombstone', 'malformed', 'no_payload')"

# Maps each value column to its Spark type, followed by the source column kinds it stores.
_VALUE_COLUMNS = {
    "text_value": ("string", "char", "varchar", "string"),
    "json_value": ("string", "json"),
    "integer_value": ("bigint", "int", "bigint"),
    "money_value": ("decimal(10,2)", "decimal"),
    "double_value": ("double", "double"),
    "time_value": ("timestamp", "timestamp"),
}


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode(read_input_feed(spark, data_dir), AIRLINE_MODEL).filter(
        _HAS_PAYLOAD
    )


def _load_typed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated changes. Deletes are validated only by key, so null out invalid values."""
    record_expr = f"{project_record(AIRLINE_MODEL, is_checked=False)} AS record"
    changes = read_input_changes(spark, data_dir, AIRLINE_MODEL)
    return select_once(
        changes, *MESSAGE_KEY, "source_table", "operation", record_expr
    ).distinct()


def cdc_drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that have a payload."""
    return (
        _load_payloads(spark, data_dir).select(*MESSAGE_KEY, "received_at").distinct()
    )


def cdc_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload as an insert, update or delete, or null if it has no row image."""
    return _load_payloads(spark, data_dir).select(*MESSAGE_KEY, "operation").distinct()


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by topic, source table and operation."""
    changes = read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    routes = changes.select(*MESSAGE_KEY, "source_table", "operation").distinct()
    return routes.groupBy("topic", "source_table", "operation").count()


def cdc_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's after image, or its before image for a delete.

    The result has the columns of all source tables. Those from other tables are null.
    """
    value_exprs = (
        f"{field(column)} AS {column.name}" for column in AIRLINE_MODEL.columns
    )
    return _load_typed_changes(spark, data_dir).selectExpr(
        "* EXCEPT (record)", *value_exprs
    )


def stage_typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each change's attributes into typed value columns. JSON passes through as text."""

    def build_struct(column: Column) -> str:
        value_exprs = (
            f"{field(column) if column.kind in kinds else 'NULL'}::{type_} AS {name}"
            for name, (type_, *kinds) in _VALUE_COLUMNS.items()
        )
        return f"struct('{column.name}' AS column_name, {', '.join(value_exprs)})"

    attributes = case_by_entity(
        AIRLINE_MODEL,
        lambda e: f"array({', '.join(map(build_struct, e.pick(e.attributes)))})",
    )
    return _load_typed_changes(spark, data_dir).selectExpr(
        "* EXCEPT (record)", f"inline({attributes})"
    )


def stage_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's capture time and the load date derived from it."""
    changes = read_input_changes(spark, data_dir, AIRLINE_MODEL.keys_only())
    return changes.select(*MESSAGE_KEY, "ts_ms", "load_date").distinct()


def stage_hub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key text and hash key of each exported row."""
    inserts = export_to_changes(
        Export(spark, data_dir, AIRLINE_MODEL.keys_only()), EXPORT_TIMESTAMP
    )
    return inserts.select("source_table", "key_text", "hash_key")


def stage_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key parts and composite key of each exported seat, segment and boarding pass."""
    export = Export(spark, data_dir)
    return union_all(
        export[entity.name].selectExpr(
            f"'{entity.name}' AS source_table",
            *(
                f"string({name}) AS part_{position}"
                for position, name in enumerate(entity.key, 1)
            ),
            f"{keys.key_text(entity.key_columns)} AS key_text",
        )
        for entity in AIRLINE_MODEL
        if len(entity.key) > 1
    )
