"""Schema and helpers for change records.

Changes from all source tables share one DataFrame, so the feed is parsed and shuffled only once.
The typed row is stored in the ``record`` struct, with one field per ``Column.slot`` in the model.
Fields that don't belong to the row's source table are null.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values, keys
from skyledger.model import Column, Entity, Model
from skyledger.operators.frames import select_once

# The hash key comes first because Spark sorts fastest on a column with high-cardinality prefixes.
ENTITY_KEY = ("hash_key", "source_table")
# Compact equivalent of ENTITY_KEY for large shuffles. ``with_hash_key`` recomputes the hash key.
TEXT_KEY = ("key_text", "source_table")
MESSAGE_KEY = ("topic", "seq")
CHANGE_ORDER = ("ts_ms", "seq", "topic")
OPERATIONS = ("insert", "update", "delete")

LOAD_DATE_EXPRESSIONS = {
    "second": "timestamp_seconds(ts_ms DIV 1000)",
    "millisecond": "timestamp_millis(ts_ms)",
}


def field(column: Column, record: str = "record") -> str:
    return f"{record}.{column.slot}"


def case_by_entity(model: Model, build_expr: Callable[[Entity], str]) -> str:
    """Build a CASE expression on ``source_table`` with one branch per entity."""
    branches = " ".join(
        f"WHEN '{entity.name}' THEN {build_expr(entity)}" for entity in model
    )
    return f"CASE source_table {branches} END"


def project_record(
    model: Model, record: str = "record", is_checked: bool = True
) -> str:
    """Build a struct of the model's retained columns, nulling invalid and other-table values."""
    fields = []
    for column in model.kept_columns:
        value = field(column, record)
        tables = (
            e.name for e in model if column.slot in (c.slot for c in e.kept_columns)
        )
        condition = " OR ".join(f"source_table = '{table}'" for table in tables)
        if (column.lenient or not is_checked) and column.spark_type in (
            "string",
            "double",
        ):
            condition = f"({condition}) AND {json_values.is_valid_value(value, column)}"
        fields.append(f"IF({condition}, {value}, NULL) AS {column.slot}")
    return f"struct({', '.join(fields)})"


def to_change_records(
    df: DataFrame, model: Model, precision: str, *extra_columns: str
) -> DataFrame:
    """Convert rows with a ``record`` struct to change records, adding keys and a load date."""
    if precision not in LOAD_DATE_EXPRESSIONS:
        raise ValueError(
            f"precision must be one of {list(LOAD_DATE_EXPRESSIONS)}, not {precision!r}"
        )
    key_text = case_by_entity(
        model, lambda entity: keys.key_text(entity.key_columns, field)
    )
    changes = select_once(
        df,
        *MESSAGE_KEY,
        "received_at",
        "source_table",
        "operation",
        "ts_ms",
        f"{LOAD_DATE_EXPRESSIONS[precision]} AS load_date",
        f"{project_record(model)} AS record",
        *extra_columns,
    )
    return with_hash_key(changes.selectExpr("*", f"{key_text} AS key_text"))


def with_hash_key(df: DataFrame) -> DataFrame:
    return df.withColumn("hash_key", F.md5("key_text"))


def select_entity_rows(changes: DataFrame, entity: Entity) -> DataFrame:
    """Filter changes or versions to one source table and flatten its ``record`` fields."""
    record_fields = changes.schema["record"].dataType.names
    columns = (
        f"{field(c)} AS {c.name}" for c in entity.columns if c.slot in record_fields
    )
    entity_rows = changes.filter(f"source_table = '{entity.name}'")
    return entity_rows.selectExpr("* EXCEPT (record)", *columns)
