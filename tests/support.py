"""Helpers for building test inputs and comparing results. All names and messages are synthetic."""

import hashlib
import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.airline import AIRLINE_MODEL
from skyledger.sources.tables import FEED_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DEFAULT_TIMESTAMP = "2025-03-01T10:00:00.000000Z"

_DEFAULT_ROWS = {
    "airports": ("AAA", "Alpha Field", "Alpha", 1.5, -2.5, "+1"),
    "aircrafts": ("X1", "{}", 900),
    "seats": ("X1", "1A", "Economy"),
    "flights": (
        1,
        "F1",
        DEFAULT_TIMESTAMP,
        DEFAULT_TIMESTAMP,
        "AAA",
        "BBB",
        "Scheduled",
        "X1",
        None,
        None,
    ),
    "bookings": ("B1", DEFAULT_TIMESTAMP, 10),
    "tickets": ("T1", "B1", "P1", "Ann", None),
    "ticket_flights": ("T1", 1, "Economy", 10),
    "boarding_passes": ("T1", 1, 1, "1A"),
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def image(table: str, **values: object) -> dict:
    """Return an airline table's valid default row, with the given column overrides."""
    return {
        **dict(zip(AIRLINE_MODEL[table].column_names, _DEFAULT_ROWS[table])),
        **values,
    }


def message(
    table: object, ts_ms: object, before: object = None, after: object = None
) -> str:
    payload = {
        "before": before,
        "after": after,
        "source": {"table": table},
        "ts_ms": ts_ms,
    }
    return json.dumps({"payload": payload})


def put(table: str, second: float, **values: object) -> str:
    return message(table, round(second * 1000), after=image(table, **values))


def delete(table: str, second: float, **values: object) -> str:
    return message(table, round(second * 1000), before=image(table, **values))


def make_feed_rows(messages: Iterable[str | None], first_seq: int = 0) -> list[tuple]:
    """Build feed rows with consecutive sequence numbers, received one second apart."""
    return [
        (seq, "topic", at(seq), None, text)
        for seq, text in enumerate(messages, first_seq)
    ]


def feed(
    spark: SparkSession, messages: Iterable[str | None], first_seq: int = 0
) -> DataFrame:
    return make_df(spark, make_feed_rows(messages, first_seq), FEED_SCHEMA)


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_rows(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def _make_typed_row(name: str, values: dict) -> tuple:
    row = image(name, **values).values()
    return tuple(
        datetime.fromisoformat(v) if v == DEFAULT_TIMESTAMP else v for v in row
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a source table DataFrame from per-row overrides of the default row."""
    return make_df(
        spark,
        (_make_typed_row(name, values) for values in rows),
        AIRLINE_MODEL[name].schema,
    )


def make_upload_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    upload_rows = (
        (line_no, *_make_typed_row(name, values)) for line_no, values in enumerate(rows)
    )
    return make_df(spark, upload_rows, f"line_no bigint, {AIRLINE_MODEL[name].schema}")


def write_export(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all eight source tables, leaving unspecified tables empty."""
    for entity in AIRLINE_MODEL:
        rows = (
            _make_typed_row(entity.name, values)
            for values in tables.get(entity.name, ())
        )
        write_rows(folder / f"{entity.name}.parquet", rows, entity.schema)
    return str(folder)


def rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last and timestamps in UTC."""
    columns = (df.selectExpr(*expressions) if expressions else df).toArrow().columns
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in folder.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_equals_sql(df: DataFrame, folder: Path, sql: str) -> None:
    def count_rows(tuples: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in t) for t in tuples
        )

    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    actual_counts = count_rows(rows(df))
    expected_counts = count_rows(expected.fetchall())
    assert actual_counts == expected_counts, (
        (actual_counts - expected_counts).most_common(3),
        (expected_counts - actual_counts).most_common(3),
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
