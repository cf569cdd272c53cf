"""A small synthetic airline dataset with frequent key, timestamp and value collisions.

Keys, timestamps and amounts are sampled from a few edge cases: blank and non-ASCII strings, the
exact cutoff timestamps of the queries, zeros, rounding ties and negatives. The change feed includes
messages on the wrong topic, duplicate deliveries and malformed messages.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from skyledger.airline import AIRLINE_MODEL
from skyledger.model import Entity
from skyledger.sources.tables import FEED_SCHEMA, REQUESTS_SCHEMA, UPLOAD_TABLES
from tests.support import EPOCH, write_rows

_DAYS = [
    (2, 27),
    (3, 1),
    (3, 31),
    (4, 1),
    (4, 10),
    (4, 21),
    (4, 22),
    (4, 24),
    (4, 29),
    (5, 1),
]
_SECONDS = [-1800, -0.001, 0, 0, 0.5, 1, 900, 1800, 3600, 86_400]
_TIMES = [
    datetime(2025, *d, tzinfo=UTC) + timedelta(seconds=s)
    for d in _DAYS
    for s in _SECONDS
]
_AIRPORTS = ["", " A", "A", "AB", "a", "É", "Ｚ", "😀😀😀"]
_MONEY = [
    Decimal(text) for text in ("0", "0.5", "-0.5", "10.49", "10.5", "-7", "99999999.99")
]

_VALUES_BY_COLUMN = {
    "airport_code": _AIRPORTS[:-1],
    "departure_airport": _AIRPORTS,
    "arrival_airport": _AIRPORTS,
    "aircraft_code": ["X", "X1", "X,1"],
    "seat_no": ["1A", "1A ", "1,A", ""],
    "flight_id": [*range(-2, 30), 2**40],
    "flight_no": ["F1", ""],
    "status": ["Arrived", "Arrived", "Cancelled", "cancelled", "NULL"],
    "book_ref": ["", "B", " B", "b", "B|1", "😀" * 6],
    "ticket_no": ["", "T,1", "1", "é", "é", *(f"T{number}" for number in range(12))],
    "passenger_id": ["UNKNOWN", "", "P", "P ", "p", "Q", "R"],
    "passenger_name": ["Ann", "Ann ", 'A"n\\n\n'],
    "contact_data": ["{}", "{ }", "null", '{"phone": "1"}'],
    "model": ["{}", "[]"],
    "fare_conditions": ["Business", "Economy", ""],
}
_VALUES_BY_KIND = {
    "string": ["x", "", "null"],
    "timestamp": _TIMES,
    "decimal": _MONEY,
    "double": [0.1, -180.0, 1e-9],
    "int": [-1, 0, 1, 2],
}


def _random_row(rng: random.Random, entity: Entity) -> dict:
    return {
        column.name: (
            None
            if column.nullable and rng.random() < 0.2
            else rng.choice(
                _VALUES_BY_COLUMN.get(column.name) or _VALUES_BY_KIND[column.kind]
            )
        )
        for column in entity.columns
    }


def _random_row_image(rng: random.Random, entity: Entity, row: dict) -> dict:
    image = dict(row)
    for column in entity.columns:
        if column.kind == "char" and rng.random() < 0.8:
            image[column.name] = row[column.name].ljust(column.width)
    if rng.random() < 0.1:
        image[rng.choice(entity.column_names)] = rng.choice(
            [None, 7, "far too long" * 2, {}]
        )
    if rng.random() < 0.03:
        del image[rng.choice(entity.column_names)]
    if rng.random() < 0.2:
        image.setdefault(
            rng.choice(["edited_by", "status", "flight_id"]), rng.choice(["x", 1])
        )
    return image


def _to_json_value(value: datetime | Decimal) -> str | float:
    return value.isoformat() if isinstance(value, datetime) else float(value)


def _random_feed(rng: random.Random) -> list[tuple]:
    messages, last_rows = {}, {}
    for entity in rng.choices(
        AIRLINE_MODEL.entities, [2, 1, 1, 8, 16, 8, 24, 16], k=2500
    ):
        row = _random_row(rng, entity)
        key = (entity.name, *(row[name] for name in entity.key))
        previous_row, last_rows[key] = last_rows.get(key, row), row
        images = rng.choice(
            [{"after": row}, {"before": previous_row}]
            + [{"before": previous_row, "after": row}] * 4
        )
        payload = {
            field: _random_row_image(rng, entity, values)
            for field, values in images.items()
        }
        payload["source"] = {"table": entity.name}
        payload["ts_ms"] = (rng.choice(_TIMES) - EPOCH) // timedelta(milliseconds=1)
        if rng.random() < 0.03:
            del payload[rng.choice(list(payload))]
        text = json.dumps(
            {"payload": payload},
            default=_to_json_value,
            ensure_ascii=rng.random() < 0.5,
        )
        for body in rng.choices(
            [text, text[:-9], None], [40, 1, 1], k=rng.choice([1, 1, 1, 2])
        ):
            table = rng.choice([entity.name] * 9 + ["seats"])
            position = (rng.randrange(3000), f"postgres.public.{table}")
            messages[position] = (*position, rng.choice(_TIMES), None, body)
    deliveries = list(messages.values())
    return deliveries + rng.choices(deliveries, k=300)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> Path:
    """Write the export, uploads, change feed, erasure requests, and a few orders and customers."""
    rng = random.Random(seed)
    for entity in AIRLINE_MODEL:
        random_rows = (
            _random_row(rng, entity) for _ in range(300 if len(entity.key) > 1 else 25)
        )
        rows_by_key = {
            tuple(row[name] for name in entity.key): tuple(row.values())
            for row in random_rows
        }
        write_rows(
            folder / f"{entity.name}.parquet",
            list(rows_by_key.values())[1:],
            entity.schema,
        )
    for name, upload_table in UPLOAD_TABLES.items():
        upload_rows = []
        for line_no in rng.sample(range(1000), 80):
            row = _random_row(rng, AIRLINE_MODEL[name])
            column, value = rng.choice(list(row.items()))
            if isinstance(value, str):
                row[column] = rng.choice(
                    [None, value + " " * 20, value + "x" * 20, value]
                )
            upload_rows.append((line_no, *row.values()))
        write_rows(
            folder / f"{upload_table}.parquet",
            upload_rows,
            f"line_no bigint, {AIRLINE_MODEL[name].schema}",
        )
    write_rows(folder / "change_feed.parquet", _random_feed(rng), FEED_SCHEMA)
    requests = [
        (n, id_, _TIMES[0])
        for n, id_ in enumerate(["P", "P", "", "UNKNOWN", None, "q"])
    ]
    write_rows(folder / "erasure_requests.parquet", requests, REQUESTS_SCHEMA)
    write_rows(
        folder / "customer.parquet",
        [(1, "A"), (2, None)],
        "c_custkey long, c_name string",
    )
    write_rows(
        folder / "orders.parquet",
        [(1, 1, "O", 0.5), (2, 2, None, None), (3, None, "F", 1.0), (-4, 9, "", -1.0)],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double",
    )
    return folder
