"""Maintain a live table with the latest state of each flight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.airline import AIRLINE_MODEL
from skyledger.cdc.decode import read_changes
from skyledger.cdc.records import CHANGE_ORDER, select_entity_rows
from skyledger.sources.store import DELETED_COLUMN, Store
from skyledger.streaming import runner

FLIGHT_BOARD = "flight_board"

_BOARD_COLUMNS = (
    "flight_no",
    "departure_airport",
    "arrival_airport",
    "status",
    "scheduled_departure",
    "actual_departure",
    "actual_arrival",
)


def start_flight_board(
    feed: DataFrame, store: Store, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts and deletes flights in each micro-batch.

    Spark's state store holds the latest change for each flight, including deletes, so an older
    change that arrives late can neither overwrite a flight nor restore a deleted one.
    """

    def upsert_batch(updates_df: DataFrame) -> None:
        edits_df = updates_df.selectExpr(
            "flight_id",
            *(f"latest.{name}" for name in _BOARD_COLUMNS),
            "latest.load_date AS updated_at",
            f"latest.operation = 'delete' AS {DELETED_COLUMN}",
        )
        with store.refresh().transaction():
            store.upsert(FLIGHT_BOARD, edits_df, ["flight_id"])

    change_fields = ", ".join(
        (*CHANGE_ORDER, "operation", "load_date", *_BOARD_COLUMNS)
    )
    flights_df = select_entity_rows(
        read_changes(feed, AIRLINE_MODEL.only("flights")), AIRLINE_MODEL["flights"]
    )
    latest_df = flights_df.groupBy("flight_id").agg(
        F.expr(f"max(struct({change_fields})) AS latest")
    )
    return runner.start(
        latest_df, upsert_batch, progress_path, every, output_mode="update"
    )
