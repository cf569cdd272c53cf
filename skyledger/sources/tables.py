"""Read the export, the uploads and the change feed with explicit schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger import session
from skyledger.airline import AIRLINE_MODEL
from skyledger.model import Model
from skyledger.sources.files import COMPRESSION

FEED_SCHEMA = "seq bigint, topic string, received_at timestamp, message_key string, message string"
REQUESTS_SCHEMA = "request_id bigint, passenger_id string, requested_at timestamp"
TOPIC_PREFIX = "postgres.public."
_MESSAGES_PER_ROW_GROUP = 20_000

# Maps each source table to the staging table that holds its uploaded rows.
UPLOAD_TABLES = {
    "flights": "flight_uploads",
    "tickets": "ticket_uploads",
    "ticket_flights": "segment_uploads",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_path(data_dir: str) -> str:
    return table_path(data_dir, "change_feed")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read raw messages from a Parquet file, a directory of Parquet files or a feed archive."""
    return session.configure(spark).read.schema(FEED_SCHEMA).parquet(path)


def read_erasure_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read passengers' requests to have their personal data erased."""
    return session.configure(spark).read.schema(REQUESTS_SCHEMA).parquet(path)


def write_feed(
    messages_df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write feed files with small row groups, since tasks read whole groups and parsing is slow."""
    writer = messages_df.write.option(
        "parquet.block.row.count.limit", _MESSAGES_PER_ROW_GROUP
    )
    writer.parquet(path, mode, partitionBy=list(partition_by), compression=COMPRESSION)


class Export:
    """A directory with one Parquet table per entity; ``export["flights"]`` reads one of them.

    DataFrames in ``instead`` override the exported tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model = AIRLINE_MODEL,
        instead: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = session.configure(spark)
        self.folder = folder
        self.model = model
        self._instead = instead or {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._instead:
            return self._instead[name]
        return self._read(name, self.model[name].schema)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self[name] for name in names]

    def uploads(self) -> dict[str, DataFrame]:
        """Read the unvalidated upload rows and their line numbers, keyed by target table."""
        return {
            target: self._read(name, f"line_no bigint, {self.model[target].schema}")
            for target, name in UPLOAD_TABLES.items()
        }

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.folder, name))
