"""Materialize intermediate results in shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.joins import MAX_BROADCAST_KEYS
from skyledger.sources.files import COMPRESSION, HadoopFileSystem, write_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MIN_DIGEST_BYTES = 10


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to a temporary directory."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    shared_dir = tempfile.mkdtemp(prefix="skyledger-")
    spark.conf.set(SHARED_FOLDER_SETTING, shared_dir)
    return shared_dir


class ScratchDir:
    """A temporary directory under the shared directory, for one job's intermediate results.

    It exists until the Spark application ends, so a job can return a DataFrame that reads from
    it. When used as a context manager, it is deleted at the end of the ``with`` block.
    """

    codec: str | None = COMPRESSION

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = (
            f"{get_shared_folder(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
        )
        self._files = HadoopFileSystem(spark, self._folder)
        self._files.make_temporary_folder(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.remove_temporary_folder(self._folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize the rows as Parquet and read them back, which also truncates their lineage."""
        return self._written(rows, self.path(uuid.uuid4().hex), partition_by)

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize the rows and return them with their count, read from the Parquet footers.

        An ``Observation`` would avoid the count job, but leaves the session unable to serialize
        ML models.
        """
        materialized_df = self.keep(rows)
        return materialized_df, materialized_df.count()

    def keep_hashed(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize rows with distinct MD5 digests and return them with a row count upper bound.

        Digests are incompressible, so file size bounds the row count and small outputs need no
        count job.
        """
        path = self.path(uuid.uuid4().hex)
        materialized_df = self._written(rows, path)
        max_rows = self._files.size(path) // _MIN_DIGEST_BYTES
        return materialized_df, (
            max_rows if max_rows <= MAX_BROADCAST_KEYS else materialized_df.count()
        )

    def _written(
        self, rows: DataFrame, path: str, partition_by: str | None = None
    ) -> DataFrame:
        write_folder(rows, path, partition_by, self.codec)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a plan reads several times, so that it is computed only once."""
    return ScratchDir(rows.sparkSession).keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on the executors for the duration of a ``with`` block.

    Use this for DataFrames that come directly from a scan, where recomputing a lost partition
    only requires re-reading its files.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
