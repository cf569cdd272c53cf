"""File utilities that work on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession

# Hash keys are hex strings, which Snappy cannot compress but Zstandard reduces by half.
COMPRESSION = "zstd"
_COMPACT_PARQUET_OPTIONS = {
    # Delta-encodes sorted keys and increasing timestamps once they outgrow dictionary encoding.
    "parquet.writer.version": "v2",
    # Higher levels encode short coincidental matches in hex strings, which increases file size.
    "parquet.compression.codec.zstd.level": "1",
}


def write_folder(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = COMPRESSION,
) -> None:
    """Write a new Parquet directory. It is private to the writer, so it needs no success marker."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    if codec == COMPRESSION:
        writer = writer.options(**_COMPACT_PARQUET_OPTIONS)
    writer.parquet(path, partitionBy=partition_by, compression=codec)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def glob(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def uri(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. Fails if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory. The caller must have newly created it in this run."""
        self._system.delete(self._path(path), True)

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a directory from ``make_temporary_folder`` early. Other paths are ignored."""
        if self._system.cancelDeleteOnExit(self._path(path)):
            self.remove_own_folder(path)
