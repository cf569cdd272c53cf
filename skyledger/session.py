"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Evaluate dates and hours in UTC.
    "spark.sql.session.timeZone": "UTC",
    # For duplicate JSON keys, keep the last value, as the source database does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parse the remaining fields of a message that has a malformed field.
    "spark.sql.json.enablePartialResults": "true",
    # Split skewed join partitions across tasks at run time, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied only if the session has not already set them.
DEFAULT_SETTINGS = {
    # Streaming state grows with the number of keys, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Applied only to sessions that this library creates.
_NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # A vault load generates hundreds of classes; cache them so that later batches can reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 12


def start(
    app_name: str = "skyledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    merged_settings = {**_NEW_SESSION_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results and query plans depend on. Every reader calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently, so that small jobs don't leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
