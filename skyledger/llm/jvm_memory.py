"""Limit the JVM's memory footprint over a long series of queries.

Spark frees a broadcast table only after its handle is garbage collected, and the JVM tends to grow
the heap instead of running GC. The native allocator also retains memory freed by the JVM's
compilers and threads.
"""

import time
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Maximum fraction of wall-clock time spent releasing memory.
_GC_TIME_FRACTION = 0.05

_next_release = 0.0


def release_memory_if_due(spark: SparkSession) -> None:
    """Run garbage collection and return freed memory to the OS, unless this was done recently."""
    global _next_release
    start_time = time.monotonic()
    if start_time >= _next_release:
        spark.sparkContext._jvm.System.gc()
        trim_native_heap(spark)
        _next_release = start_time + (time.monotonic() - start_time) / _GC_TIME_FRACTION


def trim_native_heap(spark: SparkSession) -> str | None:
    """Run the JVM's ``System.trim_native_heap`` and return its output, or None if unavailable."""
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java.lang
    management = gateway.jvm.javax.management
    arguments = gateway.new_array(java.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection: Py4J would resolve the method on the implementing class, not the public interface.
    methods = java.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError, PySparkException):
        return invoke.invoke(
            java.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    return None
