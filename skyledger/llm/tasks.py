"""Run NumPy code on batches of texts inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import skyledger
from skyledger import session
from skyledger.operators.frames import repartition_to_cores
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.scratch import ScratchDir

# This much text per batch limits a task's arrays to tens of megabytes.
BATCH_BYTES = 1 << 20

_VALUES_PER_CHUNK = 8192
_ARRAY_CHUNK_BYTES = 1 << 16
_TREE_REDUCE_FAN_IN = 1024

_contexts_with_package = weakref.WeakSet()
_package_upload_lock = threading.Lock()


def prepare(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and ship this package to the executors once per context."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 * BATCH_BYTES)
    with _package_upload_lock:
        if spark.sparkContext not in _contexts_with_package:
            spark.sparkContext.addPyFile(
                distribute_file(spark, "skyledger.zip", _build_package_zip())
            )
            _contexts_with_package.add(spark.sparkContext)
    return spark


def _build_package_zip() -> bytes:
    package_dir = Path(skyledger.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Prepare the session for Python tasks and repartition a small input across all cores."""
    prepare(df.sparkSession)
    return repartition_to_cores(df)


def distribute_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file where executors that start later can still fetch it, and return its URI."""
    path = ScratchDir(spark).path(name)
    fs = HadoopFileSystem(spark, path)
    fs.create_bytes(path, content)
    return fs.uri(path)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, and the Arrow and NumPy allocators would otherwise each retain
    their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def pieces(
    texts: pa.Array, max_bytes: int = BATCH_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of consecutive texts within both limits. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(max_stop), start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    max_rows: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by row count and by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in pieces(batch["text"], max_bytes, max_rows)
        )
        release_memory()


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = 4096,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to small batches of non-null texts."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [kernel(texts[chunk]) for chunk in pieces(texts, max_bytes, max_rows)]
        release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not copy the call into every filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply ``func`` to a few thousand values at a time to limit its temporary allocations."""
    starts = range(0, max(len(values), 1), _VALUES_PER_CHUNK)
    return pa.concat_arrays(
        [func(values[start : start + _VALUES_PER_CHUNK]) for start in starts]
    )


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but as raw bytes, which Spark moves without per-element overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a ``packed`` column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]) // values.itemsize, values


def tree_sum_arrays(
    df: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: int | tuple[int, ...],
    dtype: type = np.float32,
) -> np.ndarray:
    """Call ``accumulate`` on each partition with a zeroed array, and return the sum of the arrays.

    Arrays are split into chunks and tree-reduced on the executors, so the driver receives a single
    array regardless of the number of tasks.
    """
    chunk_size = _ARRAY_CHUNK_BYTES // np.dtype(dtype).itemsize
    schema = "slab int, task int, numbers binary"

    def aggregate_partition(batches):
        array = np.zeros(shape, dtype)
        accumulate(batches, array)
        if array.any():
            offsets = np.append(np.arange(0, array.size, chunk_size), array.size)
            chunk_ids = np.arange(len(offsets) - 1, dtype=np.int32)
            yield pa.record_batch(
                {"slab": chunk_ids, "numbers": packed(offsets, array.ravel())}
            )

    def sum_chunks(partials):
        partials = partials.sort_by("task")
        total = (
            unpack_column(partials["numbers"], dtype)[1]
            .reshape(len(partials), -1)
            .sum(0, dtype)
        )
        return partials.select(["slab", "task"])[:1].append_column(
            "numbers", [[total.tobytes()]]
        )

    prepare(df.sparkSession)
    chunks = df.mapInArrow(aggregate_partition, "slab int, numbers binary")
    chunks = chunks.selectExpr("*", "spark_partition_id() AS task")
    branches = chunks.selectExpr("*", f"task DIV {_TREE_REDUCE_FAN_IN} AS branch")
    subtotals = branches.groupBy("slab", "branch").applyInArrow(sum_chunks, schema)
    result = np.zeros(shape, dtype)
    for chunk_id, _, data in (
        subtotals.groupBy("slab").applyInArrow(sum_chunks, schema).collect()
    ):
        result.ravel()[chunk_id * chunk_size : (chunk_id + 1) * chunk_size] = (
            np.frombuffer(data, dtype)
        )
    return result
