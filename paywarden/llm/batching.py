"""Utilities to limit the memory use of Python workers, which are reused across tasks and share executor memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 1 << 20


@contextmanager
def small_batches(
    spark: SparkSession, max_bytes: int = BYTES_PER_BATCH
) -> Iterator[None]:
    """Limit the Arrow batch size for actions run in this context.

    A batch ends with the row that reaches `max_bytes`, so no text is truncated. Spark's default batch of 10,000 rows
    is held in several copies: in the executor's off-heap buffers, and in the worker, whose allocators retain that
    memory for as long as it is reused. The setting is applied temporarily to the caller's session, because a second
    session would start a second worker pool on every executor.
    """
    previous_value = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, previous_value)


def release_memory() -> None:
    """Return unused memory held by Arrow and the C allocator to the OS. Trimming the C heap requires glibc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(transform: BatchMap) -> BatchMap:
    """Wrap a `mapInArrow` function to release unused memory before and after each task."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from transform(batches)
        release_memory()

    return wrapper
