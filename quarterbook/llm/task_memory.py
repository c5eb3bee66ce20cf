"""Limit Python worker memory usage. Workers outlive their tasks and count toward executor memory even when idle."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_bytes(spark: SparkSession, size: int) -> None:
    """Limit Arrow batches to `size` bytes, unless the session already configures a limit.

    Several copies of each batch are held in memory, both off-heap and in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, size)


@contextmanager
def small_arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Apply `set_default_arrow_batch_bytes` to jobs run inside the block, then restore the session config."""
    was_unset = spark.conf.get(_ARROW_BATCH_SETTING, None) is None
    set_default_arrow_batch_bytes(spark, size)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_SETTING)


def returns_memory(function: BatchFunction) -> BatchFunction:
    """Release freed memory to the OS before and after a `mapInArrow` task. Allocators would otherwise retain it."""

    @wraps(function)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _trim_heap()
        yield from function(batches)
        _trim_heap()

    return wrapper


def _trim_heap() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
