"""Limit the memory footprint of an executor's Python workers.

Workers are reused and sit idle between stages. By default, their allocators retain the peak memory of
any task they have run, and an executor keeps several such workers in addition to its heap. Each Python
step within a stage needs its own worker, so results are materialised before another Python step reads them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

Task = Callable[[Iterator], Iterator]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(BATCH_LIMIT_SETTING, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused allocator memory to the OS. Only glibc needs and provides ``malloc_trim``."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def shrinking(task: Task) -> Task:
    """Wrap ``task`` so that the worker releases unused memory when it finishes."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` with ``mapInArrow``, using small batches and releasing unused memory afterwards."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(shrinking(task), schema)
