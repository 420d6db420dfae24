"""Memory management for Python workers.

Spark reuses Python workers across jobs. They run outside the executor heap, and their allocators retain the memory
that tasks free, so each worker would stay at the peak usage of the pipeline's largest task. To avoid this, tasks size
their buffers from a memory budget and release freed memory to the OS when they finish.
"""

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORKER_MEGABYTES_KEY = "spark.acctrisk.workerMegabytes"
_WORKER_MEGABYTES = 128

Batches = Iterator[pa.RecordBatch]


class MemoryBudget(NamedTuple):
    """Byte limits for an input Arrow ``batch``, a ``chunk`` of text to encode and the ``cache`` shared by chunks."""

    batch: int
    chunk: int
    cache: int


def get_worker_budget(spark: SparkSession) -> MemoryBudget:
    """Return buffer sizes that keep a task within roughly ``spark.acctrisk.workerMegabytes``.

    The sizes do not affect results. Processing a chunk takes about 20 times its size in memory. A row larger than the
    chunk size is never split.
    """
    total_bytes = (
        int(spark.conf.get(WORKER_MEGABYTES_KEY, str(_WORKER_MEGABYTES))) << 20
    )
    return MemoryBudget(
        batch=total_bytes // 32, chunk=total_bytes // 32, cache=total_bytes // 8
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused worker memory after each task."""

    def process_partition(batches: Batches) -> Batches:
        try:
            yield from func(batches)
        finally:
            release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory from Arrow's memory pool and, if ``malloc_trim`` is available, from the C allocator."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
