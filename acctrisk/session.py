"""Spark session setup, and helpers for sizing tasks and partitions."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from acctrisk.functions.columns import json_literal

MIN_TASK_ROWS_KEY = "spark.acctrisk.minTaskRows"
_MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 500_000
_SHARES_PER_TASK = 4
_MAX_SHARES = 8192

# Disable the Spark UI and Python call-site capture. The latter makes building each expression several times slower.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use with ``defaults_applied`` when a task sorts its entire input: rows expand 10-20x in memory.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_default_users, _defaults_lock = Counter(), Lock()


def get_session(app_name: str = "acctrisk") -> SparkSession:
    """A session for the command line. Master, memory and ``spark.checkpoint.dir`` come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=SESSION_OPTIONS).getOrCreate()
    )
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set("spark.sql.shuffle.partitions", task_count(spark))
    return spark


@contextmanager
def defaults_applied(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that are not already set on the session.

    Options are reference-counted across threads, so each stays set until the last context using it exits.
    """
    with _defaults_lock:
        managed_keys = [
            key
            for key in options
            if _default_users[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, options[key])
            _default_users[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_users[spark, key] -= 1
                if not _default_users[spark, key]:
                    del _default_users[spark, key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def min_task_rows(spark: SparkSession) -> int:
    """Return the minimum rows per task, below which the overhead of splitting outweighs the benefit."""
    return int(spark.conf.get(MIN_TASK_ROWS_KEY, str(_MIN_TASK_ROWS)))


def split_count(spark: SparkSession, rows: float) -> int:
    """Return the number of equal-sized splits for ``rows`` rows. A key that exceeds one split is a hot key.

    The count is capped at a constant, which bounds every list of hot keys and split boundaries.
    """
    return max(
        1,
        min(
            int(rows // min_task_rows(spark)),
            _SHARES_PER_TASK * task_count(spark),
            _MAX_SHARES,
        ),
    )


def partition_count(spark: SparkSession, rows: float) -> int:
    """Return a partition count for ``rows`` rows that lets each task sort or group its partition in memory."""
    return max(
        min(split_count(spark, rows), task_count(spark)),
        math.ceil(rows / MAX_TASK_ROWS),
    )


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, at_once: int = 16
) -> list:
    """Call ``job(item)`` for each item in a thread pool, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_small_table(
    spark: SparkSession, records: list[dict], columns: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side records, such as a job's settings."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(json_literal(records, f"array<struct<{columns}>>"))
    )
