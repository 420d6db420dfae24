"""Scratch tables in a directory shared by all executors."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from acctrisk.errors import InputError
from acctrisk.session import is_local
from acctrisk.sources import filesystem

# Parquet options for megabyte-sized rows. By default, the writer buffers 100 rows before checking their size.
LARGE_ROWS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
UNCOMPRESSED = {"compression": "none", "parquet.enable.dictionary": False}
# Account ids are random strings, which the default codec cannot compress.
COMPACT = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
# For rows with sequential numbers, which the Parquet v2 writer delta-encodes.
NUMBERED = COMPACT | {"parquet.writer.version": "v2"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="acctrisk-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/acctrisk-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_scope.get() or _get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame,
    path: str,
    replace: bool = False,
    partition_by: str | None = None,
    **parquet_options,
) -> DataFrame:
    """Write ``rows`` as Parquet and return the written table. Fail if the output exists, unless ``replace`` is set."""
    if replace:
        filesystem.archive_existing(rows.sparkSession, path)
    rows.write.options(**parquet_options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, partition_by: str | None = None, **parquet_options
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return write_table(
        rows,
        new_scratch_path(rows.sparkSession, "table"),
        partition_by=partition_by,
        **parquet_options,
    )


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if the physical plan contains a shuffle, so that repeated reads are cheap."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return materialize(rows) if re.search(r"\bExchange\b", plan) else rows


def is_materialized(table: DataFrame) -> bool:
    """Return whether ``table`` is a plain file scan, whose size the optimizer knows."""
    return table._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the total size of its files."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within the broadcast threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch tables in a new directory and delete it on exit, invalidating DataFrames that read them."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = filesystem.resolve(spark, scope_dir)
        fs.delete(hadoop_path, True)
