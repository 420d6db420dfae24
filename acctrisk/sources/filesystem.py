"""Helpers for paths and small metadata files on Spark's configured file system."""

import json
import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory matches ``path``, which may be a glob."""
    fs, hadoop_path = resolve(spark, path)
    return bool(fs.globStatus(hadoop_path))


def max_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching the glob, or ``None`` if nothing matches."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_json(spark: SparkSession, path: str):
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value) -> None:
    """Atomically create a small JSON file. The file must not already exist."""
    fs, hadoop_path = resolve(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing output to a sibling ``_replaced`` directory, freeing ``path`` for new output."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path):
        archive_name = f"{hadoop_path.getName()}-{datetime.now():%Y%m%d_%H%M%S_%f}"
        _, archive_path = resolve(
            spark,
            f"{fs.makeQualified(hadoop_path).getParent().toString()}/_replaced/{archive_name}",
        )
        if not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(hadoop_path, archive_path)
        ):
            raise OSError(f"cannot move the earlier output at {path} aside")
