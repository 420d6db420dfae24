"""Parquet tables and job progress, committed atomically so that a job can be interrupted at any point.

Every write goes to a new directory. A commit is a small JSON manifest that lists each table's directories and
records the job's progress. Readers see only the latest commit, so uncommitted writes are invisible, and
nothing is ever overwritten or deleted. A store supports a single writer at a time.

A table may have a sort column, which enables data skipping when reading a few keys (see ``seeking``).
A write only sorts within each file, while compaction sorts across the merged directories. Rows that are already
sorted within each partition (``in_order``) are written once, without another sort.
"""

import copy
import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from acctrisk.errors import InputError
from acctrisk.operators.joins import semi_join, anti_join
from acctrisk.sources import filesystem
from acctrisk.sources.seeking import SMALL_PAGE_OPTIONS, build_key_filter
from acctrisk.workspace import (
    COMPACT,
    is_broadcastable,
    materialize,
    estimate_size_bytes,
    write_table,
)

# This many directories of one generation are compacted into one of the next. Higher generations are untouched, so a
# row is rewritten only a logarithmic number of times.
COMPACT_AT = 16
# Larger writes to a sorted table are compacted immediately; otherwise each key lookup would read a page from every file.
SORT_AT_BYTES = 128 << 20


class TableStore:
    """Transactional store for the tables under ``path``. Writes become visible at the next ``commit``.

    ``sorted_by`` maps table names to sort columns. A table's sort column is fixed when it is first written.
    """

    def __init__(
        self, spark: SparkSession, path: str, sorted_by: Mapping[str, str] | None = None
    ):
        self.spark, self.path = spark, path.rstrip("/")
        latest_commit = filesystem.max_file_name(spark, f"{self.path}/_commits/*.json")
        initial_state = {"version": 0, "progress": {}, "tables": {}}
        self._committed = (
            filesystem.read_json(spark, f"{self.path}/_commits/{latest_commit}")
            if latest_commit
            else initial_state
        )
        self._tables = copy.deepcopy(self._committed["tables"])
        self._by = dict(sorted_by or {}) | {
            table: metadata["by"] for table, metadata in self._tables.items()
        }

    @property
    def progress(self) -> dict:
        """The progress values committed by the job."""
        return self._committed["progress"]

    def __contains__(self, table: str) -> bool:
        return table in self._committed["tables"]

    def read(
        self, table: str, like: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table as of the latest commit. If it is missing, return an empty one with the schema of ``like``.

        For a large sorted table, rows whose sort key does not appear in ``near`` may be skipped.
        """
        if table not in self:
            if like is None:
                raise InputError(f"{self.path} has no table {table!r}")
            return like.limit(0)
        metadata = self._committed["tables"][table]
        base = self._scan(metadata, metadata["folders"])
        changes = self._scan(metadata, metadata["changes"])
        if (
            near is not None
            and metadata["by"]
            and not (is_broadcastable(base) and is_broadcastable(changes))
        ):
            key_filter = build_key_filter(near, metadata["by"])
            base = base.filter(key_filter)
            changes = changes.filter(key_filter)
        base = base.drop("_version")
        if not metadata["changes"]:
            return base
        latest = (
            _get_latest_records(changes, metadata["key"])
            if len(metadata["changes"]) > 1
            else changes
        )
        return anti_join(base, changes, metadata["key"]).union(
            latest.select(base.columns)
        )

    def fetch(self, table: str, keys: DataFrame) -> DataFrame:
        """Read the current rows for non-null ``keys`` from a wide table with at most one ``upsert`` per commit.

        The latest versions are resolved using only the key and version columns.
        """
        metadata = self._committed["tables"][table]
        key_columns = keys.columns
        rows = self._scan(metadata, metadata["folders"] + metadata["changes"])
        if metadata["by"] and not is_broadcastable(rows):
            rows = rows.filter(build_key_filter(keys, metadata["by"]))
        rows = rows.fillna(0, "_version")
        latest_versions = (
            rows.join(keys, key_columns, "left_semi")
            .groupBy(key_columns)
            .agg(F.max("_version").alias("_version"))
        )
        return semi_join(
            rows, materialize(latest_versions), latest_versions.columns
        ).drop("_version")

    def append(
        self, table: str, rows: DataFrame, in_order: bool = False, **parquet_options
    ) -> DataFrame:
        """Append ``rows`` to a table and return the written rows."""
        return self._add(table, "folders", rows, in_order=in_order, **parquet_options)

    def replace(
        self, table: str, rows: DataFrame, in_order: bool = False, **parquet_options
    ) -> DataFrame:
        """Replace a table's contents with ``rows`` and return the written rows."""
        self._tables.pop(table, None)
        return self.append(table, rows, in_order, **parquet_options)

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], in_order: bool = False
    ) -> DataFrame:
        """Insert or update one row per ``key``, writing only those rows, and return the written rows.

        An upserted row supersedes all appended rows with the same key, including those appended in the same commit.
        The key must include the table's sort column.
        """
        if table not in self._tables:
            return self.append(table, rows, in_order)
        self._tables[table]["key"] = list(key)
        changes = rows.withColumn("_version", lit(self._committed["version"] + 1))
        return self._add(table, "changes", changes, in_order=in_order)

    def commit(self, **progress) -> None:
        """Publish all writes since the last commit, along with new ``progress`` values."""
        version = self._committed["version"] + 1
        state = {
            "version": version,
            "progress": self.progress | progress,
            "tables": copy.deepcopy(self._tables),
        }
        filesystem.create_json(
            self.spark, f"{self.path}/_commits/{version:010d}.json", state
        )
        self._committed = state

    def pin(self, **values) -> None:
        """Record a job's initial parameters, or validate that they match on resume, within float tolerance."""
        for name, value in values.items():
            if not _values_match(self.progress.get(name, value), value):
                raise InputError(
                    f"{self.path} was started with other {name}: {self.progress[name]}; use a new folder"
                )
        if not values.keys() <= self.progress.keys():
            self.commit(**values)

    def _add(
        self,
        table: str,
        kind: str,
        rows: DataFrame,
        generation: int = 0,
        in_order: bool = False,
        **parquet_options,
    ) -> DataFrame:
        sort_column = self._by.get(table)
        folder_name = (
            f"{table}/{self._committed['version'] + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        if sort_column and not in_order:
            rows = (
                rows.orderBy(sort_column, xxhash64(*rows.columns))
                if generation
                else rows.sortWithinPartitions(sort_column)
            )
        stored = write_table(
            rows,
            f"{self.path}/{folder_name}",
            **COMPACT | (SMALL_PAGE_OPTIONS if sort_column else {}) | parquet_options,
        )
        written = stored.drop("_version")
        is_large = (
            sort_column
            and not generation
            and estimate_size_bytes(stored) > SORT_AT_BYTES
        )
        if is_large and in_order:
            generation = 1

        initial_metadata = {
            "schema": written.schema.jsonValue(),
            "by": sort_column,
            "folders": [],
            "changes": [],
        }
        metadata = self._tables.setdefault(table, initial_metadata)
        metadata[kind].append({"name": folder_name, "generation": generation})
        generation_folders = [
            folder for folder in metadata[kind] if folder["generation"] == generation
        ]
        if len(generation_folders) >= COMPACT_AT or (is_large and not in_order):
            metadata[kind] = [
                folder for folder in metadata[kind] if folder not in generation_folders
            ]
            merged = self._scan(metadata, generation_folders)
            if kind == "folders":
                merged = merged.drop("_version")
            elif len(generation_folders) > 1:
                merged = _get_latest_records(merged, metadata["key"])
            self._add(table, kind, merged, generation + 1)
        return written

    def _scan(self, metadata: dict, folders: list[dict]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add("_version", "integer")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder['name']}" for folder in folders)
        )


def table_print(rows: DataFrame) -> list:
    """Return a table fingerprint (row count and checksum) for ``TableStore.pin``."""
    return list(rows.agg(count("*"), F.sum(F.hash(*rows.columns))).first())


def _get_latest_records(changes: DataFrame, key: list[str]) -> DataFrame:
    version_rank = row_number().over(Window.partitionBy(key).orderBy(desc("_version")))
    return (
        changes.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
    )


def _values_match(old, new) -> bool:
    if isinstance(old, dict) and isinstance(new, dict):
        return old.keys() == new.keys() and all(
            _values_match(old[name], new[name]) for name in old
        )
    if isinstance(old, list) and isinstance(new, list):
        return len(old) == len(new) and all(map(_values_match, old, new))
    return (
        math.isclose(old, new, abs_tol=1e-9)
        if isinstance(old, float) and isinstance(new, float)
        else old == new
    )
