"""Web archive index: all captures sorted by URL key and time, so that each URL's history is contiguous.

The index is built with an external merge sort. Tasks sort their captures into bounded-length runs, which are staged in
the shared folder. Spark range-partitions all runs on the same sampled keys, and each task merges the slices of one
range with a loser tree. The sort key ends with the archive and offset, so a hot URL is spread over many ranges.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.types import StructType

from acctrisk.functions.columns import coalesce_zero
from acctrisk.llm import loser_tree
from acctrisk.llm.arrays import expand_counts, run_ends, run_starts
from acctrisk.llm.corpus import staged
from acctrisk.llm.warc import read_archives
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_running_totals
from acctrisk.session import split_count
from acctrisk.workspace import write_table

INDEX_ORDER = ("url_key", "date", "archive", "offset")

# Approximate number of captures a task sorts (per run) and merges (per range). These do not affect the result.
RUN_CAPTURES = 100_000
RANGE_CAPTURES = 100_000

_URL = re.compile(
    r"(\w+)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]+)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalise a URL into a SURT-style key, so that equivalent URLs and pages of one domain sort together.

    ``https://www.Example.com:443/a/?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. Input that is not a URL with a
    host is only lowercased.
    """
    url = url.lower()
    if not (match := _URL.fullmatch(url)):
        return url
    scheme, host, port, path, query = match.groups("")
    if not re.fullmatch(r"[\d.]+|\[.*", host):
        host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).strip(".").split(".")))
    port = "" if port in ("", _DEFAULT_PORTS.get(scheme)) else f":{port}"
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{host}{port}){path.rstrip('/') or '/'}{sorted_query and '?'}{sorted_query}"


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archives in ``folder``, write the index alongside them, and return it via ``read_index``.

    The Parquet files in ``index/captures`` are globally sorted when read in filename order. The index is empty if
    there are no archives.
    """
    runs = staged(
        _build_sorted_runs(read_archives(spark, folder, payloads=False).drop("payload"))
    )
    n_captures = runs.count()
    n_ranges = max(
        math.ceil(n_captures / RANGE_CAPTURES), split_count(spark, n_captures)
    )
    ranges = runs.repartitionByRange(n_ranges, *INDEX_ORDER)
    merged = write_table(
        _merge_sorted_runs(ranges), f"{folder}/index/captures", replace=True
    )
    write_table(_compute_range_offsets(merged), f"{folder}/index/ranges", replace=True)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each capture's ``read_archives`` columns except the payload, plus ``url_key``, ``position`` and ``visit``.

    ``position`` and ``visit`` are 1-based row numbers, over the whole index and within one URL key respectively.
    Captures with the same key in the same second are ordered by archive and offset.
    """
    captures, offsets = (
        spark.read.parquet(f"{folder}/index/{name}") for name in ("captures", "ranges")
    )
    visit_offset = coalesce_zero(
        when(col("url_key") == col("first_key"), col("visits_before"))
    )
    return lookup(captures, offsets, "range").select(
        *captures.drop("range", "range_position", "range_visit").columns,
        (col("range_position") + col("captures_before")).alias("position"),
        (col("range_visit") + visit_offset).alias("visit"),
    )


def get_capture_history(spark: SparkSession, folder: str, url: str) -> DataFrame:
    """Return the captures with the same URL key as ``url``, oldest first. Parquet predicate pushdown skips the rest."""
    return (
        read_index(spark, folder)
        .filter(col("url_key") == url_key(url))
        .orderBy("visit")
    )


def _build_sorted_runs(captures: DataFrame) -> DataFrame:
    """Sort captures into runs, adding ``url_key``, the ``run`` id and the index within the run (``place``)."""

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= RUN_CAPTURES:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, run in enumerate(
            rebatch(batches), TaskContext.get().partitionId() << 32
        ):
            run = run.append_column(
                "url_key", pa.array(map(url_key, run["url"].to_pylist()), pa.string())
            )
            run = run.sort_by([(name, "ascending") for name in INDEX_ORDER])
            yield _append_numeric_columns(
                run, run=np.full(len(run), run_id), place=np.arange(len(run))
            )

    return captures.mapInArrow(
        sort_runs, _extend_schema(captures, "url_key string, run long, place long")
    )


def _merge_sorted_runs(ranges: DataFrame) -> DataFrame:
    """Merge each partition into index order, adding its id as ``range`` and range-local position and visit numbers."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        captures = pa.concat_batches(batches)
        run_ids, run_positions = (
            captures[name].to_numpy() for name in ("run", "place")
        )
        keys = list(
            zip(
                *(captures[name].to_pylist() for name in INDEX_ORDER),
                range(len(captures)),
            )
        )
        # The shuffle does not preserve row order within a run.
        by_run = np.lexsort([run_positions, run_ids])
        slices = [
            map(keys.__getitem__, rows.tolist())
            for rows in np.split(by_run, run_starts(run_ids[by_run])[1:])
        ]
        captures = captures.drop_columns(["run", "place"]).take(
            [key[-1] for key in loser_tree.merge(slices)]
        )
        key_starts = run_starts(
            captures["url_key"].dictionary_encode().indices.to_numpy()
        )
        _, visit_index = expand_counts(run_ends(key_starts, len(captures)) - key_starts)
        range_ids = np.full(len(captures), TaskContext.get().partitionId())
        row_index = np.arange(len(captures))
        yield _append_numeric_columns(
            captures,
            range=range_ids,
            range_position=row_index + 1,
            range_visit=visit_index + 1,
        )

    schema = _extend_schema(
        ranges.drop("run", "place"), "range long, range_position long, range_visit long"
    )
    return ranges.mapInArrow(merge_partition, schema)


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the preceding captures and the preceding visits to its first key.

    Only a range's first key can have visits in earlier ranges.
    """
    ranges = staged(
        merged.groupBy("range").agg(
            F.max("range_position").alias("size"),
            F.min("url_key").alias("first_key"),
            F.max("url_key").alias("last_key"),
            max_by("range_visit", "range_position").alias("last_visits"),
        )
    )
    first_keys = ranges.select(
        "range", col("first_key").alias("key"), lit(0).alias("visits")
    )
    boundary_keys = first_keys.union(ranges.select("range", "last_key", "last_visits"))
    visit_totals = with_running_totals(
        boundary_keys, ["key"], ["range", "visits"], sums={"visits_before": "visits"}
    )
    size_totals = with_running_totals(ranges, [], ["range"], sums={"filled": "size"})
    return size_totals.join(visit_totals.filter(col("visits") == 0), "range").select(
        "range",
        "first_key",
        "visits_before",
        (col("filled") - col("size")).alias("captures_before"),
    )


def _append_numeric_columns(
    batch: pa.RecordBatch, /, **columns: np.ndarray
) -> pa.RecordBatch:
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values, pa.int64()))
    return batch


def _extend_schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns)])
