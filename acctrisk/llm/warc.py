"""Read and write web pages as WARC archives with deduplicated payloads.

A directory contains ``.warc.gz`` files and a Parquet ``manifest`` with one row per file. Each task attempt writes to
unique file names, and only successful attempts are recorded in the manifest. A lost executor can therefore leave
orphaned files, but cannot corrupt the output.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    replace,
    sha2,
    struct,
    timestamp_add,
    unhex,
    unix_seconds,
    when,
)

from acctrisk.errors import InputError
from acctrisk.llm import warc_records
from acctrisk.llm.arrays import split_batch, map_arrow_batches
from acctrisk.llm.corpus import to_arrow_uri, coalesce_empty, staged
from acctrisk.llm.warc_records import RECORD_SCHEMA, Capture
from acctrisk.operators.joins import lookup
from acctrisk.sources import filesystem
from acctrisk.workspace import write_table

_ARCHIVE_SCHEMA = f"archive string, offset long, length long, {RECORD_SCHEMA}"
_BUFFER_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    ``output_dir`` must be a new directory on shared storage. The payload is the UTF-8 encoded HTML. Among pages with
    identical payloads of at least ``min_revisit_bytes``, the one with the highest ID is written as a response and the
    rest as revisit records that refer to it. ``captured_at`` is a timestamp column, which defaults to the job start
    time when omitted or null. The writer rolls over to a new archive once the current one reaches ``archive_bytes``.

    Null HTML is treated as empty, and a null or empty URL becomes about:blank. Null IDs sort lowest, and rows tied for
    the highest ID are all written as responses. Other columns are ignored. Pages are never truncated, and empty input
    produces an empty manifest. Payloads are shuffled only if the duplicate lookup table is too large to broadcast.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{output_dir}/manifest"):
        raise InputError(f"{output_dir} already holds archives")
    base_uri = to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch, "payload")
            for row in chunk.to_pylist()
        )
        for file_index, first_row in enumerate(rows):
            name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [
                    _write_archive(
                        chain([first_row], rows), base_uri, name, archive_bytes
                    )
                ]
            )

    records = _resolve_revisits(_to_captures(pages, captured_at), min_revisit_bytes)
    manifest = staged(
        records.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )
    return write_table(manifest, f"{output_dir}/manifest")


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read all response and revisit records in ``input_dir``, with their ``archive``, ``offset`` and ``length``.

    The remaining columns match ``warc_records.Record``. Every payload is verified against its digest, even when
    ``payloads=False`` returns it as null. A corrupt or truncated archive fails the job.
    """
    base_uri = to_arrow_uri(spark, input_dir)
    manifest = spark.read.parquet(f"{input_dir}/manifest")

    def scan_archives(batch: pa.RecordBatch) -> Iterator[tuple]:
        records = chain.from_iterable(
            _scan_archive(base_uri, **entry) for entry in batch.to_pylist()
        )
        return _to_column_batches(records, payloads)

    return map_arrow_batches(
        manifest.repartition(max(1, manifest.count())), scan_archives, _ARCHIVE_SCHEMA
    )


def fetch_records(captures: DataFrame, input_dir: str) -> DataFrame:
    """Fetch the record at each row's ``archive``, ``offset`` and ``length``, reading only those byte ranges."""
    base_uri = to_arrow_uri(captures.sparkSession, input_dir)

    def read_ranges(ranges: pa.RecordBatch) -> Iterator[tuple]:
        fs, base_path = FileSystem.from_uri(base_uri)
        sorted_ranges = sorted(zip(*(column.to_pylist() for column in ranges.columns)))
        for archive, archive_ranges in groupby(sorted_ranges, key=lambda row: row[0]):
            with fs.open_input_file(f"{base_path}/{archive}") as file:
                for _, offset, length in archive_ranges:
                    [(_, _, content)] = warc_records.members(
                        io.BytesIO(file.read_at(length, offset))
                    )
                    yield archive, offset, length, warc_records.parse(content)

    return map_arrow_batches(
        captures.select("archive", "offset", "length"),
        lambda batch: _to_column_batches(read_ranges(batch)),
        _ARCHIVE_SCHEMA,
    )


def _to_captures(pages: DataFrame, captured_at: Column | str | None) -> DataFrame:
    now = lit(datetime.now(UTC))
    capture_ts = (
        now if captured_at is None else coalesce(captured_at, now).cast("timestamp")
    )
    utc_ts = timestamp_add(
        "SECOND", unix_seconds(capture_ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("binary").alias("url"),
        concat(replace(utc_ts.cast("string"), lit(" "), lit("T")), lit("Z")).alias(
            "date"
        ),
    )
    return pages.select(
        capture.alias("capture"), coalesce_empty("html").cast("binary").alias("payload")
    )


def _resolve_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` capture for each duplicate. Payloads are matched on SHA-256, as SHA-1 can be forged."""
    hashed = captures.withColumn("digest", unhex(sha2("payload", 256)))
    groups = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = groups.agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    joined = lookup(hashed, staged(duplicates.drop("copies")), "digest", "left")
    is_revisit = ~col("capture.page_id").eqNullSafe(col("original.page_id"))
    return joined.select(
        "capture", "payload", when(is_revisit, col("original")).alias("original")
    )


def _write_archive(
    rows: Iterator[dict], base_uri: str, name: str, archive_bytes: int
) -> dict:
    """Write ``rows`` until the archive reaches ``archive_bytes``, and return its manifest entry."""
    fs, base_path = FileSystem.from_uri(base_uri)
    fs.create_dir(base_path)
    n_records = n_bytes = 0
    with fs.open_output_stream(
        f"{base_path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for n_records, row in enumerate(rows, 1):
            capture, original = Capture(**row["capture"]), row["original"] and Capture(
                **row["original"]
            )
            if n_records == 1:
                n_bytes += file.write(
                    warc_records.encode_warcinfo_record(name, capture.date)
                )
            n_bytes += file.write(
                warc_records.encode_page_record(capture, row["payload"], original)
            )
            if n_bytes >= archive_bytes:
                break
    return {"archive": name, "n_records": n_records, "n_bytes": n_bytes}


def _scan_archive(
    base_uri: str, archive: str, n_records: int, n_bytes: int
) -> Iterator[tuple]:
    fs, base_path = FileSystem.from_uri(base_uri)
    with fs.open_input_stream(
        f"{base_path}/{archive}", compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for offset, length, content in warc_records.members(file):
            n_bytes -= length
            if record := warc_records.parse(content):
                n_records -= 1
                yield archive, offset, length, record
    if n_records or n_bytes:
        raise OSError(f"{base_path}/{archive} does not match the manifest")


def _to_column_batches(
    records: Iterable[tuple], payloads: bool = True
) -> Iterator[Iterable]:
    """Group ``(archive, offset, length, record)`` tuples into columnar batches of a few megabytes."""
    rows, batch_bytes = [], 0
    for *location, record in records:
        rows.append(
            (*location, *(record if payloads else record._replace(payload=None)))
        )
        batch_bytes += record.payload_bytes + location[-1]
        if batch_bytes >= _BUFFER_BYTES:
            yield zip(*rows)
            rows, batch_bytes = [], 0
    if rows:
        yield zip(*rows)
