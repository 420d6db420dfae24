"""Read and write CSV files with headers using Spark. Input may be UTF-8 or Big5."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    decode,
    get,
    is_valid_utf8,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    when,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import json_literal
from acctrisk.functions.parsing import null_if_missing
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_row_numbers, with_running_totals
from acctrisk.schema import MISSING_TOKENS
from acctrisk.session import defaults_applied
from acctrisk.sources import filesystem
from acctrisk.sources.csv_lines import ends_inside_quotes, merge_multiline_records
from acctrisk.sources.inbox import split_fields
from acctrisk.workspace import NUMBERED, materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Quotes are escaped by doubling, backslashes are literal, and fields are not trimmed.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# These settings make Spark accept Big5 and decode invalid bytes as the replacement character instead of failing.
LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

ColumnPicker = Callable[[Sequence[str], str], dict[str, int]]


def every_column(header: Sequence[str], _file: str) -> dict[str, int]:
    """Map each named column to its position, using the first occurrence of a duplicate name."""
    return {name: header.index(name) for name in header if name}


def read_csv(
    spark: SparkSession,
    path: str,
    pick_columns: ColumnPicker = every_column,
    order_column: str | None = None,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    file_column: str | None = None,
) -> DataFrame:
    """Read a file, directory or glob as string columns. Each file may have its own encoding and column order.

    ``pick_columns`` maps a header and a file name to the selected columns and their positions. Unless the files
    already contain it, ``order_column`` numbers the records from 1, by file name and then position in the file. The
    files are parsed once and materialized; a file that cannot be read in full raises ``InputError``. The grammar
    matches the inbox audit, and even a file with multiline quoted fields is distributed across many tasks.
    If set, ``file_column`` holds the source file path of each record.
    """
    raw_records, files, has_contiguous_ids = _read_raw_records(spark, path)
    with defaults_applied(spark, LEGACY_CHARSET_CONF):
        records = materialize(
            _parse_records(
                raw_records, *_with_positions(files, pick_columns, path), missing_tokens
            ),
            **NUMBERED,
        )
    parse_error = (
        records.filter(col("_fault").isNotNull())
        .agg(F.min(concat_ws(" ", "_file", "_fault")))
        .first()[0]
    )
    if parse_error:
        raise InputError(parse_error)
    if order_column in records.columns:
        records = records.withColumn(order_column, col(order_column).try_cast("long"))
        if not records.filter(isnull(order_column)).isEmpty():
            raise InputError(
                f"{path}: {order_column} must be a whole number in every record"
            )
    elif order_column:
        records = _numbered(records, order_column, has_contiguous_ids)
    if file_column:
        records = records.withColumn(file_column, col("_file"))
    return records.drop("_file", "_block", "_id", "_fault")


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a directory of UTF-8 files, each with a byte-order mark and a header.

    File names follow the order of ``df``, so sort order is preserved across files. Existing output raises an
    error unless ``replace`` is set.
    """
    if replace:
        filesystem.archive_existing(df.sparkSession, path)
    _csv_writer(df).csv(path)


def write_csv_per_name(df: DataFrame, output_dir: str) -> None:
    """Partition by ``name`` and write each partition to ``<output_dir>/<name>``, replacing existing output.

    A single job writes all partitions in the ``write_csv`` format. Each name must be a plain file name.
    """
    spark = df.sparkSession
    staging_dir = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    _csv_writer(df).partitionBy("name").csv(staging_dir)
    fs, staging_path = filesystem.resolve(spark, staging_dir)
    for partition_status in fs.globStatus(staging_path.suffix("/name=*")):
        path = (
            f"{output_dir}/{partition_status.getPath().getName().removeprefix('name=')}"
        )
        filesystem.archive_existing(spark, path)
        if not fs.rename(
            partition_status.getPath(), filesystem.resolve(spark, path)[1]
        ):
            raise OSError(f"cannot move the finished output to {path}")
    fs.delete(staging_path, True)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:]).write.options(
        encoding="UTF-8", **_DIALECT
    )


def _read_raw_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the undecoded records, a per-file summary, and whether every record is a single line."""
    raw = col("raw")
    is_non_empty = ~col("raw").isin("", "\r")
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    lines = lines.toDF("_file", "_block", "raw")

    def summarize_files(raw_records: DataFrame) -> DataFrame:
        return materialize(
            raw_records.groupBy("_file").agg(
                bool_and(is_valid_utf8(raw)).alias("is_utf8"),
                F.min(struct("_block", "_id", raw.cast("binary").alias("raw"))).alias(
                    "top"
                ),
                bool_or(ends_inside_quotes(raw)).alias("spans_lines"),
            )
        )

    raw_records = lines.filter(is_non_empty).withColumn(
        "_id", monotonically_increasing_id()
    )
    files = summarize_files(raw_records)
    multiline_files = files.filter("spans_lines").select("_file")
    if multiline_files.isEmpty():
        return raw_records, files, True
    indexed_lines = lines.withColumn("_id", monotonically_increasing_id())
    merged_records = merge_multiline_records(
        lookup(indexed_lines, multiline_files, "_file", "left_semi")
    )
    raw_records = materialize(
        lookup(indexed_lines, multiline_files, "_file", "left_anti")
        .unionByName(merged_records)
        .filter(is_non_empty)
    )
    return raw_records, summarize_files(raw_records), False


def _decode_text(raw: Column) -> Column:
    return when(col("is_utf8"), raw.cast("string")).otherwise(
        decode(raw.cast("binary"), "Big5")
    )


def _with_positions(
    files: DataFrame, pick_columns: ColumnPicker, path: str
) -> tuple[DataFrame, list[str]]:
    """Add each file's column count (``width``) and selected column ``positions``; also return the column names.

    Only distinct headers are collected to the driver, each with one file name for error messages.
    """
    files = files.withColumn("header", _decode_text(col("top.raw")))
    header_fields = split_fields(col("header"))
    headers = (
        files.groupBy("header")
        .agg(F.min("_file").alias("file"))
        .select("file", "header", header_fields)
        .collect()
    )
    if not headers:
        raise InputError(f"{path} has no header")
    selected_by_header = {}
    for file, header, fields in sorted(headers):
        if _REPLACEMENT_CHARACTER in header:
            raise InputError(f"{file} is neither UTF-8 nor Big5")
        if "\r" in header.rstrip("\r").replace("\r\n", ""):
            raise InputError(f"{file} must end its lines with LF or CRLF")
        selected_by_header[header] = pick_columns(fields, file)
    columns = list(
        dict.fromkeys(
            name for positions in selected_by_header.values() for name in positions
        )
    )
    positions_by_header = {
        header: [positions.get(name) for name in columns]
        for header, positions in selected_by_header.items()
    }
    positions = json_literal(positions_by_header, "map<string, array<int>>")[
        col("header")
    ]
    return (
        files.withColumns({"positions": positions, "width": size(header_fields)}),
        columns,
    )


def _parse_records(
    raw_records: DataFrame,
    files: DataFrame,
    columns: list[str],
    missing_tokens: tuple[str, ...],
) -> DataFrame:
    text, fields = col("text"), col("fields")
    is_header = (col("_block") == col("top._block")) & (col("_id") == col("top._id"))
    records = (
        lookup(raw_records, files, "_file")
        .filter(~is_header)
        .withColumn("text", _decode_text(col("raw")))
    )
    decode_error = when(
        ~col("is_utf8") & text.contains(_REPLACEMENT_CHARACTER),
        "is neither UTF-8 nor Big5",
    )
    parse_error = decode_error.when(
        size(fields) > col("width"), "has a record with more fields than its header"
    )
    values = (
        null_if_missing(get(fields, col("positions")[index]), missing_tokens).alias(
            name
        )
        for index, name in enumerate(columns)
    )
    records = records.withColumn("fields", split_fields(text))
    return records.select(
        *values, "_file", "_block", "_id", parse_error.alias("_fault")
    )


def _numbered(
    records: DataFrame, order_column: str, has_contiguous_ids: bool
) -> DataFrame:
    """Add row numbers in file order. If IDs are contiguous within each block, sort the blocks instead of the records."""
    # Spark part file numbers have five digits, or six after 100,000 files, so pad them to sort correctly.
    file_sort_key = regexp_replace("_file", r"/part-(\d{5})-", "/part-0$1-")
    if not has_contiguous_ids:
        return with_row_numbers(
            records, [], [file_sort_key, "_block", "_id"], order_column
        )
    blocks = records.groupBy("_file", "_block").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    cumulative_counts = with_running_totals(
        materialize(blocks), [], [file_sort_key, "_block"], sums={"end": "size"}
    )
    offsets = cumulative_counts.select(
        "_file", "_block", (col("end") - col("last_id")).alias("_shift")
    )
    return (
        lookup(records, offsets, ["_file", "_block"])
        .withColumn(order_column, col("_id") + col("_shift"))
        .drop("_shift")
    )
