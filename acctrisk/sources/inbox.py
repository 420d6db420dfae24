"""Ingest the inbox: raw CSV files stored as rows of ``file_id``, ``file_name``, ``file_kind`` and ``file_bytes``.

Files are split once into *blocks* of a bounded number of records. Validation and loading operate on the blocks, so
even a very large file is distributed across many tasks.
"""

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    transform,
    when,
)

from acctrisk.functions.parsing import null_if_missing, to_number
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_running_totals
from acctrisk.session import task_count
from acctrisk.sources import csv_bytes, layouts
from acctrisk.sources.layouts import Layout
from acctrisk.workspace import materialize

cloudpickle.register_pickle_by_value(csv_bytes)

INBOX_COLUMNS = ("file_id", "file_name", "file_kind", "file_bytes")
OK = "ok"

# Lineage metadata is not part of a loaded record's content, so it is stored under reserved column names.
LINEAGE_COLUMNS = {
    name: f"_inbox_{name}" for name in ("file_id", "record_no", "encoding")
}


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Decode and split each file into materialized blocks, with ``header`` and ``records`` parsed into fields."""
    num_tasks = task_count(files.sparkSession)
    files = files.select("file_id", "file_kind", "file_bytes")
    if files.rdd.getNumPartitions() < num_tasks:
        files = files.repartition(num_tasks, "file_id")
    text_blocks = files.mapInArrow(
        csv_bytes.cut_files, csv_bytes.BLOCK_SCHEMA
    ).repartition(num_tasks, "file_id", "records_before")
    raw_records = regexp_extract_all("records", lit(csv_bytes.RECORD), 1)
    parsed_columns = {
        "header": split_fields(col("header")),
        "records": transform(raw_records, split_fields),
    }
    return materialize(text_blocks.withColumns(parsed_columns))


def audit_files(blocks: DataFrame) -> DataFrame:
    """Return each file's encoding, status (the first validation failure or "ok") and, if readable, record count."""
    kind = col("file_kind")
    has_missing_column = reduce(
        Column.__or__,
        (
            (kind == file_kind) & ~arrays_overlap("header", lit(list(aliases)))
            for file_kind, layout in layouts.LAYOUTS_BY_FILE_KIND.items()
            if not layout.first_column_will_do
            for aliases in layout.spellings.values()
        ),
    )

    def has_extra_fields(record: Column) -> Column:
        return size(record) > size("header")

    def has_invalid_amount(record: Column) -> Column:
        amount = _field(record, col("amount_at"))
        return amount.isNotNull() & to_number(amount).isNull()

    files = (
        blocks.withColumn("amount_at", _position(layouts.TRANSFERS, "txn_amt"))
        .groupBy(
            "file_id",
            "file_kind",
            "arrived",
            "encoding",
            isnull("header").alias("headless"),
        )
        .agg(
            bool_or(col("unclosed") | exists("records", has_extra_fields)).alias(
                "malformed"
            ),
            bool_or(has_missing_column).alias("missing_column"),
            bool_or(
                (kind == "transfers") & exists("records", has_invalid_amount)
            ).alias("bad_amount"),
            F.sum(size("records")).alias("n_records"),
        )
    )
    read_error = (
        when(~col("arrived"), "missing")
        .when(isnull("encoding"), "undecodable")
        .when(col("malformed"), "malformed")
        .when(col("headless"), "empty")
    )
    validation_error = when(col("missing_column"), "missing_column").when(
        col("bad_amount"), "bad_amount"
    )
    return files.select(
        "file_id",
        "file_kind",
        "encoding",
        coalesce(read_error, validation_error, lit(OK)).alias("status"),
        when(read_error.isNull(), col("n_records")).alias("n_records"),
    )


def records(blocks: DataFrame, audit_results: DataFrame, file_kind: str) -> DataFrame:
    """Return the records of accepted ``file_kind`` files, with ``file_id``, ``record_no`` and ``encoding``.

    Missing fields are null. All data columns remain strings, except transfer amounts.
    """
    layout = layouts.LAYOUTS_BY_FILE_KIND[file_kind]
    accepted_files = audit_results.filter(
        (col("file_kind") == file_kind) & (col("status") == OK)
    ).select("file_id")
    positions = {f"{name}_at": _position(layout, name) for name in layout.spellings}
    df = (
        lookup(
            blocks.filter(col("file_kind") == file_kind),
            accepted_files,
            "file_id",
            "left_semi",
        )
        .withColumns(positions)
        .select(
            "file_id",
            "encoding",
            "records_before",
            *positions,
            posexplode("records").alias("index", "record"),
        )
        .select(
            "file_id",
            (col("records_before") + col("index") + 1).alias("record_no"),
            "encoding",
            *(
                _field(col("record"), col(f"{name}_at")).alias(name)
                for name in layout.spellings
            ),
        )
    )
    return (
        df.withColumn("txn_amt", to_number("txn_amt"))
        if file_kind == "transfers"
        else df
    )


def number_in_arrival_order(
    df: DataFrame, audit_results: DataFrame, order_column: str
) -> DataFrame:
    """Number the records of the accepted files from 1, ordered by ``file_id`` and then ``record_no``."""
    accepted_files = audit_results.filter(col("status") == OK).select(
        "file_id", "n_records"
    )
    cumulative_counts = with_running_totals(
        accepted_files, [], ["file_id"], sums={"end": "n_records"}
    )
    offsets = cumulative_counts.select(
        "file_id", (col("end") - col("n_records")).alias("start")
    )
    return lookup(df, offsets, "file_id").select(
        (col("start") + col("record_no")).alias(order_column), *df.columns
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, rf"\A{csv_bytes.QUOTED}", "$1")
        return when(
            field.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(field)

    record = rtrim(record, lit("\r"))
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({csv_bytes.FIELD}),"), 1
    )
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def _position(layout: Layout, column: str) -> Column:
    """Return the equivalent of ``Layout.position`` as an expression over the ``header`` column."""
    alias_positions = [
        nullif(array_position("header", name), lit(0)) - 1
        for name in layout.spellings[column]
    ]
    first_position = array_min(array(*alias_positions)).cast("int")
    return (
        coalesce(first_position, lit(0))
        if layout.first_column_will_do
        else first_position
    )


def _field(record: Column, position: Column) -> Column:
    return null_if_missing(get(record, position))
