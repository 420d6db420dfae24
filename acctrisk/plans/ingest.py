"""Job that ingests one kind of inbox file into a table."""

from pyspark.sql import DataFrame

from acctrisk.sources import inbox
from acctrisk.sources.layouts import LAYOUTS_BY_FILE_KIND
from acctrisk.workspace import materialize, write_table


def ingest_files(files: DataFrame, file_kind: str, output: str) -> DataFrame:
    """Write the records of accepted files to ``<file_kind>`` under ``output``, and return that table.

    A file is accepted or rejected as a whole. Rejected files are listed with their status in ``rejected_<file_kind>``.
    The returned table can be used as input to the other jobs.
    """
    files = files.filter(files.file_kind == file_kind)
    blocks = inbox.split_into_blocks(files)
    audited = materialize(inbox.audit_files(blocks))
    rejected = files.select("file_id", "file_name").join(
        audited.filter(audited.status != inbox.OK), "file_id"
    )
    write_table(rejected, f"{output}/rejected_{file_kind}", replace=True)

    records = inbox.records(blocks, audited, file_kind)
    if order_column := LAYOUTS_BY_FILE_KIND[file_kind].order_column:
        records = inbox.number_in_arrival_order(records, audited, order_column)
    stored = write_table(
        records.withColumnsRenamed(inbox.LINEAGE_COLUMNS),
        f"{output}/{file_kind}",
        replace=True,
    )
    return stored.toDF(*records.columns)
