"""Streaming ingestion of inbox files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, to_json, when

from acctrisk.functions.columns import coalesce_zero
from acctrisk.operators.joins import lookup
from acctrisk.sources import inbox
from acctrisk.sources.layouts import LAYOUTS_BY_FILE_KIND
from acctrisk.sources.store import TableStore
from acctrisk.streaming.runner import StreamJob
from acctrisk.workspace import materialize


def load_files(files: DataFrame) -> StreamJob:
    """Build a job that appends valid files' records to one table per kind and quarantines other files in ``rejected``.

    Files are deduplicated by name, kind and content, so each is loaded once. The ``files`` table has one row
    per distinct file, with its status and arrival count.
    """
    digest = sha2(
        to_json(
            struct("file_name", "file_kind", sha2("file_bytes", 256).alias("content"))
        ),
        256,
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        arrivals = batch.groupBy("digest", "file_name").agg(
            F.min("file_id").alias("file_id"), count("*").alias("n_arrivals")
        )
        new_arrivals = materialize(
            arrivals.join(
                store.read("files", like=arrivals).select("digest"),
                "digest",
                "left_anti",
            )
        )
        new_files = lookup(batch, new_arrivals, "file_id", "left_semi")
        blocks = inbox.split_into_blocks(new_files)
        audited = materialize(new_arrivals.join(inbox.audit_files(blocks), "file_id"))

        for file_kind in LAYOUTS_BY_FILE_KIND:
            store.append(
                file_kind,
                inbox.records(blocks, audited, file_kind).withColumnsRenamed(
                    inbox.LINEAGE_COLUMNS
                ),
            )
        rejected = audited.filter(col("status") != inbox.OK).select("file_id", "status")
        store.append(
            "rejected", lookup(batch.select(*inbox.INBOX_COLUMNS), rejected, "file_id")
        )

        arrival_increments = arrivals.select("digest", col("n_arrivals").alias("more"))
        redelivered = store.read("files", like=audited).join(
            arrival_increments, "digest"
        )
        redelivered = redelivered.withColumn(
            "n_arrivals", col("n_arrivals") + col("more")
        ).drop("more")
        store.upsert("files", audited.unionByName(redelivered), ["digest"])

    return StreamJob(files.withColumn("digest", digest), process_batch, "files")


def summarize_file_loads(files: DataFrame) -> DataFrame:
    """Count arrivals, distinct files and loaded records in the ``files`` table by kind and status."""
    return files.groupBy("file_kind", "status").agg(
        F.sum("n_arrivals").alias("n_arrivals"),
        count("*").alias("n_files"),
        coalesce_zero(F.sum(when(col("status") == inbox.OK, col("n_records")))).alias(
            "n_loaded"
        ),
    )
