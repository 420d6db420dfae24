"""Spark helpers shared by the operators: document id handling, staging tables and column expressions."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    split,
    struct,
    to_json,
    transform,
)

from acctrisk.llm.bloom import split_by_bloom_filter
from acctrisk.llm.workers import get_worker_budget
from acctrisk.session import defaults_applied
from acctrisk.sources import filesystem
from acctrisk.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that reference documents by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. If there are no
    duplicate ids, only the id column is shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    ranked = docs.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked.filter(col("place") == 1).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``. Only rows that match the Bloom filter are shuffled."""
    ids = staged(excluded.select("doc_id"))
    candidates, unmatched = split_by_bloom_filter(docs, ids, "doc_id")
    return unmatched.union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "left_anti")
    )


def staged(rows: DataFrame, **parquet_options) -> DataFrame:
    """Materialize ``rows`` as a staging table in the shared folder and clean up the resulting shuffle files.

    Arrow batches are sized to fit the Python workers' memory budget.
    """
    batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(
            get_worker_budget(rows.sparkSession).batch
        )
    }
    with defaults_applied(rows.sparkSession, _SHUFFLE_CLEANUP_CONF | batch_conf):
        return materialize(rows, **parquet_options)


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` as Spark does and return a fully qualified URI that Arrow filesystems accept."""
    fs, path = filesystem.resolve(spark, folder)
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null yields an empty array."""
    return array_remove(split(coalesce_empty(text), r"\s+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used in a higher-order array function."""
    return transform(array(value), lambda bound: body(bound))[0]
