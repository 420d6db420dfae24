"""From raw documents to shuffled token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is materialized as Parquet
for the next, so losing an executor reruns at most one stage's tasks. All stages except the last preserve the input
columns. Every stage processes full texts of any length and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from acctrisk.llm.corpus import staged
from acctrisk.llm.decontamination import drop_contaminated
from acctrisk.llm.mixing import mix_sources
from acctrisk.llm.near_duplicates import drop_near_duplicates
from acctrisk.llm.quality import drop_low_quality
from acctrisk.llm.queries import END_ID, default_tokenizer, read_table, token_checksums
from acctrisk.llm.token_files import write_token_files
from acctrisk.session import get_session
from acctrisk.workspace import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicates and rows with a null id or source may pass.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, one row per ``doc_id``. Drop rows with a null id.

    Null or blank texts are never near-duplicates and are kept. Among rows sharing an id, the text that sorts last is used.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text, keeping one row per ``doc_id``.

    Null or empty texts have no benchmark overlap and are kept. Rows with a null id are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size, then shuffle. Upsampled rows keep their id.

    A null source is treated as a separate source, null text is treated as empty, and duplicate rows are all counted.
    """
    return mix_sources(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write rows with a non-null id to token files in shuffled order, and return checksums of the written documents.

    Duplicate documents are all written. Null or empty text is encoded as just the end token. Other columns are ignored.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, default_tokenizer(), END_ID, sort=False)
    return token_checksums(spark, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents. Write token files to ``output_dir``, or to a new scratch directory by default."""
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in preprocessing_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    """Run the pipeline from the command line and clean up its scratch tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    spark = get_session("corpus_pipeline")
    with scratch_scope(spark):
        run(spark, args.tables, args.output).selectExpr(
            "count(*) AS docs", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
