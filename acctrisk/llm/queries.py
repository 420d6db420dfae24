"""Queries that run the corpus operators with standard settings on a directory of ``<name>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from acctrisk.functions.columns import json_literal
from acctrisk.llm.capture_index import index_archives
from acctrisk.llm.collocations import find_collocations, top_collocations
from acctrisk.llm.corpus import staged, split_words
from acctrisk.llm.de_bruijn import remove_repeated_substrings
from acctrisk.llm.decontamination import find_contamination
from acctrisk.llm.html_extraction import extract_main_text
from acctrisk.llm.language_id import fit_language_model, identify_languages
from acctrisk.llm.mixing import mix_sources
from acctrisk.llm.near_duplicates import find_near_duplicates
from acctrisk.llm.quality import assess_quality
from acctrisk.llm.suffix_array import remove_repeated_passages
from acctrisk.llm.token_files import read_token_files, write_token_files
from acctrisk.llm.warc import write_archives
from acctrisk.llm.whitening import fit_whitening, identity_error, is_finite
from acctrisk.workspace import new_scratch_path

END_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary, located via the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training so accuracy can be measured."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts, pass/fail flags and failed quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality = assess_quality(read_table(spark, sf_dir, "documents"))
    return quality.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matched item ids."""
    overlap = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(
        array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files in id order and return an index of their contents."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, default_tokenizer(), END_ID, match_special_tokens=True
    )
    return token_checksums(spark, output_dir)


def token_checksums(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return the offset, token count and CRC-32 of the token ids for each document in ``token_dir``."""
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents so each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"), annotate=True)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), similarity=0.85)


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, with a digest of the remaining words."""
    cleaned = remove_repeated_substrings(read_table(spark, sf_dir, "documents"))
    digest = sha2(array_join(split_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, returning the text and the removed spans."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", "spans", "text")


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list each capture with its position in the merged index."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    columns = (
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "visit",
    )
    return index_archives(spark, output_dir).select("page_id", *columns)


def language_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, with phrase count ``a``, part counts and total words ``n``."""
    ranked = top_collocations(
        find_collocations(read_table(spark, sf_dir, "documents")), 2000
    )
    count_aliases = {"count": "a", "left_count": "l", "right_count": "r", "total": "n"}
    rank = col("rank").cast("long").alias("rank")
    return ranked.withColumnsRenamed(count_aliases).select(
        "lang", rank, "phrase", *count_aliases.values(), "score"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 32 whitened components of each finite embedding, after flooring entries to multiples of 1/64.

    ``deviation`` is the fixed-point vector's squared distance from the mean, times ``n`` squared. It is exact, or
    null on 64-bit overflow. ``identity_error`` is measured on the whitened vectors themselves.
    """
    finite = read_table(spark, sf_dir, "embeddings").filter(is_finite("embedding"))
    vectors = staged(
        finite.select(
            "vec_id", transform("embedding", _to_fixed_point).alias("embedding")
        )
    )
    whitening = fit_whitening(vectors, components=32)
    n = lit(whitening.n).cast("long")

    entries = vectors.filter(size("embedding") == len(whitening.mean)).select(
        posexplode("embedding")
    )
    per_dimension = sorted(entries.groupBy("pos").agg(try_sum("col")).collect())
    sums = json_literal([total for _, total in per_dimension], "array<long>")
    diffs = zip_with(
        "embedding",
        sums,
        lambda entry, total: try_subtract(try_multiply(n, entry), total),
    )
    deviation = aggregate(
        diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )

    whitened = staged(whitening.apply(vectors.withColumn("deviation", deviation)))
    return whitened.select("vec_id", "deviation", posexplode("embedding")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(json_literal(whitening.explained.tolist(), "array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def _to_fixed_point(entry: Column) -> Column:
    """Convert to fixed point: scale by 64, clamp to +/- 2**62, floor, and add an offset of one million."""
    scaled = greatest(lit(-(2.0**62)), least(64 * entry.cast("double"), lit(2.0**62)))
    return floor(scaled) + 1_000_000
