"""Exact prefix filtering for similarity joins on heavily overlapping texts (Xiao, Wang, Lin and Yu, WWW 2008).

Pages built from one template share most shingles, and hence most LSH bands, even if few are near-duplicates. With
each text's shingles sorted by ascending frequency, two near-duplicates must share a shingle in their prefixes, since
their entire intersection lies at or after the first shared shingle. Texts with too many unique shingles can therefore
be pruned without false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from acctrisk.llm.corpus import staged
from acctrisk.operators.joins import lookup

# Subtracted from the threshold to absorb floating-point rounding error.
_TOLERANCE = 1e-6


def build_prefix_buckets(sets: DataFrame, similarity: float) -> DataFrame:
    """Bucket ``doc_id`` values so that any two ``shingles`` sets meeting the ``similarity`` threshold share a bucket.

    Each row has the ``bucket``, its ``size`` and an ``is_smallest`` flag. The smallest member has the fewest shingles
    of its own, so it is the most likely to match all the others. Buckets with identical members are deduplicated.
    """
    threshold = similarity - _TOLERANCE
    n_shingles = col("n_shingles")
    n_remaining = col("to_come")
    prefixes = staged(_select_prefix_shingles(staged(sets), threshold))
    # Minimum intersection of two matching sets, as a fraction of the sum of their sizes.
    min_overlap = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        n_remaining >= min_overlap * 2 * n_shingles
    ).groupBy("shingle")
    smallest = index_prefixes.agg(
        F.min(struct("n_shingles", "doc_id")).alias("smallest")
    )
    members = staged(
        lookup(prefixes, staged(smallest), "shingle")
        .filter(n_remaining >= min_overlap * (n_shingles + col("smallest.n_shingles")))
        .select(
            "shingle",
            "doc_id",
            (col("doc_id") == col("smallest.doc_id")).alias("is_smallest"),
        )
    )
    members_hash = bit_xor(xxhash64("doc_id")).alias("bucket")
    buckets = members.groupBy("shingle").agg(members_hash, count("*").alias("size"))
    unique_buckets = (
        buckets.filter(col("size") > 1)
        .groupBy("bucket", "size")
        .agg(F.min("shingle").alias("shingle"))
    )
    return staged(lookup(members, staged(unique_buckets), "shingle").drop("shingle"))


def _select_prefix_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Select each set's shared shingles, rarest first, while enough remain (``to_come``) to meet the threshold."""
    shingles = sets.select(
        "doc_id",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    shared = staged(shingles.groupBy("shingle").count().filter(col("count") > 1))
    by_frequency = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    sorted_sets = (
        lookup(shingles, shared, "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(by_frequency)
    )
    return (
        sorted_sets.select(
            "doc_id",
            "n_shingles",
            size("shared").alias("n_shared"),
            posexplode("shared"),
        )
        .select(
            "doc_id",
            "n_shingles",
            col("col").alias("shingle"),
            expr("n_shared - pos").alias("to_come"),
        )
        .filter(col("to_come") >= threshold * col("n_shingles"))
    )
