"""Substring deduplication on a compacted De Bruijn graph.

Each sequence of ``k`` consecutive words is an edge, and each document is a walk. Edges shared by multiple documents
are compacted into unitigs: paths that no walk enters or leaves midway. A walk that contains a unitig's first edge
therefore contains the whole unitig, so one lookup finds a duplicate of any length. Each match is then read back from
its document and verified with SHA-256, so collisions in the 64-bit edge hashes never cause words to be removed.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    collect_list,
    count,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from acctrisk.errors import InputError
from acctrisk.llm.arrays import map_text_chunks, flatten_list_array
from acctrisk.llm.bloom import BloomFilter
from acctrisk.llm.corpus import deduplicate_by_id, staged
from acctrisk.llm.spans import remove_spans, find_shared_passages
from acctrisk.llm.words import Words
from acctrisk.operators.joins import lookup


def remove_repeated_substrings(docs: DataFrame, k: int = 13) -> DataFrame:
    """Remove every word covered by a ``k``-gram that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and
    repeats within a single document are kept. The result has the same columns as ``remove_spans``. Null or short texts
    are unchanged. Rows are first deduplicated with ``deduplicate_by_id``, and extra columns are ignored. Texts are
    searched in full regardless of length. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    return remove_spans(docs, find_repeated_paths(docs, k))


def find_repeated_paths(docs: DataFrame, k: int) -> DataFrame:
    """Return spans that repeat an earlier document, with their first occurrence's ``source_doc`` and ``source_start``."""
    if k < 1:
        raise InputError("an edge must have at least one word")
    passages = find_shared_passages(docs, k, gram=(k + 1) // 2)
    occurrences = staged(
        _find_path_occurrences(passages, staged(build_unitigs(passages, k)), k)
    )
    first_occurrence = F.min(
        struct(col("doc_id").alias("source_doc"), col("start").alias("source_start"))
    )
    sources = (
        occurrences.groupBy("digest")
        .agg(first_occurrence.alias("first"))
        .select("digest", "first.*")
    )
    return (
        lookup(occurrences, sources, "digest")
        .filter(col("doc_id") > col("source_doc"))
        .drop("digest")
    )


def build_unitigs(passages: DataFrame, k: int) -> DataFrame:
    """Return each repeated unitig's first ``edge``, ``n_edges``, and earliest ``doc_id`` and ``position``.

    An edge is merged with its successor if every walk continues to that successor and no other walk enters there.
    Merged edges share the same walks, so their first occurrences are adjacent. A single join therefore finds both
    endpoints of every path, and ordering by position pairs them up regardless of path length.
    """
    edges = staged(_find_repeated_edges(passages, k))
    join_keys = ["edge", "walks", "doc_id", "position"]
    exits = edges.select(
        "successor", "walks", "doc_id", col("position") + 1, lit(True)
    ).toDF(*join_keys, "leaves")
    entries = edges.select(*join_keys, lit(True).alias("enters"))
    endpoints = exits.join(entries, join_keys, "full").filter(
        isnull("leaves") | isnull("enters")
    )
    doc_window = Window.partitionBy("doc_id").orderBy(
        "position", asc_nulls_first("enters")
    )
    paired = endpoints.withColumn(
        "n_edges", lead("position").over(doc_window) - col("position")
    )
    return paired.filter("enters").select("edge", "n_edges", "doc_id", "position")


def _find_repeated_edges(passages: DataFrame, k: int) -> DataFrame:
    """Return edges that appear in multiple documents.

    Each row has the edge's first occurrence, its number of distinct ``walks``, and its ``successor`` if unique.
    """

    def extract_edges(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        starts = words.window_starts(k)
        row_idx = words.owner[starts]
        edge = words.gram_hashes(k)[starts].view(np.int64)
        successor = np.where(np.diff(row_idx, append=-1) == 0, np.roll(edge, -1), 0)
        position = chunk["start"].to_numpy()[row_idx] + starts - words.first[row_idx]
        return (
            edge,
            successor,
            chunk["doc_id"].take(row_idx),
            position,
            chunk["copied"].take(row_idx),
        )

    # Deduplicate identical passages into a single walk so that copies do not inflate the shuffle.
    in_multiple_docs = F.min("doc_id") < F.max("doc_id")
    walks = passages.groupBy("text").agg(
        F.min(struct("doc_id", "start")).alias("first"),
        in_multiple_docs.alias("copied"),
    )
    schema = "edge long, successor long, doc_id long, position int, copied boolean"
    edges = map_text_chunks(
        walks.select("text", "first.*", "copied"), extract_edges, schema
    ).groupBy("edge")
    return (
        edges.agg(
            count("*").alias("walks"),
            F.min("doc_id").alias("first_doc"),
            min_by("position", "doc_id").alias("position"),
            when(F.min("successor") == F.max("successor"), F.min("successor")).alias(
                "successor"
            ),
            (in_multiple_docs | bool_or("copied")).alias("repeated"),
        )
        .filter("repeated")
        .select(
            "edge", "successor", "walks", col("first_doc").alias("doc_id"), "position"
        )
    )


def _find_path_occurrences(passages: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Return every document span that matches one of ``paths``, with the SHA-256 ``digest`` of its words."""
    bloom_filter = BloomFilter(paths, "edge")

    def find_candidates(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        starts = words.window_starts(k)
        edges = words.gram_hashes(k)
        starts = starts[bloom_filter.may_hold(edges[starts])]
        row_idx = words.owner[starts]
        return (
            edges[starts].view(np.int64),
            chunk["doc_id"].take(row_idx),
            chunk["start"].take(row_idx),
            starts - words.first[row_idx],
        )

    def hash_spans(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        row_idx, matches = flatten_list_array(chunk["visits"])
        offset = matches.field("step").to_numpy()
        length = matches.field("n_edges").to_numpy() + k - 1
        word_idx = words.first[row_idx] + offset
        start = chunk["start"].to_numpy()[row_idx] + offset
        digests = [
            hashlib.sha256(phrase).digest()
            for phrase in words.phrases(word_idx, word_idx + length)
        ]
        return chunk["doc_id"].take(row_idx), start, start + length, digests

    candidates = staged(
        map_text_chunks(
            passages, find_candidates, "edge long, doc_id long, start int, step int"
        )
    )
    matches = lookup(candidates, paths.select("edge", "n_edges"), "edge").groupBy(
        "doc_id", "start"
    )
    matches = matches.agg(collect_list(struct("step", "n_edges")).alias("visits"))
    matched_passages = passages.join(matches, ["doc_id", "start"])
    return map_text_chunks(
        matched_passages, hash_spans, "doc_id long, start int, end int, digest binary"
    )
