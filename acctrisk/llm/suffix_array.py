"""Deduplication of long passages with a sparse suffix array.

Only suffixes that start at a minimiser are indexed, about one per ``min_words / 4`` words. Identical passages select
the same minimisers, so no duplicate is missed. Spark sorts the suffixes lexicographically. Adjacent suffixes are
compared to find their longest common prefix (LCP), and matches are then extended to the left. Hashes only select the
suffixes; comparisons use the words themselves.

The sorted array is processed in blocks of bounded size, so a passage that occurs in most documents is spread across
many tasks. Matches that touch a block boundary are resolved in a second pass.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from acctrisk.errors import InputError
from acctrisk.llm.arrays import (
    split_batch,
    expand_counts,
    map_arrow_batches,
    map_text_chunks,
    to_string_array,
)
from acctrisk.llm.corpus import deduplicate_by_id, staged
from acctrisk.llm.spans import remove_spans, find_shared_passages
from acctrisk.llm.words import Words
from acctrisk.operators.joins import lookup

_BLOCK_BYTES = 8 << 20


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and
    repeats within one document are kept. The output schema is that of ``remove_spans``. Null or short texts are
    unchanged. Rows are first deduplicated with ``deduplicate_by_id``, and other columns are ignored. Texts are
    searched in full regardless of length, and empty input returns no rows.
    """
    if min_words < 1:
        raise InputError("a passage must have at least one word")
    docs = deduplicate_by_id(docs)

    def find_matches(batch: pa.RecordBatch) -> Iterator[tuple]:
        for block in split_batch(batch, "suffix", _BLOCK_BYTES):
            yield from _find_block_matches(block, min_words)

    matches = map_arrow_batches(
        build_sparse_suffix_array(docs, min_words),
        find_matches,
        "doc_id long, start int, end int, open binary",
    )
    matches = staged(matches)
    unresolved = matches.where(isnotnull("open"))
    first_doc = when(F.min("doc_id") < F.max("doc_id"), F.min("doc_id")).alias(
        "first_doc"
    )
    boundary_matches = lookup(
        unresolved, staged(unresolved.groupBy("open").agg(first_doc).dropna()), "open"
    )
    boundary_duplicates = boundary_matches.where(col("doc_id") > col("first_doc")).drop(
        "first_doc"
    )
    return remove_spans(
        docs, matches.where(isnull("open")).unionByName(boundary_duplicates)
    )


def build_sparse_suffix_array(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted candidate suffixes: ``doc_id``, ``position``, ``suffix`` and its left context ``before``.

    Both strings extend as far as the ``min_words`` windows that selected the suffix. Each word is followed by a space.
    """
    gram = (min_words + 1) // 2

    def extract_suffixes(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        anchors = words.anchors(min_words, gram)
        passage_idx = words.owner[anchors.position]
        position = (
            chunk["start"].to_numpy()[passage_idx]
            + anchors.position
            - words.first[passage_idx]
        )
        left = words.starts[anchors.start]
        middle = words.starts[anchors.position]
        right = words.ends[anchors.end - 1]

        def slice_text(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            return to_string_array(
                [
                    words.source[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
            )

        return (
            chunk["doc_id"].take(passage_idx),
            position,
            slice_text(middle, right + 1),
            slice_text(left, middle),
        )

    schema = "doc_id long, position int, suffix string, before string"
    return map_text_chunks(
        find_shared_passages(docs, min_words, gram), extract_suffixes, schema
    ).orderBy("suffix", "doc_id", "position")


def _find_block_matches(block: pa.RecordBatch, min_words: int) -> Iterator[tuple]:
    """Yield spans that duplicate an earlier document in the block, then the unresolved (``open``) boundary windows.

    Windows starting ``left`` words before two suffixes are equal if those ``left`` words match and all suffixes
    between the two, inclusive, share a prefix of ``min_words - left`` words.
    """
    doc_id = block["doc_id"].to_numpy()
    position = block["position"].to_numpy()
    suffixes, suffix_lengths = _word_matrix(block["suffix"])
    contexts, context_lengths = _word_matrix(block["before"], backwards=True)
    lcp = np.append(
        0, np.argmin((suffixes[1:] == suffixes[:-1]) & (suffixes[1:] > 0), axis=1)
    )

    repeated, unresolved = np.zeros((2, contexts.shape[1], len(block)), bool)
    context_id = np.zeros(len(block), np.int64)
    for left in range(contexts.shape[1]):
        rows = np.flatnonzero(
            (context_lengths >= left) & (suffix_lengths >= min_words - left)
        )
        lcp_interval = np.cumsum(lcp < min_words - left)
        window_id, unique_windows = pd.factorize(
            lcp_interval[rows] << 32 | context_id[rows]
        )
        first_doc = np.full(len(unique_windows), doc_id.max())
        np.minimum.at(first_doc, window_id, doc_id[rows])
        repeated[left, rows] = doc_id[rows] > first_doc[window_id]
        unresolved[left, rows] = ~repeated[left, rows] & np.isin(
            lcp_interval[rows], lcp_interval[[0, -1]]
        )
        context_id = pd.factorize(context_id << 32 | contexts[:, left])[0]

    # All windows of a suffix overlap, so the leftmost and rightmost define their union.
    rows = np.flatnonzero(repeated.any(axis=0))
    min_left = repeated[:, rows].argmax(axis=0)
    max_left = len(repeated) - 1 - repeated[::-1, rows].argmax(axis=0)
    yield doc_id[rows], position[rows] - max_left, position[
        rows
    ] - min_left + min_words, pa.nulls(len(rows), pa.binary())

    offsets, rows = np.nonzero(unresolved)
    texts = zip(
        *(
            block[name].take(rows).cast(pa.binary()).to_pylist()
            for name in ("before", "suffix")
        )
    )
    windows = (
        b"".join(text).split()[i : i + min_words]
        for text, i in zip(texts, context_lengths[rows] - offsets)
    )
    digests = [hashlib.sha256(b" ".join(window)).digest() for window in windows]
    yield doc_id[rows], position[rows] - offsets, position[
        rows
    ] - offsets + min_words, digests


def _word_matrix(
    texts: pa.Array, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as rows of positive word ids padded with at least one 0. Return the matrix and word counts."""
    tokens = pc.split_pattern(texts, " ")
    counts = tokens.value_lengths().to_numpy() - 1
    row, position = expand_counts(counts)
    matrix = np.zeros((len(texts), counts.max() + 1), np.int32)
    # Skip the empty token after each text's trailing space.
    word_ids = (
        tokens.flatten()
        .dictionary_encode()
        .indices.to_numpy()[np.arange(len(row)) + row]
        + 1
    )
    matrix[row, counts[row] - 1 - position if backwards else position] = word_ids
    return matrix, counts
