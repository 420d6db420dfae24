"""Helpers for both substring deduplication operators: finding shared passages and removing spans from texts.

A span is a half-open range [``start``, ``end``) of 0-based word positions in a document.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from acctrisk.llm.arrays import (
    map_text_chunks,
    splitmix64,
    to_list_array,
    run_ends,
    to_string_array,
    flatten_list_array,
)
from acctrisk.llm.corpus import staged
from acctrisk.llm.words import Words

# Above this count, a minimiser's occurrences in one text are collapsed into a single row before the shuffle.
_MOST_PER_TEXT = 64
# The fraction of texts sampled to detect hot minimisers, and the maximum number of them sent to the tasks (2 MB).
# Both affect performance only, not the result.
_SAMPLED_SHARE = 1 / 64
_MOST_HOT = 1 << 18


def find_shared_passages(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """Return passages (``doc_id``, ``start``, ``text``) covering all ``window``-word runs found in multiple documents.

    Identical windows have the same ``gram``-word minimiser, so only minimisers are shuffled. A window is kept if its
    minimiser also occurs in another document. Hot minimisers are confirmed as shared up front, which avoids skew
    from sending all their occurrences to one task. The words of a passage are joined with single spaces.
    """

    def extract_passages(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        doc_idx, start, end = _merge_spans(words, chunk["spans"])
        return (
            chunk["doc_id"].take(doc_idx),
            start - words.first[doc_idx],
            to_string_array(words.phrases(start, end)),
        )

    texts = docs.select("doc_id", "text")
    occurrences = compute_minimiser_spans(
        texts, window, gram, find_hot_minimisers(texts, window, gram)
    )
    key_window = Window.partitionBy("key")
    is_shared = col("settled") | (
        F.min("doc_id").over(key_window) < F.max("doc_id").over(key_window)
    )
    shared = occurrences.withColumns(
        {"end": col("start") + col("length"), "shared": is_shared}
    ).filter("shared")
    texts_with_spans = texts.join(staged(_group_spans_by_document(shared)), "doc_id")
    return staged(
        map_text_chunks(
            texts_with_spans, extract_passages, "doc_id long, start int, text string"
        )
    )


def find_hot_minimisers(texts: DataFrame, window: int, gram: int) -> np.ndarray:
    """Return the most frequent minimisers that occur in multiple documents of a sample.

    Each accounts for at least 1 / ``_MOST_HOT`` of the sample's shared occurrences, which bounds the result size.
    """
    sampled = compute_minimiser_spans(
        texts.sample(_SAMPLED_SHARE, seed=0), window, gram
    ).groupBy("key")
    key_counts = sampled.agg(
        count("*").alias("rows"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared = staged(key_counts.filter("shared"))
    total = shared.agg(F.sum("rows")).first()[0] or 0
    return (
        shared.filter(col("rows") >= total / _MOST_HOT)
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )


def compute_minimiser_spans(
    texts: DataFrame, window: int, gram: int, known_shared: Sequence[int] = ()
) -> DataFrame:
    """Return spans covering all windows, with the minimiser as ``key`` unless known to be shared (``settled``).

    Spans of ``known_shared`` minimisers get salted keys. Any other minimiser sends only a few rows per chunk to its
    key's partition.
    """
    known = np.sort(np.array(known_shared, np.int64).view(np.uint64))

    def select_minimisers(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        anchors = words.anchors(window, gram)
        doc_idx = words.owner[anchors.position]
        doc_id = chunk["doc_id"].to_numpy().astype(np.int64)[doc_idx]
        start = anchors.start - words.first[doc_idx]
        keys, first, key_idx, counts = np.unique(
            anchors.hash, return_index=True, return_inverse=True, return_counts=True
        )
        is_known = np.searchsorted(known, keys, "right") > np.searchsorted(known, keys)
        # A minimiser shared within the chunk needs no global check either. One occurrence keeps its key so that
        # other chunks can match it, and the rest are salted.
        is_shared = is_known[key_idx] | np.isin(
            key_idx, key_idx[doc_idx != doc_idx[first][key_idx]], kind="table"
        )
        key = np.where(
            is_shared,
            splitmix64(splitmix64(doc_id.view(np.uint64)) + start.view(np.uint64)),
            anchors.hash,
        )
        key[first[~is_known]] = keys[~is_known]
        # If one text repeats a minimiser many times, emit a single span from the first occurrence through the last.
        is_merged = ~is_shared & (counts[key_idx] > _MOST_PER_TEXT)
        end = anchors.end.copy()
        np.maximum.at(end, first[key_idx[is_merged]], anchors.end[is_merged])
        is_merged[first] = False
        return [
            column[~is_merged]
            for column in (
                key.view(np.int64),
                doc_id,
                start,
                end - anchors.start,
                is_shared,
            )
        ]

    return map_text_chunks(
        texts,
        select_minimisers,
        "key long, doc_id long, start int, length int, settled boolean",
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each ``text`` with ``spans`` removed, plus its original ``n_words``, ``n_removed`` and merged ``spans``.

    Whitespace following a removed word is removed too. All other text is unchanged, and a null text stays null.
    """

    def remove_from_chunk(chunk: pa.RecordBatch):
        words = Words(chunk["text"])
        doc_idx, start, end = _merge_spans(words, chunk["spans"])
        text_ends = words.text_offsets[1:] - 1
        byte_ends = np.minimum(
            np.append(words.starts, len(words.source))[end], text_ends[doc_idx]
        )
        segments = [[] for _ in text_ends]
        cursors = words.text_offsets.tolist()
        for i, byte_start, byte_end in zip(
            doc_idx.tolist(), words.starts[start].tolist(), byte_ends.tolist()
        ):
            segments[i].append(words.source[cursors[i] : byte_start])
            cursors[i] = byte_end
        cleaned_texts = (
            b"".join([*parts, words.source[cursor:stop]]) if is_valid else None
            for parts, cursor, stop, is_valid in zip(
                segments, cursors, text_ends, chunk["text"].is_valid().to_pylist()
            )
        )
        ranges = pa.record_batch(
            {"start": start - words.first[doc_idx], "end": end - words.first[doc_idx]}
        )
        removed_spans = to_list_array(
            np.bincount(doc_idx, minlength=len(chunk)), ranges.to_struct_array()
        )
        n_removed = np.bincount(doc_idx, end - start, len(chunk)).astype(np.int64)
        return (
            chunk["doc_id"],
            to_string_array(cleaned_texts),
            words.counts,
            n_removed,
            removed_spans,
        )

    texts_with_spans = docs.select("doc_id", "text").join(
        _group_spans_by_document(spans), "doc_id", "left"
    )
    schema = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start int, end int>>"
    return map_text_chunks(texts_with_spans, remove_from_chunk, schema)


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect spans into one list per document. Callers emit at most one span per word, which bounds the list size."""
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _merge_spans(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text. Return text indices and start and end indices into ``words``."""
    doc_idx, flat_spans = flatten_list_array(spans)
    start, end = (
        words.first[doc_idx] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    order = np.argsort(start)
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_run_start = np.ones(len(start), bool)
    is_run_start[1:] = (start[1:] > max_end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    first = np.flatnonzero(is_run_start)
    return doc_idx[first], start[first], max_end[run_ends(first, len(start)) - 1]
