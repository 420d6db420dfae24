"""Detect benchmark contamination in documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items are fingerprinted by keeping the k-gram with the minimum hash in each window. A shared
window has the same fingerprint on both sides, so joining on fingerprints has no false negatives. Each fingerprint
stores its surrounding words. Matches are expanded to every full window in that context and compared as text, so hash
collisions cannot cause false positives.

Benchmark items often share a preamble, so documents are joined to distinct windows rather than to items. Windows that
appear in the same items form a *class*. Item ids are joined last, once per distinct set of matched classes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    xxhash64,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import coalesce_zero
from acctrisk.llm.arrays import map_text_chunks, to_list_array, to_string_array
from acctrisk.llm.bloom import BloomFilter
from acctrisk.llm.corpus import deduplicate_by_id, staged, exclude_documents
from acctrisk.llm.words import MinimiserSpans, Words
from acctrisk.operators.joins import fan_out, lookup
from acctrisk.workspace import UNCOMPRESSED

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# A fingerprint's ``context`` begins at word offset ``start`` and covers all windows that selected the fingerprint.
_FINGERPRINT = "hash long, window int, start int, context string"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: float = 5
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are compared ignoring ASCII punctuation and case. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter. The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window),
    the sorted ``item_ids`` of those windows, and ``contaminated`` (true if the overlap is at least ``percent``).

    Null texts have zero words. Rows are first deduplicated with ``deduplicate_by_id``, and extra columns are ignored.
    Benchmark rows with a null id are matched but omitted from ``item_ids``. Texts are searched in full regardless of
    length. Empty ``docs`` produces an empty result, and an empty benchmark flags no documents.
    """
    if window < 1:
        raise InputError("the window must have at least one word")
    item_fingerprints = staged(_item_fingerprints(benchmark, window))
    fingerprinted_docs = staged(
        _document_fingerprints(deduplicate_by_id(docs), item_fingerprints)
    )
    item_windows = staged(
        _expand_to_windows(item_fingerprints)
        .select("hash", "phrase", "item_id")
        .distinct()
    )
    classes = staged(
        item_windows.groupBy("hash", "phrase").agg(
            bit_xor(xxhash64("item_id")).alias("class")
        )
    )

    doc_fingerprints = fingerprinted_docs.select("doc_id", inline("fingerprints"))
    candidates = lookup(
        doc_fingerprints, classes.select("hash").distinct(), "hash", "left_semi"
    )
    span = struct("start", (col("start") + col("window")).alias("end"))
    hits = staged(
        lookup(_expand_to_windows(candidates), classes, ["hash", "phrase"])
        .groupBy("doc_id")
        .agg(
            _count_covered_words(sort_array(collect_list(span))).alias("n_hit"),
            sort_array(collect_set("class")).alias("classes"),
        )
    )
    class_items = (
        lookup(item_windows, classes, ["hash", "phrase"])
        .select("class", "item_id")
        .distinct()
    )
    hits = hits.withColumn("key", unhex(sha2(col("classes").cast("string"), 256)))
    hit_classes = (
        hits.select("key", "classes")
        .distinct()
        .select("key", explode("classes").alias("class"))
    )
    item_ids = (
        fan_out(hit_classes, class_items, ["class"])
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits_with_items = lookup(
        hits.drop("classes"), staged(item_ids, **UNCOMPRESSED), "key"
    )
    n_hit = coalesce_zero("n_hit").cast("long")
    return fingerprinted_docs.join(hits_with_items, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: float = 5
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving the input columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, window, percent).filter("contaminated"),
    )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch):
        words = Words(chunk["text"], _SEPARATORS, fold_case=True)
        item_window_sizes = np.minimum(words.counts, window)
        window_sizes = np.unique(
            np.append(item_window_sizes[item_window_sizes > 0], window)
        ).tolist()
        return chunk["item_id"], _compute_fingerprints(
            words,
            window_sizes,
            lambda anchors, size: item_window_sizes[words.owner[anchors.position]]
            == size,
        )

    schema = f"item_id {dict(benchmark.dtypes)['item_id']}, fingerprints array<struct<{_FINGERPRINT}>>"
    return map_text_chunks(
        benchmark.select("item_id", "text"), fingerprint_chunk, schema
    ).select("item_id", inline("fingerprints"))


def _document_fingerprints(docs: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Return each document's word count and the fingerprints that may match an item, without shuffling the texts."""
    window_sizes = item_fingerprints.agg(collect_set("window")).first()[0] or [1]
    bloom_filter = BloomFilter(item_fingerprints, "hash")

    def fingerprint_chunk(chunk: pa.RecordBatch):
        words = Words(chunk["text"], _SEPARATORS, fold_case=True)
        return (
            chunk["doc_id"],
            words.counts,
            _compute_fingerprints(
                words,
                window_sizes,
                lambda anchors, _: bloom_filter.may_hold(anchors.hash),
            ),
        )

    schema = f"doc_id long, n_words long, fingerprints array<struct<{_FINGERPRINT}>>"
    return map_text_chunks(docs.select("doc_id", "text"), fingerprint_chunk, schema)


def _compute_fingerprints(words: Words, windows: list[int], keep) -> pa.ListArray:
    """Compute each text's fingerprints for every window size, filtered by the mask ``keep(anchors, window)``."""
    parts = []
    for window in windows:
        anchors = words.anchors(window, gram=window - window * 2 // 5)
        mask = keep(anchors, window)
        parts.append([np.full(mask.sum(), window), *(field[mask] for field in anchors)])
    window, *fields = map(np.concatenate, zip(*parts))
    anchors = MinimiserSpans(*fields)
    row_idx = words.owner[anchors.position]
    columns = {
        "hash": anchors.hash.view(np.int64),
        "window": window,
        "start": anchors.start - words.first[row_idx],
        "context": to_string_array(words.phrases(anchors.start, anchors.end)),
    }
    sorted_fingerprints = (
        pa.record_batch(columns).take(np.argsort(row_idx)).to_struct_array()
    )
    return to_list_array(
        np.bincount(row_idx, minlength=len(words.counts)), sorted_fingerprints
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window in its context, with the ``phrase`` and its ``start`` offset."""
    window, shift = col("window"), col("shift")
    phrase = array_join(F.slice("words", shift + 1, window), " ")
    return (
        fingerprints.withColumn("words", split("context", " "))
        .withColumn("shift", explode(sequence(lit(0), F.size("words") - window)))
        .withColumns({"phrase": phrase, "start": col("start") + shift})
        .drop("context", "words", "shift")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), total.alias("total"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("reach"), zero.alias("total")), merge_span
    )["total"]
