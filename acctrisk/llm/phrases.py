"""Exact counting of frequent phrases using Rabin-Karp fingerprints.

1. Texts are packed into single-language blocks. Every n-gram in a block is fingerprinted using polynomial prefix sums.
2. Each block shuffles four bytes per distinct fingerprint, and the counts are summed. A fingerprint's *pointer* is
   its block id and its rank within that block, which locates all its occurrences there.
3. Pointers to frequent fingerprints are joined back to their blocks. Only those occurrences are materialised, and
   they are counted by their actual text, so hash collisions can cost time but cannot change a count.
4. Each task pre-aggregates the counts for its blocks, then shuffles them by fingerprint bucket for final aggregation.

Nothing is broadcast, and even the most frequent word produces only one entry per block.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    size,
    split,
)

from acctrisk.errors import InputError
from acctrisk.llm.arrays import (
    GOLDEN_GAMMA,
    split_batch,
    expand_counts,
    map_arrow_batches,
    splitmix64,
    to_list_array,
    pack_binary,
    run_ends,
    run_starts,
    unpack_binary,
)
from acctrisk.llm.corpus import staged
from acctrisk.llm.words import WHITE_SPACE, Words
from acctrisk.session import task_count
from acctrisk.workspace import LARGE_ROWS

# Delimiters that a phrase cannot span: punctuation and line breaks.
BREAKS = b".,;:!?\n\v\f\r"
UNDETERMINED = "und"

# Tuning parameters that affect performance but not results: bytes per block, n-grams and fingerprint slots per bucket,
# and phrases that a task buffers before flushing.
BLOCK_BYTES = 2 << 20
BUCKET_GRAMS = 1 << 21
BUCKET_SLOTS = 1 << 22
HELD_PHRASES = 1 << 18

# An entry packs a fingerprint's bucket slot (high bits) and count (low bits). Counts saturate at _FULL.
_COUNT_BITS = 10
_FULL = (1 << _COUNT_BITS) - 1
_ENTRY = "<u4"

_PHRASE_COLUMNS = "lang binary, phrase binary, count long"
_TALLY_COLUMNS = (
    "bucket long, lang array<binary>, phrase array<binary>, count array<long>"
)


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns two DataFrames: phrase counts with ``lang``, ``phrase`` (space-separated), ``n_words`` and ``count``, and
    word totals with ``lang`` and ``total``. Text is split on whitespace and ``BREAKS``, with A-Z lowercased.
    Overlapping occurrences are all counted.

    Rows are not deduplicated. A null ``lang`` becomes "und", null ``text`` is treated as empty, and other columns are
    ignored. Text is never truncated, and empty input gives empty results.
    """
    if min_count < 1 or max_words < 1:
        raise InputError("min_count and max_words must be positive")
    blocks = staged(_build_text_blocks(docs), **LARGE_ROWS)
    n_grams = max_words * (blocks.agg(F.sum("total")).first()[0] or 0)
    n_buckets = max(n_grams // BUCKET_GRAMS, 2 * task_count(docs.sparkSession))
    n_slots = n_buckets * BUCKET_SLOTS

    def emit_entries(batch: pa.RecordBatch) -> Iterator[tuple]:
        for block, lang, text in zip(*batch.columns):
            buckets, *columns = _NGrams(text, lang, max_words, n_slots).entries()
            yield np.full(len(buckets), block.as_py()), buckets, *columns

    def count_block_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for lang, text, ranks in zip(*batch.columns):
                yield _NGrams(text, lang, max_words, n_slots).count_texts(
                    unpack_binary(ranks.values, _ENTRY)[1]
                )

    texts = blocks.select("block", "lang", "text")
    entries = map_arrow_batches(
        texts, emit_entries, "block long, bucket long, first_rank long, entries binary"
    )
    pointers = entries.groupBy("bucket").applyInArrow(
        lambda bucket: _find_frequent_ranks(bucket, min_count),
        "block long, ranks binary",
    )
    ranks_by_block = (
        staged(pointers).groupBy("block").agg(collect_list("ranks").alias("ranks"))
    )
    texts_with_ranks = texts.join(ranks_by_block.hint("merge"), "block").drop("block")
    partial_counts = texts_with_ranks.mapInArrow(
        lambda batches: _aggregate_bucket_counts(count_block_phrases(batches)),
        _TALLY_COLUMNS,
    )
    counts = partial_counts.groupBy("bucket").applyInArrow(
        lambda group: _filter_frequent_phrases(group, min_count), _PHRASE_COLUMNS
    )
    phrase = col("phrase").cast("string")
    counts = counts.select(
        _language(),
        phrase.alias("phrase"),
        size(split(phrase, " ")).alias("n_words"),
        "count",
    )
    return staged(counts), blocks.groupBy(_language()).agg(
        F.sum("total").alias("total")
    )


def fingerprints(
    symbols: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Hash each span of ``symbols`` as ``sum(symbol * GOLDEN_GAMMA ** offset)`` modulo 2**64, using prefix sums."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(symbols), base, np.uint64))

    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(symbols * compute_powers(int(GOLDEN_GAMMA)))]
    )
    return (prefix_sums[start + length] - prefix_sums[start]) * compute_powers(
        pow(int(GOLDEN_GAMMA), -1, 2**64)
    )[start]


def _language() -> Column:
    return col("lang").cast("string").alias("lang")


def _words(text: bytes) -> Words:
    return Words(pa.array([text], pa.large_binary()), WHITE_SPACE + BREAKS)


def _build_text_blocks(docs: DataFrame) -> DataFrame:
    """Pack lowercased, newline-separated texts into single-language blocks with an id and a ``total`` word count."""

    def pack_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
        batch = batch.sort_by("lang")
        starts = run_starts(batch["lang"].dictionary_encode().indices.to_numpy())
        for start, end in zip(starts, run_ends(starts, len(batch))):
            for chunk in split_batch(batch[start:end], "text", BLOCK_BYTES):
                text = b"\n".join(chunk["text"].to_pylist()).lower()
                if n_words := len(_words(text).starts):
                    yield chunk["lang"][:1], [text], [n_words]

    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = docs.select(
        lang.cast("binary").alias("lang"), col("text").cast("binary").alias("text")
    ).dropna()
    blocks = map_arrow_batches(
        texts, pack_blocks, "lang binary, text binary, total long"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


class _NGrams:
    """The n-grams of a block, with fingerprints mapped to the range ``[0, n_slots)``."""

    def __init__(
        self, text: pa.BinaryScalar, lang: pa.BinaryScalar, max_words: int, n_slots: int
    ):
        words = self._words = _words(text.as_py())
        self._lang = lang
        is_break = np.frombuffer(
            words.source.translate(bytes(code in BREAKS for code in range(256))), bool
        )
        segment_ids = np.searchsorted(np.flatnonzero(is_break), words.starts)
        starts = [
            np.flatnonzero(
                segment_ids[offset:] == segment_ids[: max(len(segment_ids) - offset, 0)]
            )
            for offset in range(max_words)
        ]
        self._start = np.concatenate(starts, dtype=np.int32)
        self._length = np.repeat(
            np.arange(1, max_words + 1, dtype=np.int32), [*map(len, starts)]
        )
        symbols = words.gram_hashes(1) ^ np.uint64(zlib.crc32(lang.as_py()))
        self._cell = (
            splitmix64(fingerprints(symbols, self._start, self._length))
            // -(-(2**64) // n_slots)
        ).view(np.int64)

    def entries(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Group sorted distinct fingerprints by bucket, returning each bucket's id, first rank and packed entries."""
        sorted_hashes = np.sort(self._cell)
        hash_starts = run_starts(sorted_hashes)
        bucket = sorted_hashes[hash_starts] // BUCKET_SLOTS
        slot = sorted_hashes[hash_starts] - bucket * BUCKET_SLOTS
        count = run_ends(hash_starts, len(sorted_hashes)) - hash_starts
        entries = (slot << _COUNT_BITS | np.minimum(count, _FULL)).astype(_ENTRY)
        bucket_starts = run_starts(bucket)
        return (
            bucket[bucket_starts],
            bucket_starts,
            pack_binary(
                run_ends(bucket_starts, len(hash_starts)) - bucket_starts, entries
            ),
        )

    def count_texts(self, ranks: np.ndarray) -> pa.Table:
        """Count the occurrences of each ``phrase`` whose fingerprint rank is in ``ranks``."""
        order, words = np.argsort(self._cell), self._words
        hash_starts = run_starts(self._cell[order])
        run_idx, offset = expand_counts(
            (run_ends(hash_starts, len(order)) - hash_starts)[ranks]
        )
        matches = np.sort(order[hash_starts[ranks][run_idx] + offset])
        # These offsets delimit alternating words and separators.
        word_bounds = pa.py_buffer(np.column_stack([words.starts, words.ends]).ravel())
        spans = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(words.starts) - 1,
            [None, word_bounds, pa.py_buffer(words.source)],
        )
        ngram_idx, offset = expand_counts(self._length[matches])
        word_lists = to_list_array(
            self._length[matches],
            spans.take(2 * (self._start[matches][ngram_idx] + offset)),
        )
        encoded_phrases = pc.binary_join(
            word_lists, pa.scalar(b" ", pa.large_binary())
        ).dictionary_encode()
        phrases = encoded_phrases.dictionary.cast(pa.binary())
        phrase_ids = encoded_phrases.indices.to_numpy()
        bucket = np.empty(len(phrases), np.int64)
        bucket[phrase_ids] = self._cell[matches] // BUCKET_SLOTS
        lang = pa.repeat(self._lang, len(phrases))
        return pa.table(
            {
                "bucket": bucket,
                "lang": lang,
                "phrase": phrases,
                "count": np.bincount(phrase_ids),
            }
        )


def _find_frequent_ranks(bucket: pa.Table, min_count: int) -> pa.Table:
    """Sum one bucket's entries and return, per block, the ranks of fingerprints that may reach ``min_count``."""
    sizes, entries = unpack_binary(bucket["entries"], _ENTRY)
    slot = entries >> _COUNT_BITS
    count = entries & _FULL
    totals = np.bincount(slot, np.where(count == _FULL, float(min_count), count))
    frequent_idx = np.flatnonzero((totals >= min_count)[slot])
    ends = np.cumsum(sizes)
    row_idx = np.searchsorted(ends, frequent_idx, "right")
    ranks = (bucket["first_rank"].to_numpy() - ends + sizes)[row_idx] + frequent_idx
    row_starts = run_starts(row_idx)
    packed_ranks = pack_binary(
        run_ends(row_starts, len(row_idx)) - row_starts, ranks.astype(_ENTRY)
    )
    return pa.table(
        {"block": bucket["block"].take(row_idx[row_starts]), "ranks": packed_ranks}
    )


def _aggregate_bucket_counts(
    block_counts: Iterator[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts across blocks, yielding batches with one row of list columns per bucket."""
    for buffered in block_counts:
        while (
            len(buffered) < HELD_PHRASES
            and (next_counts := next(block_counts, None)) is not None
        ):
            buffered = _sum_counts(pa.concat_tables([buffered, next_counts]))
        bucket, *columns = (
            column.combine_chunks() for column in buffered.sort_by("bucket").columns
        )
        bucket_starts = run_starts(bucket.to_numpy())
        list_columns = (
            to_list_array(
                run_ends(bucket_starts, len(buffered)) - bucket_starts, column
            )
            for column in columns
        )
        yield pa.record_batch(
            [bucket.take(bucket_starts), *list_columns], names=buffered.column_names
        )


def _filter_frequent_phrases(partial_counts: pa.Table, min_count: int) -> pa.Table:
    totals = _sum_counts(
        pa.table(
            {
                name: pc.list_flatten(partial_counts[name])
                for name in ("lang", "phrase", "count")
            }
        )
    )
    return totals.filter(pc.greater_equal(totals["count"], min_count))


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum ``count``, grouping by all other columns."""
    keys = counts.column_names[:-1]
    return (
        counts.group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns([*keys, "count"])
    )
