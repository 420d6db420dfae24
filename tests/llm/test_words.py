import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from acctrisk.llm.arrays import split_batch, splitmix64
from acctrisk.llm.bloom import BloomFilter
from acctrisk.llm.corpus import deduplicate_by_id, split_words
from acctrisk.llm.words import Words
from tests.llm.support import documents, split
from tests.support import assert_rows_equal, collect_rows, table

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\0",
    "é",
    "\xa0",
    "abcdefgh",
    "12345678",
    " ",
    " ",
    " ",
    "\n",
    "\t\v\f\r",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    max_size=5,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, length):
    words = Words(pa.array(texts, pa.string()))
    expected = [
        " ".join(w[i : i + length])
        for w in map(split, texts)
        for i in range(len(w) - length + 1)
    ]
    starts = words.window_starts(length)
    hashes = words.gram_hashes(length)[starts].tolist()
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert [
        phrase.decode() for phrase in words.phrases(starts, starts + length)
    ] == expected
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 3), st.integers(0, 5))
def test_each_window_has_one_minimiser_shared_by_identical_windows(
    texts, ngram_size, max_offset
):
    words = Words(pa.array(texts, pa.string()))
    window_size = ngram_size + max_offset
    covered_starts, offset_by_phrase = [], {}
    for _, position, start, end in zip(*words.anchors(window_size, ngram_size)):
        starts = np.arange(start, end - window_size + 1)
        covered_starts += starts.tolist()
        for phrase, offset in zip(
            words.phrases(starts, starts + window_size), position - starts
        ):
            assert (
                0 <= offset <= max_offset
                and offset_by_phrase.setdefault(phrase, offset) == offset
            )
    assert covered_starts == words.window_starts(window_size).tolist()


def test_split_batch_keeps_rows_intact():
    batch = pa.record_batch({"text": ["x" * 3000, None, "", "y" * 50_000, "z"]})
    chunks = list(split_batch(batch, "text", 4000))
    assert len(chunks) > 1 and pa.Table.from_batches(chunks) == pa.table(batch)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = splitmix64(np.arange(20_000, dtype=np.uint64))
    keys = table(
        spark,
        "hash long",
        [(value,) for value in hashes[:2000].view(np.int64).tolist()],
    )
    hits = BloomFilter(keys, "hash").may_hold(hashes)
    assert hits[:2000].all() and hits[2000:].mean() < 0.01


def test_spark_and_python_split_words_identically(spark):
    texts = [None, "", " \n", "a\xa0b\x1cc \x85d\te\vf\fg\rh i "]
    assert_rows_equal(
        documents(spark, texts).select("doc_id", split_words("text")),
        list(enumerate(map(split, texts))),
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")],
    )
    assert deduplicate_by_id(docs).columns == docs.columns
    assert sorted(collect_rows(deduplicate_by_id(docs).select("doc_id", "text"))) == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]
