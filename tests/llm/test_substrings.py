"""Test both substring deduplication operators against a shared brute-force reference."""

import random
from itertools import groupby

import pytest

from acctrisk.llm import spans, suffix_array
from acctrisk.llm.de_bruijn import (
    remove_repeated_substrings,
    find_repeated_paths,
    build_unitigs,
)
from acctrisk.llm.spans import (
    find_hot_minimisers,
    compute_minimiser_spans,
    remove_spans,
    find_shared_passages,
)
from acctrisk.llm.suffix_array import (
    remove_repeated_passages,
    build_sparse_suffix_array,
)
from tests.llm.support import documents, replace_random_words, generate_text, split
from tests.support import assert_rows_equal, collect_rows, table

OPERATORS = [remove_repeated_substrings, remove_repeated_passages]


def compute_expected_rows(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = split(text)
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        removed = {
            pos
            for i, window in enumerate(windows)
            if window in seen
            for pos in range(i, i + length)
        }
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed),
                [{"start": r[0], "end": r[-1] + 1} for r in runs],
            )
        )
    return results


def outcome(df) -> list[tuple]:
    return [
        (doc_id, split(text), *rest) for doc_id, text, *rest in sorted(collect_rows(df))
    ]


def generate_overlapping_corpus(length: int) -> list[tuple]:
    """Generate duplicates, overlapping excerpts, a passage shared by a third of the texts, periodic texts and random repeats."""
    rng = random.Random(length)
    base = generate_text(1, 8 * length).split()
    shared_passage = generate_text(2, length + 5)
    texts = [
        None,
        "",
        " \n ",
        "one",
        "one",
        " ".join(base),
        " ".join(base),
        "\n\t".join(base),
        " ".join(base).upper(),
    ]
    for seed in range(40):
        start = rng.randrange(6 * length)
        size = length + rng.randrange(-2, 12)
        texts.append(
            f"{generate_text(100 + seed, seed)} {' '.join(base[start : start + size])} {generate_text(200 + seed, seed % 7)}"
        )
        texts.append(
            f"{generate_text(300 + seed, seed % 30, 2)} {shared_passage} {generate_text(400 + seed, seed % 11, 2)}"
        )
        texts.append(
            generate_text(500 + seed, 3 * length, vocabulary=2)
            if seed % 2
            else replace_random_words(" ".join(base), seed, 3)
        )
    texts += [
        "é " * 3 * length,
        "é " * length,
        "é " * (length - 1),
        "a b\x01 " * length,
        "b\x01 a " * 2 * length,
    ]
    texts += [f"{generate_text(3, 2 * length)} {generate_text(3, 2 * length)}"]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "operator, length", [*zip(OPERATORS, (13, 50)), *zip(OPERATORS, (4, 9))]
)
def test_deduplication_matches_brute_force(at_scale, operator, length, monkeypatch):
    monkeypatch.setattr(suffix_array, "_BLOCK_BYTES", 12_000)
    monkeypatch.setattr(spans, "_SAMPLED_SHARE", 0.2)
    rows = generate_overlapping_corpus(length)
    assert outcome(
        operator(documents(at_scale, rows, partitions=5), length)
    ) == compute_expected_rows(rows, length)


@pytest.mark.parametrize("operator, length", [*zip(OPERATORS, (13, 50))])
def test_handles_edge_case_rows_and_long_text(spark, operator, length):
    long_text = generate_text(1, 250_000)
    short_text = generate_text(2, 80)
    valid_rows = [
        (1, long_text),
        (2, f"new {long_text[500_000:]}"),
        (3, short_text),
        (4, None),
        (5, short_text),
    ]
    rows = [*valid_rows, (None, short_text), (3, short_text), (5, None)]
    assert outcome(operator(documents(spark, rows))) == compute_expected_rows(
        valid_rows, length
    )


@pytest.mark.parametrize("operator, length", [*zip(OPERATORS, (13, 50))])
def test_repetitive_texts_do_not_create_hot_keys(spark, operator, length):
    passage = generate_text(1, 60)
    repetitive_text = " ".join(
        f"{passage} {generate_text(seed, 20)}" for seed in range(2, 200)
    )
    rows = [
        (0, f"before {passage}"),
        (1, repetitive_text),
        (2, "la " * 50_000),
        (3, "la " * 60),
    ]
    # Put matching texts in separate partitions so that only the shuffle co-locates them.
    docs = (
        documents(spark, rows[:1])
        .union(documents(spark, rows[1:3]))
        .union(documents(spark, rows[3:]))
    )
    assert (
        compute_minimiser_spans(docs.select("doc_id", "text"), length, 7)
        .groupBy("key")
        .count()
        .filter("count > 100")
        .isEmpty()
    )
    assert outcome(operator(docs)) == compute_expected_rows(rows, length)


@pytest.mark.parametrize("n_docs", [600, 1200])
def test_phrase_in_every_chunk_does_not_create_hot_key(spark, n_docs):
    session = spark.newSession()
    phrase = generate_text(0, 13)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (doc_id, generate_text(doc_id, 13) if doc_id % 3 else phrase)
        for doc_id in range(n_docs)
    ]
    docs = table(session, "doc_id long, text string", rows)
    assert (
        compute_minimiser_spans(docs, 13, 7, find_hot_minimisers(docs, 13, 7))
        .select("key")
        .distinct()
        .count()
        == n_docs
    )
    assert_rows_equal(
        find_shared_passages(docs, 13, 7),
        [(doc_id, 0, phrase) for doc_id in range(0, n_docs, 3)],
    )


def test_hot_minimisers_are_bounded_and_do_not_affect_passages(spark, monkeypatch):
    rows = [
        (doc_id, generate_text(0 if doc_id < 30 else doc_id // 2, 13))
        for doc_id in range(61)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    docs = table(session, "doc_id long, text string", rows)
    monkeypatch.setattr(spans, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(spans, "_MOST_HOT", 4)
    assert len(find_hot_minimisers(docs, 13, 7)) == 1
    assert_rows_equal(
        find_shared_passages(docs, 13, 7),
        [(doc_id, 0, text) for doc_id, text in rows[:60]],
    )


def test_unitigs_end_where_walks_enter_or_exit(spark):
    words = generate_text(1, 40).split()
    docs = documents(
        spark,
        [" ".join(words), " ".join(words[:30]), " ".join(words[10:20] + ["other"])],
    )
    paths = build_unitigs(find_shared_passages(docs, 5, 3), 5).select(
        "doc_id", "position", "n_edges"
    )
    assert_rows_equal(paths, [(0, 0, 10), (0, 10, 6), (0, 16, 10)])


def test_long_repeat_yields_single_path_with_source_position(spark):
    docs = documents(
        spark,
        [(7, f"a b {generate_text(1, 500)} c"), (9, f"x {generate_text(1, 500)}")],
    )
    paths = find_repeated_paths(docs, 13).select(
        "doc_id", "start", "end", "source_doc", "source_start"
    )
    assert_rows_equal(paths, [(9, 1, 501, 7, 2)])


def test_suffix_array_is_sorted_and_sparse(spark):
    suffixes = build_sparse_suffix_array(
        documents(
            spark,
            [generate_text(1, 2000), generate_text(1, 2000), generate_text(2, 2000)],
        ),
        50,
    ).collect()
    assert [row.suffix for row in suffixes] == sorted(row.suffix for row in suffixes)
    assert {row.doc_id for row in suffixes} == {0, 1} and len(suffixes) < 4000 / 10


def test_remove_spans_preserves_remaining_whitespace(spark):
    docs = documents(spark, [" a\tb  c\nd e \n", None, "a b", "a b "])
    spans_to_remove = table(
        spark,
        "doc_id long, start int, end int",
        [(0, 1, 2), (0, 4, 5), (2, 0, 1), (2, 1, 2), (3, 0, 1)],
    )
    assert_rows_equal(
        remove_spans(docs, spans_to_remove).select("doc_id", "text"),
        [(0, " a\tc\nd "), (1, None), (2, ""), (3, "b ")],
    )
