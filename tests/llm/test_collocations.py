import random
import re
from collections import Counter

import numpy as np
import pytest

from acctrisk.llm import collocations, phrases
from acctrisk.llm.arrays import GOLDEN_GAMMA
from acctrisk.llm.collocations import find_collocations, top_collocations
from acctrisk.llm.phrases import count_phrases, fingerprints
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, table


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "lang string, text string", rows).repartition(3)
    )


def generate_documents(seed: int, n_docs: int) -> list[tuple]:
    """Generate (lang, text) rows from a small vocabulary of words and fixed phrases, joined by varied separators."""
    rng = random.Random(seed)
    vocabulary = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "￮",
        "x y",
        "new york",
        "as well as",
        "one two three four five six",
    ]
    separators = [" "] * 12 + [
        "  ",
        "\t",
        ". ",
        ",",
        "\n",
        "\r\n",
        "\v",
        "\f",
        "?!",
        " ; ",
        ":",
    ]
    texts = (
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        )
        for _ in range(n_docs)
    )
    return [(rng.choice(["en", "de", "und", "", None]), text) for text in texts]


def compute_expected_counts(rows, max_words=5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            ngrams = (
                words[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts.update(
                ("und" if lang is None else lang, tuple(ngram)) for ngram in ngrams
            )
    return counts


def compute_expected_collocations(rows, min_count, nested_percent=100) -> list[tuple]:
    counts = compute_expected_counts(rows)
    totals = Counter()
    results = []
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = [
        (lang, words, f" {' '.join(words)} ", n)
        for (lang, words), n in counts.items()
        if n >= min_count
    ]
    for lang, words, text, count in (
        candidate for candidate in candidates if len(candidate[1]) > 1
    ):
        enclosing_counts = (
            n
            for other_lang, _, other_text, n in candidates
            if other_lang == lang and other_text != text and text in other_text
        )
        if not any(100 * n >= nested_percent * count for n in enclosing_counts):
            splits = (
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            )
            weakest_split = min(
                (1000 * count * totals[lang] // (left * right), k, left, right)
                for k, left, right in splits
            )
            results.append((lang, " ".join(words), count, totals[lang], *weakest_split))
    return results


def test_fingerprints_match_polynomial_hash_of_each_span():
    symbols = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    starts = np.array([0, 7, 45, 49])
    lengths = np.array([5, 2, 5, 1])
    spans = (
        symbols[start : start + length].tolist()
        for start, length in zip(starts, lengths)
    )
    expected = [
        sum(symbol * int(GOLDEN_GAMMA) ** i for i, symbol in enumerate(span)) % 2**64
        for span in spans
    ]
    assert fingerprints(symbols, starts, lengths).tolist() == expected


@pytest.mark.parametrize("slots", [2, 64, phrases.BUCKET_SLOTS])
def test_counts_are_exact_despite_hash_collisions(spark, monkeypatch, slots):
    monkeypatch.setattr(phrases, "BUCKET_SLOTS", slots)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 300)
    rows = generate_documents(1, 200)
    phrase_counts = compute_expected_counts(rows).items()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in phrase_counts
        if count >= 9
    ]
    assert_rows_equal(
        count_phrases(make_corpus_df(spark, rows), min_count=9)[0], expected
    )


def test_scores_and_nested_phrases_match_brute_force(either):
    rows = generate_documents(2, 300)
    assert_rows_equal(
        find_collocations(make_corpus_df(either, rows), 8, nested_percent=70),
        compute_expected_collocations(rows, 8, 70),
    )


def test_handles_edge_case_rows_and_long_text_of_one_repeated_word(spark):
    rows = [
        ("en", None),
        (None, ""),
        ("xx", " .,\n"),
        ("one", "word"),
        *[("en", "Big Apple")] * 3,
    ]
    rows.append(("la", "la " * 1_000_000))
    expected = [("en", "big apple", 3, 6, 2000, 1, 3, 3)]
    expected += [
        ("la", " ".join(["la"] * n), 10**6 - n + 1, 10**6, 999, 1, 10**6, 10**6 - n + 2)
        for n in range(2, 6)
    ]
    assert_rows_equal(
        find_collocations(make_corpus_df(spark, rows), min_count=3), expected
    )
    assert find_collocations(make_corpus_df(spark, rows[:3])).isEmpty()


def test_supports_min_count_above_counter_capacity(spark):
    rows = [("en", "go on. " * 1500 + "stop here. " * 1200)] * 2
    assert_rows_equal(
        find_collocations(make_corpus_df(spark, rows), 2500).select("phrase", "count"),
        [("go on", 3000)],
    )


def test_breaks_ties_by_count_then_utf8_bytes(spark):
    rows = [("en", "😀 a. ￮ b. z c. y d. y d. y. y. y. y. d. d")] * 2
    top_df = top_collocations(
        find_collocations(make_corpus_df(spark, rows), min_count=2), limit=3
    )
    assert_rows_equal(
        top_df.select("rank", "phrase"), [(1, "z c"), (2, "￮ b"), (3, "😀 a")]
    )


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 7 * 10**12 + 3
    total = 10**15 + 9
    rows = [("en", "a b", 2, count), ("en", "a", 1, left), ("en", "b", 1, right)]
    counts_df = table(
        spark, "lang string, phrase string, n_words int, count long", rows
    )
    totals_df = table(spark, "lang string, total long", [("en", total)])
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *_: (counts_df, totals_df)
    )
    assert find_collocations(
        make_corpus_df(spark, [])
    ).first().score == 1000 * count * total // (left * right)
