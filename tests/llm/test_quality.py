import re
from collections import Counter

import pytest

from acctrisk import InputError
from acctrisk.llm.quality import QualityRule, assess_quality, drop_low_quality
from acctrisk.llm.queries import read_table
from tests.llm.support import documents, get_physical_plan, generate_text, split
from tests.support import assert_rows_equal, data_dir, table


def generate_clean_words(n_words: int) -> list[str]:
    return [
        "the" if i % 4 == 0 else word
        for i, word in enumerate(generate_text(1, n_words).split())
    ]


def lines(template: str) -> str:
    return "\n".join(
        template.format(" ".join(generate_clean_words(80)[i : i + 8]))
        for i in range(0, 80, 8)
    )


def compute_expected_quality(text: str | None) -> tuple:
    words = split(text)
    nonblank_lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases_and_long_texts(spark):
    texts = [None, "", " \n\n \n ", "a\r\na\na \n\v\n\v\na", "😀<é>\xa0#\x1c|"]
    texts += ["a " * 5, "a " * 6, "ab c d e f a bc d e f"]
    texts += [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)] + [
        generate_text(seed, 60, 3) for seed in range(20)
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 200_000, 20), "x " * 100_000]),
        (None, "no id"),
        (1, ""),
        (1, "again"),
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert_rows_equal(
        assess_quality(documents(spark, rows)).select(columns),
        [(i, *compute_expected_quality(t)) for i, t in rows],
    )


def test_each_rule_flags_its_violation(spark):
    # Synthetic texts, each built to violate exactly one rule.
    failing_text_by_rule = {
        "n_words": " ".join(generate_clean_words(9)),
        "repeat_word_ratio": " ".join(generate_clean_words(30) * 2),
        "mean_word_length": " ".join(word * 4 for word in generate_clean_words(30)),
        "symbol_ratio": "# ".join(generate_clean_words(30)),
        "letter_ratio": " ".join(str(1000 + i) for i in range(30)),
        "stop_word_ratio": generate_text(1, 80),
        "stutter_ratio": " ".join(
            f"{word} {word} {word}" for word in generate_text(1, 10).split()
        ),
        "dup_line_ratio": " ".join(generate_clean_words(200)) + "\nread more" * 5,
        "words_per_line": "\n".join(generate_text(1, 30).split()),
        "bullet_line_ratio": lines("- {}"),
        "ellipsis_line_ratio": lines("{}..."),
    }
    docs = documents(spark, [lines("{}."), *failing_text_by_rule.values()])
    expected = [
        (0, [], True),
        *((i, [rule], False) for i, rule in enumerate(failing_text_by_rule, 1)),
    ]
    assert_rows_equal(
        assess_quality(docs).select("doc_id", "failed_rules", "kept"), expected
    )
    assert_rows_equal(drop_low_quality(docs), docs.filter("doc_id = 0"))


def test_stop_word_rule_is_skipped_for_unsupported_language(spark):
    docs = table(
        spark,
        "lang string, text string",
        [(lang, generate_text(1, 80)) for lang in ("fi", "en", None)],
    )
    assert_rows_equal(drop_low_quality(docs).select("lang"), [("fi",)])


def test_custom_rules_replace_defaults(spark):
    docs = documents(
        spark, [generate_text(1, 5), generate_text(1, 80), generate_text(1, 81)]
    )
    assert_rows_equal(
        drop_low_quality(docs, [QualityRule("n_words", high=80)]).select("doc_id"),
        [(1,)],
    )
    with pytest.raises(InputError, match="beauty"):
        assess_quality(docs, [QualityRule("beauty", low=1)])


def test_rules_match_labels_without_shuffle_or_python_udfs(spark):
    assessed = assess_quality(read_table(spark, data_dir("sf0.01"), "documents"))
    assert not re.search("Exchange|Python|Arrow|Generate", get_physical_plan(assessed))
    labelled_rows = assessed.join(
        read_table(spark, data_dir("sf0.01"), "labels"), "doc_id"
    ).collect()
    matches = [row.kept == row.quality for row in labelled_rows if not row.base_failed]
    assert sum(matches) / len(matches) > 0.99
