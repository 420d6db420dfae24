"""Document quality filtering: threshold rules compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021). There is no shuffle and no Python runs on the
executors. The cost is O(n log n) for a text of n words.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    col,
    concat_ws,
    exists,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from acctrisk.errors import InputError
from acctrisk.llm.corpus import let, coalesce_empty, split_words


class QualityRule(NamedTuple):
    """A document of at least ``min_words`` words fails if ``measure`` is below ``low`` or above ``high``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


# Reject texts that are too short or too repetitive to evaluate. These rules always apply.
BASE_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("repeat_word_ratio", high=0.2),
)

RULES = (
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbol_ratio", high=0.2),
    QualityRule("letter_ratio", low=0.4),
    QualityRule("stop_word_ratio", low=0.03, min_words=50),
    QualityRule("stutter_ratio", high=0.5),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("words_per_line", low=2),
    QualityRule("bullet_line_ratio", high=0.9, min_words=50),
    QualityRule("ellipsis_line_ratio", high=0.5, min_words=50),
)

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that it for was on with as be by this are at from have",
    "es": "de la que el en y los se del las un por no con una su para es al lo",
    "fr": "de la le et les des en un du une que est pour qui dans par pas sur au avec",
    "it": "di e il la che in per un del non della le con si una",
    "nl": "de van het een en in is dat op te zijn voor met die niet",
    "pt": "de o que e do da em um para com não uma os no se",
}

_REPEAT_WINDOW = 5

# Each ratio's numerator and denominator.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_COUNTS = tuple(dict.fromkeys(count for pair in _RATIOS.values() for count in pair))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ratios, ``failed_rules``, and the ``base_failed`` and ``kept`` flags.

    Rows are evaluated independently, so duplicate rows and rows with a null id are preserved. A null text has no
    words and fails like an empty one. A ratio with a zero denominator is null and fails no rule. The same applies to
    the stop-word ratio if the optional ``lang`` column names a language missing from ``stop_words``. Other columns
    are ignored. Texts are never truncated, a metric equal to its threshold passes, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _evaluate_rules(docs, rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving the input schema."""
    return docs.filter(_evaluate_rules(docs, rules, stop_words)["kept"])


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, str]
) -> Column:
    if unknown := {rule.measure for rule in rules} - {*_COUNTS, *_RATIOS}:
        raise InputError(f"unknown quality measures: {sorted(unknown)}")
    text = coalesce_empty("text")
    lang = col("lang") if "lang" in docs.columns else lit(None)

    def apply_rules(counts: Column) -> Column:
        measures = {name: counts[name] for name in _COUNTS}
        measures |= {
            name: try_divide(counts[numer], counts[denom])
            for name, (numer, denom) in _RATIOS.items()
        }

        def check_rule(rule: QualityRule) -> Column:
            applies = counts["n_words"] >= rule.min_words
            return when(
                applies & ~measures[rule.measure].between(rule.low, rule.high),
                rule.measure,
            )

        def build_result(failures: Column) -> Column:
            return struct(
                *(value.alias(name) for name, value in measures.items()),
                array_compact(failures).alias("failed_rules"),
                exists(F.slice(failures, 1, len(BASE_RULES)), isnotnull).alias(
                    "base_failed"
                ),
                forall(failures, isnull).alias("kept"),
            )

        return let(array(*map(check_rule, (*BASE_RULES, *rules))), build_result)

    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    tokenized = struct(split_words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda x: _compute_text_counts(x["words"], x["lines"], lang, stop_words),
        ),
        apply_rules,
    )


def _compute_text_counts(
    words: Column, lines: Column, lang: Column, stop_words: Mapping[str, str]
) -> Column:
    all_stop_words = {
        word for word_list in stop_words.values() for word in word_list.split()
    }
    case_variants = sorted(
        all_stop_words | {word.capitalize() for word in all_stop_words}
    )
    use_stop_words = lang.isNull() | lang.isin(list(stop_words))

    def build_counts(joined: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(joined),
            "n_symbols": regexp_count(joined, lit("[#*$%&|<>]")),
            "n_letters": length(joined) - regexp_count(joined, lit(r"[^\p{L}\p{M}]")),
            "n_stop_words": when(
                use_stop_words,
                size(F.filter(words, lambda word: word.isin(case_variants))),
            ),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(concat_ws("", words), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text. N-grams are compared by 64-bit hash."""

    def hash_ngram(_: Column, start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(ngrams, find_duplicate_starts), count_covered_words)
        )

    n_ngrams = greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
    return let(transform(F.slice(words, 1, n_ngrams), hash_ngram), count_from_hashes)
