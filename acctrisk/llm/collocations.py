"""Collocations: phrases that occur far more often than expected if their parts were independent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)

from acctrisk.llm.corpus import staged
from acctrisk.llm.phrases import count_phrases
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import top_n_per_group

_SCORE_SCALE = 1000


def find_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, nested_percent: int = 100
) -> DataFrame:
    """Score each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A ``phrase`` with ``count`` occurrences is split in two at each word boundary. Each split scores
    ``1000 * count * total // (left_count * right_count)`` in exact arithmetic, where ``left_count`` and ``right_count``
    are the counts of the two parts and ``total`` is the language's word count. The phrase takes the minimum ``score``,
    and ``cut`` is the position of that split. Ties go to the earliest split.

    A phrase is dropped if it is nested in a longer frequent phrase with at least ``nested_percent`` percent of its
    count. See ``count_phrases`` for tokenisation and the handling of nulls, duplicate rows and other columns.
    """
    counts, totals = count_phrases(docs, min_count, max_words)
    candidates = counts.filter(col("n_words") > 1)
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    for side, n_words in (("left", col("cut")), ("right", col("cut") - col("n_words"))):
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(f"{side}_count")
        )
        splits = lookup(
            splits.withColumn("part", _prefix_or_suffix(n_words)),
            part_counts,
            ["lang", "part"],
        )

    denominator = _to_decimal("left_count") * _to_decimal("right_count")
    score = call_function(
        "div", _SCORE_SCALE * _to_decimal("count") * _to_decimal("total"), denominator
    ).alias("score")
    min_score_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = (
        lookup(splits, totals, "lang")
        .groupBy("lang", "phrase", "count", "total")
        .agg(min_score_split)
    )

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is enough.
    subphrase = explode(
        array(
            _prefix_or_suffix(col("n_words") - 1), _prefix_or_suffix(1 - col("n_words"))
        )
    )
    extensions = candidates.filter(col("n_words") > 2).select(
        "lang", subphrase.alias("phrase"), "count"
    )
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    return (
        scored.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(
            isnull("longer_count")
            | (100 * col("longer_count") < nested_percent * col("count"))
        )
        .select("lang", "phrase", "count", "total", "weakest.*")
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in UTF-8 byte order.
    """
    order_by = [-col("score"), -col("count"), "phrase"]
    return top_n_per_group(staged(collocations), ["lang"], order_by, limit, "rank")


def _prefix_or_suffix(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ``-count`` words if ``count`` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _to_decimal(count: str) -> Column:
    return col(count).cast("decimal(19)")
