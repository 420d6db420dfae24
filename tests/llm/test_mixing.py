import math
import re
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from acctrisk import InputError
from acctrisk.llm.mixing import (
    mix_sources,
    poisson_quantile,
    replicate,
    compute_source_rates,
)
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

CORPUS_SCHEMA = "doc_id long, text string, source string"


def corpus(spark):
    sources = ["web"] * 9000 + ["books"] * 1000 + [None] * 250
    return table(
        spark,
        CORPUS_SCHEMA,
        [(i, "nine char", source) for i, source in enumerate(sources)],
    )


def quantile(probability, mean):
    terms = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, total in enumerate(accumulate(terms)) if total >= probability)
        if mean
        else 0
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.9, 1 - 1e-9)
        for mean in (0.0, 1e-6, 0.3, 1.0, 7.5, 5000.0)
    ]
    actual = table(spark, "p double, mean double", cases).withColumn(
        "k", poisson_quantile(col("p"), col("mean"))
    )
    assert_rows_equal(actual, [(*case, quantile(*case)) for case in cases])


def test_copy_counts_follow_document_hash_and_source_rate(spark):
    rows = [
        (i, "x" * (i % 50) or None, ["web", "web", "web", "books", None][i % 5])
        for i in range(600)
    ]
    docs = table(spark, CORPUS_SCHEMA, rows)
    sizes = Counter()
    expected = []
    for _, text, source in rows:
        sizes[source] += len(text or "") + 1
    scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
    for doc_id, source, doc_hash in collect_rows(
        docs.select("doc_id", "source", xxhash64(lit(0), "doc_id", "text"))
    ):
        n_copies = quantile(doc_hash % 2**64 / 2**64, scale / math.sqrt(sizes[source]))
        expected += [(doc_id, copy + 1) for copy in range(n_copies)]
    assert_rows_equal(
        mix_sources(docs, annotate=True).select("doc_id", "copy"), expected
    )


def test_copies_of_tied_rows_are_adjacent(spark):
    docs = table(
        spark,
        f"{CORPUS_SCHEMA}, note string",
        [(i, "text", "web", note) for i in range(50) for note in "ab"],
    )
    rows = collect_rows(mix_sources(docs, epochs=3))
    assert all(
        a[0] == b[0] and {a[3], b[3]} == {"a", "b"}
        for a, b in zip(rows[::2], rows[1::2], strict=True)
    )


def test_mixture_matches_target_weights_and_is_shuffled(either):
    mixed = mix_sources(
        corpus(either), {"web": 1, "books": 3, "absent": 5}, epochs=2, annotate=True
    )
    assert not re.search("Python|InArrow|Pandas", get_physical_plan(mixed))
    rows = mixed.collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == {
        "web": pytest.approx(5125, rel=0.05),
        "books": pytest.approx(15375, rel=0.05),
    }
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    assert sum(row.source == "web" for row in rows[:1000]) == pytest.approx(250, abs=60)
    copy_counts = Counter(row.doc_id for row in rows if row.source == "books").values()
    assert sum((n - 15.375) ** 2 for n in copy_counts) / 1000 == pytest.approx(
        15.375, rel=0.2
    )


def test_single_document_can_be_upsampled_to_half_of_mixture(spark):
    docs = corpus(spark).union(table(spark, CORPUS_SCHEMA, [(-1, "nine char", "rare")]))
    rows = mix_sources(docs, {"web": 1, "rare": 1}, annotate=True).collect()
    copies = sorted(row["copy"] for row in rows if row.doc_id == -1)
    assert copies == list(range(1, len(copies) + 1)) and len(copies) / len(
        rows
    ) == pytest.approx(0.5, abs=0.02)


def test_replicate_spreads_high_rate_row_across_partitions(spark):
    rows = [(0, 1.0, 0), (1, 60.0, 64), (2, 60.0, 65), (3, 20_000.0, 20_000)]
    copies = replicate(
        table(spark, "draw long, rate double, count int", rows), highest_rate=20_000
    )
    actual = collect_rows(copies.select("draw", "pos", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (draw, pos) for draw, _, n in rows for pos in range(n)
    ]
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.4 * len(actual)


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    expected = [("web", 90_000, 6 / 9), ("books", 10_000, 2 / 9), (None, 2500, 1 / 9)]
    assert_rows_equal(
        compute_source_rates(corpus(spark)),
        [(*row, row[2] * 102_500 / row[1]) for row in expected],
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, at_scale):
    mixture = collect_rows(mix_sources(corpus(spark)))
    assert mixture == collect_rows(mix_sources(corpus(at_scale).repartition(7)))
    assert mixture != collect_rows(mix_sources(corpus(spark), seed=1))


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "no id", None),
        (1, None, None),
        (2, "", None),
        (3, "x" * 500_000, None),
        *[(4, "twice", None)] * 2,
    ]
    docs = with_conflicting_columns(table(spark, CORPUS_SCHEMA, rows))
    mixed = mix_sources(docs, epochs=20)
    copy_counts = Counter(collect_rows(mixed))
    assert mixed.columns == docs.columns and set(copy_counts) == set(collect_rows(docs))
    assert all(n % 2 == 0 for row, n in copy_counts.items() if row[0] == 4)
    assert dict(mix_sources(docs, annotate=True).dtypes)["rate"] == "double"


@pytest.mark.parametrize("weights", [{"web": -1}, {"web": math.nan}, {"absent": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(InputError):
        mix_sources(corpus(spark), weights)
