import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctrisk.llm import near_duplicates, set_sketch
from acctrisk.llm.arrays import splitmix64
from acctrisk.llm.components import contract_to_stars
from acctrisk.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import assert_rows_equal, table


def compute_expected_components(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, first in shingles.items():
        for b, second in shingles.items():
            if (
                a < b
                and first
                and 100 * len(first & second) >= threshold_percent * len(first | second)
            ):
                low, high = sorted((component[a], component[b]))
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    ]


def build_sketches(*ranges: range) -> np.ndarray:
    elements = splitmix64(
        np.concatenate([np.array(members, np.uint64) for members in ranges])
    )
    return set_sketch.sketch(
        np.repeat(np.arange(len(ranges)), list(map(len, ranges))), elements, len(ranges)
    )


@pytest.mark.parametrize("percent, crowd", [(80, 10), (85, near_duplicates.CROWD)])
def test_components_match_brute_force_on_large_sparse_clusters(
    at_scale, percent, crowd, monkeypatch
):
    for name, size in {
        "PROBES": 2,
        "CROWD": crowd,
        "LANE_DOCS": 10,
        "BLOCK_SHINGLES": 15_000,
    }.items():
        monkeypatch.setattr(near_duplicates, name, size)
    rng = random.Random(percent)
    texts = [generate_text(1, 150)]
    for seed in range(200):
        texts.append(
            replace_random_words(
                rng.choice(texts[: 1 + seed // 3]), seed, rng.choice([1, 2, 3, 4, 4])
            )
        )
    texts += [generate_text(2, 60)] * 100 + [
        f"{generate_text(3, 40)} {generate_text(seed, 15)}" for seed in range(10, 40)
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicates(documents(at_scale, rows), percent / 100),
        compute_expected_components(rows, percent),
    )


def test_candidate_pairs_scale_linearly_for_templated_pages(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def confirm_spy(pairs, *args):
        pair_counts[-1] += pairs.agg(F.sum(F.size("firsts"))).first()[0] or 0
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    for n_pages in (400, 800):
        # Pairwise Jaccard similarity is about 0.8. The last page matches every tenth; the second-to-last matches the first.
        texts = [
            f"{generate_text(1, 164)} {generate_text(seed, 20 if seed % 10 else 18)}"
            for seed in range(11, 11 + n_pages)
        ]
        rows = list(
            enumerate(
                [
                    *texts,
                    texts[0] + " more",
                    f"{generate_text(1, 164)} {generate_text(2, 10)}",
                ]
            )
        )
        pair_counts.append(0)
        expected = compute_expected_components(rows, 85)
        assert sum(not is_root for *_, is_root in expected) == n_pages // 10 + 1
        assert_rows_equal(find_near_duplicates(documents(spark, rows), 0.85), expected)
        assert pair_counts[-1] < 100 * n_pages
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_handles_edge_case_rows_threshold_boundary_and_long_text(spark):
    long_text = generate_text(1, 250_000)
    words = generate_text(2, 104).split()
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 100),
    ]
    texts += [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        "la " * 9,
        "la " * 500,
    ]
    valid_rows = list(enumerate(texts))
    expected = compute_expected_components(valid_rows, 85)
    assert [row[2] for row in expected[11:14]] == [11, 11, 13]
    docs = documents(spark, [*valid_rows, (None, "É"), (4, "One two"), (5, None)])
    assert_rows_equal(find_near_duplicates(docs, 0.85), expected)


def test_long_texts_with_few_shingles_are_spread_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 15_000)
    texts = [f"{generate_text(1, 50)} " * 400 + f"ending{i}" for i in range(20)]
    sketches = near_duplicates._compute_sketches(
        documents(spark, texts).select("doc_id", "text"), 5
    )
    block_sizes = [
        row["count"]
        for row in near_duplicates._find_lsh_candidates(sketches, 6)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == 20 and max(block_sizes) <= 3


def test_drop_near_duplicates_keeps_lowest_id_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (5, generate_text(1, 200)),
            (3, replace_random_words(generate_text(1, 200), 1, 1)),
            (4, generate_text(2, 200)),
            (6, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated, docs.filter("doc_id != 5"))


def test_sketch_of_union_equals_elementwise_maximum():
    first, second, union, empty = build_sketches(
        range(3), range(2, 9000), range(9000), range(0)
    )
    assert (np.maximum(first, second) == union).all() and not empty.any()


@pytest.mark.parametrize("size", [20, 2000])
def test_joint_estimate_is_accurate_and_prunes_only_dissimilar_pairs(size):
    grid = np.linspace(0.01, 0.99, 99)
    half = np.full(200, 0.5)
    for shift, is_candidate in ((size // 20, True), (size // 4, False)):
        first, second = (
            build_sketches(*(range(i + s, i + s + size) for i in range(0, 10**6, 5000)))
            for s in (0, shift)
        )
        estimates = grid[
            set_sketch.log_likelihoods(first, second, half, grid).argmax(axis=1)
        ]
        assert (
            abs(estimates.mean() - (size - shift) / (size + shift)) < 0.01
            and estimates.std() < 0.04
        )
        assert (
            set_sketch.may_meet_threshold(first, second, half, 0.9) == is_candidate
        ).all()


def test_contracts_chains_and_hubs_to_stars(at_scale):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (700, 701),
        (701, 700),
    ]
    stars = contract_to_stars(
        table(
            at_scale,
            "doc_id long, root long",
            [(max(edge), min(edge)) for edge in edges],
        )
    )
    assert_rows_equal(
        stars,
        [
            *((i, 0) for i in range(1, 100)),
            *((i, 200) for i in (*range(201, 300), 500)),
            (701, 700),
        ],
    )
