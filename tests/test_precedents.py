import numpy as np
import pytest

from acctrisk.model import nearest
from acctrisk.model.classifier import RiskModel
from acctrisk.model.nearest import nearest_neighbours
from acctrisk.operators.joins import fan_out
from acctrisk.operators.sequences import sequences
from acctrisk.queries import models
from acctrisk.queries.tables import Tables
from tests.by_hand import SavedModel
from tests.support import assert_rows_equal, collect_rows, table, traffic


def make_vectors_df(spark, vectors: dict):
    return table(
        spark,
        "acct string, vector array<float>",
        [(acct, list(vector)) for acct, vector in vectors.items()],
    )


def compute_expected_neighbours(queries: dict, targets: dict, k: int) -> list[tuple]:
    rows = []
    for acct, vector in queries.items():
        ranked = sorted(
            (float(np.linalg.norm(np.subtract(vector, target))), name)
            for name, target in targets.items()
        )
        rows += [
            (acct, rank, name, distance)
            for rank, (distance, name) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_nearest_neighbours_is_exact_and_prunes_most_pairs(at_scale, monkeypatch):
    tiles, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(
        nearest, "fan_out", lambda *args: tiles.append(fan_out(*args)) or tiles[-1]
    )
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 20)
    points = rng.normal(size=(1800, 3)).astype(np.float32).astype(float)
    points[::3] = points[0]
    queries, targets = (
        {f"{n:04d}": points[n] for n in indices}
        for indices in (range(300), range(300, 1800))
    )
    actual = nearest_neighbours(
        make_vectors_df(at_scale, queries), make_vectors_df(at_scale, targets), 5
    )
    assert_rows_equal(actual, compute_expected_neighbours(queries, targets, 5))
    pair_counts = [
        count
        for df in tiles
        for (count,) in df.selectExpr("size(members) * size(targets)").collect()
    ]
    assert (
        sum(pair_counts) < len(queries) * len(targets) / 5
        and max(pair_counts) < 40 * 40
    )


@pytest.mark.parametrize("targets", [{}, {"b": [3.0, 4.0], "a": [4.0, 3.0]}])
def test_returns_all_targets_when_fewer_than_k(spark, targets):
    queries = {"q": [0.0, 0.0]}
    actual = nearest_neighbours(
        make_vectors_df(spark, queries), make_vectors_df(spark, targets), 5
    )
    assert_rows_equal(actual, compute_expected_neighbours(queries, targets, 5))


def test_similar_alerted_accounts_are_nearest_in_embedding_space(spark, awkward_dir):
    model = RiskModel.load(spark, awkward_dir)
    reference = SavedModel(awkward_dir)
    vectors = dict(
        collect_rows(
            model.embed(
                sequences(
                    Tables(spark, awkward_dir).events, model.features, model.length
                )
            )
        )
    )
    for acct, vector in vectors.items():
        hidden = np.maximum(
            model.weights["fc1.weight"] @ vector + model.weights["fc1.bias"], 0
        )
        logit = (
            model.weights["fc2.weight"] @ hidden + model.weights["fc2.bias"]
        ).item()
        assert 1 / (1 + np.exp(-logit)) == pytest.approx(
            reference.probability(reference.histories[acct]), abs=1e-5
        )
    by_label = (
        {
            a: v
            for a, v in vectors.items()
            if reference.histories[a][0]["label"] == label
        }
        for label in (0, 1)
    )
    assert_rows_equal(
        models.similar_alerted_accounts(spark, awkward_dir),
        compute_expected_neighbours(*by_label, 5),
    )


def test_high_dimensional_queries_are_not_replicated_to_every_cell(
    at_scale, monkeypatch
):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 10)
    points = np.random.default_rng(1).normal(size=(900, 64)).astype(np.float32)
    points[::7] = points[0]
    queries, targets = (
        {f"{n:03d}": points[n].astype(float) for n in indices}
        for indices in (range(500), range(500, 900))
    )
    with traffic(at_scale) as metrics:
        actual = collect_rows(
            nearest_neighbours(
                make_vectors_df(at_scale, queries),
                make_vectors_df(at_scale, targets),
                5,
            )
        )
    assert_rows_equal(actual, compute_expected_neighbours(queries, targets, 5))
    assert points.nbytes < metrics["bytes"] < 15 * points.nbytes
