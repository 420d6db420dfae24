import numpy as np
import pyarrow.parquet as pq
import pytest

from acctrisk import InputError
from acctrisk.llm import bidiagonal, whitening
from acctrisk.llm.queries import whitened_embeddings
from acctrisk.llm.whitening import fit_whitening, identity_error
from tests.llm.support import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import collect_rows, table


def embeddings(spark, vectors, partitions=3):
    rows = list(
        enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    )
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows).repartition(
            partitions
        )
    )


def make_matrix_with_spectrum(singular_values, rows=None, seed=0):
    """Return a random matrix with the given singular values."""
    rng = np.random.default_rng(seed)
    size = len(singular_values)
    left, right = (
        np.linalg.qr(rng.normal(size=(n_rows, size)))[0]
        for n_rows in (rows or size, size)
    )
    return left * singular_values @ right.T


def make_glued_wilkinson_matrix():
    """Return a matrix with pairs and clusters of nearly identical singular values."""
    diagonal = np.tile(np.abs(np.arange(-10.0, 11)), 3)
    off_diagonal = np.tile([1.0] * 20 + [1e-9], 3)[:-1]
    return np.linalg.cholesky(
        np.diag(diagonal + 2) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)
    ).T


MATRICES = {
    "random": np.random.default_rng(1).normal(size=(60, 60)),
    "single": np.array([[-3.0]]),
    "identity": np.eye(9),
    "all equal": make_matrix_with_spectrum(np.ones(40)),
    "clusters": make_matrix_with_spectrum(
        np.repeat([5.0, 2.0, 1.0], 10) * (1 + 1e-14 * np.arange(30))
    ),
    "nearly equal": make_matrix_with_spectrum(1 + 10.0 ** -np.arange(2, 17)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(12)),
    "singular": make_matrix_with_spectrum([4.0, 3, 2, 0, 0, 0]),
    "zero diagonal": np.diag([0.0, 1, 0, 2, 0]) + np.diag([1.0, 2, 3, 4], 1),
    "huge": 1e200 * make_matrix_with_spectrum([3.0, 2, 1]),
    "glued": make_glued_wilkinson_matrix(),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_singular_values_and_vectors_match_dense_svd(matrix):
    diagonal, upper, basis = bidiagonal.bidiagonalise(matrix)
    values = bidiagonal.singular_values(diagonal, upper)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.abs(values - expected).max() < 1e-13 * expected[0]
    values = values[values > 1e-13 * values[0]]
    vectors = basis @ bidiagonal.right_singular_vectors(diagonal, upper, values)
    scaled = matrix / values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert (
        np.abs(scaled.T @ scaled @ vectors - vectors * (values / values[0]) ** 2).max()
        < 1e-12
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal, upper = np.ones(30), np.full(29, 10.0)
    values = bidiagonal.singular_values(diagonal, upper)
    # The product of the singular values equals the determinant, which is 1 here.
    assert values[-1] < 1e-28 and np.prod(values) == pytest.approx(1, rel=1e-12)


def test_whitened_sample_embeddings_match_dense_eigendecomposition(spark, sample_dir):
    source = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    centred = np.floor(64 * np.array(source["embedding"].to_pylist()))
    centred -= centred.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(centred))
    expected = (centred @ directions / np.sqrt(variances))[:, :-33:-1]

    result = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    whitened = result["whitened"].to_numpy().reshape(-1, 32)
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-9
    )
    assert result["explained"].to_numpy()[:32] == pytest.approx(
        variances[:-33:-1] / variances.sum(), rel=1e-12
    )
    assert 0 < result["identity_error"][0].as_py() < 1e-12


def test_deep_tree_reduction_whitens_ill_conditioned_data(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 1)
    vectors = make_matrix_with_spectrum(10.0 ** -np.arange(0, 12, 2), rows=400)
    df = embeddings(spark, vectors, partitions=9)
    model = fit_whitening(df)
    expected = np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False) / 20
    assert model.deviations / expected == pytest.approx(np.ones(6), rel=1e-5)
    assert identity_error(model.apply(df)) < 1e-4 < identity_error(df)


def test_equal_variances_yield_orthogonal_directions(spark):
    df = embeddings(spark, 1e6 + np.vstack([np.eye(8), -np.eye(8)] * 3))
    model = fit_whitening(df)
    assert model.explained == pytest.approx(np.full(8, 1 / 8))
    assert identity_error(model.apply(df)) < 1e-12


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    invalid = [
        None,
        [],
        [1.0, None, 7.0],
        [float("nan"), 0.0, 7.0],
        [0.0, float("-inf"), 7.0],
        [1.0],
        [1.0] * 5000,
    ]
    df = embeddings(
        spark,
        [[0.0, 0.0, 7.0], [0.0, 0.0, 7.0], [3.0, 4.0, 7.0], [3.0, 4.0, 7.0], *invalid],
    )
    model = fit_whitening(df, components=2)
    assert (model.n, model.directions.T.tolist()) == (4, [pytest.approx([0.6, 0.8, 0])])
    result = model.apply(df)
    assert result.columns == ["vec_id", "embedding", *CONFLICTING_COLUMNS]
    assert [vector for _, vector, *_ in sorted(collect_rows(result))] == [
        pytest.approx([sign]) for sign in (-1, -1, 1, 1)
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 77])
def test_zero_variance_input_yields_no_components(spark, vectors):
    df = embeddings(spark, vectors)
    whitened = fit_whitening(df).apply(df)
    assert collect_rows(whitened.select("embedding")) == [
        ([],) for vector in vectors if vector
    ]
    assert identity_error(whitened) == 0


def test_deviation_is_null_on_64_bit_overflow(spark, tmp_path):
    embeddings(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        dict(
            collect_rows(
                whitened_embeddings(spark, str(tmp_path)).select("vec_id", "deviation")
            )
        )[0]
        is None
    )


def test_rejects_too_many_dimensions_or_zero_components(spark):
    with pytest.raises(InputError, match="too long"):
        fit_whitening(embeddings(spark, [[0.0] * (whitening.MAX_DIMENSIONS + 1)]))
    with pytest.raises(InputError, match="at least one"):
        fit_whitening(embeddings(spark, [[1.0]]), components=0)
