"""Tests for whitening with a spectral divide-and-conquer eigensolver."""

from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    embeddings,
    make_invalid_vectors,
    with_extra_columns,
)
from wavepool.llm import qdwh
from wavepool.llm.jobs import whitened_embeddings
from wavepool.llm.whitening import fit_whitening, compute_whitening_error, whiten


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = map(np.array, zip(*qdwh.iter_eigenpairs(matrix)))
    tolerance = 1e-12 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(matrix)), abs=1e-13
    )


def test_polar_factor_matches_svd():
    matrix = make_matrix_with_spectrum([5, 1, 1e-6, -1e-3, -2, -40])
    u, _, vt = np.linalg.svd(matrix)
    assert qdwh.polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-9)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([0, 1, 1 + 1e-13, -1, 1e-9]) | st.floats(0.01, 100),
        min_size=1,
        max_size=12,
    )
)
def test_recovers_spectra_with_clustered_and_repeated_eigenvalues(eigenvalues):
    assert_valid_eigendecomposition(make_matrix_with_spectrum(eigenvalues))


@pytest.mark.parametrize(
    "matrix",
    [
        np.zeros((3, 3)),
        np.ones((5, 5)),
        np.eye(3, k=1) + np.eye(3, k=-1),
        1e200 * make_matrix_with_spectrum(np.arange(70.0)),
    ],
    ids=["zero", "rank one", "the first shift is an eigenvalue", "huge"],
)
def test_decomposes_edge_case_matrices(matrix):
    assert_valid_eigendecomposition(matrix)


def test_subspaces_below_requested_components_are_not_split(monkeypatch):
    calls = []
    original_polar_factor = qdwh.polar_factor
    monkeypatch.setattr(
        qdwh,
        "polar_factor",
        lambda matrix: calls.append(len(matrix)) or original_polar_factor(matrix),
    )
    assert [
        value
        for value, _ in islice(
            qdwh.iter_eigenpairs(make_matrix_with_spectrum(np.arange(64.0))), 2
        )
    ] == pytest.approx([63, 62])
    assert calls[0] == 64 and len(calls) < 12


def test_whitening_matches_numpy_for_data_with_large_mean(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e8
    points = np.vstack([points, points[:50]])
    embeddings_df = with_extra_columns(
        embeddings(spark, [*points, *make_invalid_vectors(6)], pa.float64()),
        "whitened",
        "count",
    )
    whitening = fit_whitening(embeddings_df, n_components=4)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ axes / np.sqrt(variances))[:, :1:-1]

    rows = collect_by_id(whiten(embeddings_df, whitening), "vec_id")
    actual = np.array([rows[vec_id].whitened for vec_id in range(len(rows))])
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-6
    )
    assert whitening.n == 350 and whitening.explained == pytest.approx(
        variances[:1:-1] / variances.sum()
    )
    assert compute_whitening_error(whiten(embeddings_df, whitening), whitening) < 1e-9
    misscaled_whitening = whitening._replace(variances=whitening.variances / 2)
    assert compute_whitening_error(
        whiten(embeddings_df, misscaled_whitening), misscaled_whitening
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1, 2, 3], [3, 2, 1]], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
    ids=["empty", "unusable", "all equal", "on a line", "tied variances"],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    embeddings_df = embeddings(spark, vectors, pa.float64())
    whitening = fit_whitening(embeddings_df, 8)
    whitened_df = whiten(embeddings_df, whitening)
    assert [len(row.whitened) for row in whitened_df.collect()] == [n_components] * len(
        list(filter(None, vectors))
    )
    assert compute_whitening_error(whitened_df, whitening) < 1e-12


def test_whitened_samples_have_identity_covariance(spark, sample_dir):
    whitened = np.array(
        [row.whitened for row in whitened_embeddings(spark, sample_dir).collect()]
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(8), abs=1e-10)
