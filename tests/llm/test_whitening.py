"""Test the FEAST contour eigensolver against known spectra, and whitening against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.llm import feast, whitening
from rxledger.llm.corpus import read
from rxledger.llm.queries import whitened_embeddings
from rxledger.llm.vectors import filter_finite_vectors
from tests.llm.support import make_embeddings_df
from tests.support import collect_sorted_rows

SPECTRA = {
    "dense": np.linspace(1, 0.99, 64),
    "steep": 10.0 ** -np.arange(0, 24, 3),
    "all equal": np.ones(20),
    "tied at the cut": [9, 5, 4, 2, 2, 2, 1, 1],
    "a crowd just below": [2, 1.5, 1.2, 1 + 1e-7, *np.ones(60)],
    "rank two": [3, 1, 0, 0, 0, 0],
    "one entry": [7],
    "no variance": [0, 0, 0],
}


def make_matrix_with_spectrum(spectrum, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(spectrum), len(spectrum)))
    )[0]
    matrix = (basis * spectrum) @ basis.T
    return (matrix + matrix.T) / 2


def assert_leading_eigenpairs(matrix, spectrum, k=4):
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, k)
    expected = sorted((value for value in spectrum if value > 0), reverse=True)[:k]
    tolerance = 1e-12 * sum(spectrum)
    assert eigenvalues == pytest.approx(expected, abs=tolerance)
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-7
    )


def run_whitening(spark, tmp_path, rows):
    make_embeddings_df(spark, rows).selectExpr(
        "*", "1 AS vector", "2 AS pos", "3 AS n"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitened_embeddings(spark, str(tmp_path))


def assert_equals_numpy(result_df, vectors):
    quantized = {
        vec_id: tuple(math.floor(256 * x) for x in vector)
        for vec_id, vector in vectors.items()
    }
    points = np.array(sorted(set(quantized.values())), object)
    n, sums = len(points), points.sum(axis=0)
    centred = ((n * points - sums) / n).astype(float)
    eigenvalues, eigenvectors = (
        x[..., ::-1] for x in np.linalg.eigh(centred.T @ centred / n)
    )
    rows, signs = result_df.collect(), {}
    assert sorted(row[:2] for row in rows) == [
        (i, c) for i in sorted(quantized) for c in (1, 2, 3, 4)
    ]
    for row in rows:
        deviations = n * np.array(quantized[row.vec_id], object) - sums
        idx = row.component - 1
        expected = (
            (deviations / n).astype(float)
            @ eigenvectors[:, idx]
            / math.sqrt(eigenvalues[idx])
        )
        sign = signs.setdefault(idx, math.copysign(1, expected * row.whitened))
        assert (row.n, row.deviation) == (n, (deviations * deviations).sum())
        assert row.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert row.explained == pytest.approx(
            eigenvalues[idx] / eigenvalues.sum(), rel=1e-10
        )
        assert row.identity_error == rows[0].identity_error < 1e-10


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_for_edge_case_spectra(name):
    assert_leading_eigenpairs(make_matrix_with_spectrum(SPECTRA[name]), SPECTRA[name])
    assert_leading_eigenpairs(np.diag(np.array(SPECTRA[name], float)), SPECTRA[name])


@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=24),
    st.integers(1, 24),
    st.integers(0, 9),
)
@settings(deadline=None, max_examples=150)
def test_finds_all_leading_eigenvalues(spectrum, k, seed):
    matrix = make_matrix_with_spectrum(spectrum, seed)
    assert_leading_eigenpairs(matrix, spectrum, k)
    assert feast.EigenvalueCounter(matrix).above(4.5) == sum(
        value > 4.5 for value in spectrum
    )


def test_contour_projector_selects_only_eigenvalues_in_interval():
    projector = feast.contour_projector(np.diag([1.0, 4.5, 5.5, 9.0]), 4, 6)
    assert projector == pytest.approx(np.diag([0, 1, 1, 0]), abs=1e-5)


def test_raises_on_eigenvalue_count_mismatch():
    with pytest.raises(ArithmeticError, match="found 2 of the 3"):
        feast.eigenpairs_between(
            make_matrix_with_spectrum([1.0, 4.5, 5.5, 9.0]), 4, 6, 3, 1e-12
        )


def test_whitening_matches_numpy_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    vectors = dict(
        read(spark, data_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    assert_equals_numpy(whitened_embeddings(spark, data_dir), vectors)


def test_counts_duplicates_once_drops_invalid_vectors_and_is_stable_with_large_mean(
    spark, tmp_path
):
    vectors = dict(
        enumerate((1e12 + np.random.default_rng(1).normal(size=(40, 6))).tolist())
    )
    vectors |= dict.fromkeys(range(40, 70), vectors[0])
    # Synthetic vectors that are deliberately invalid (null or non-finite).
    invalid_vectors = dict(
        enumerate([None, *([x] * 6 for x in (None, math.nan, -math.inf))], 100)
    )
    assert_equals_numpy(
        run_whitening(spark, tmp_path, vectors | invalid_vectors), vectors
    )


@pytest.mark.parametrize(
    "vectors", [{}, {1: None}, {1: []}, {1: [1.0, 2.0], 2: [1.0, 2.0]}]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert run_whitening(spark, tmp_path, vectors).isEmpty()


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    result_df = run_whitening(
        spark, tmp_path, [(1, [1e30]), (1, [1e30]), (None, [-1e30])]
    )
    assert collect_sorted_rows(
        result_df, "vec_id", "component", "deviation", "whitened"
    ) == [
        (1, 1, None, pytest.approx(1)),
        (1, 1, None, pytest.approx(1)),
        (None, 1, None, pytest.approx(-1)),
    ]


def test_whiten_returns_null_on_dimension_mismatch(spark):
    vectors_df = filter_finite_vectors(
        make_embeddings_df(spark, {1: [0.0, 5.0], 2: [4.0, 5.0], 3: [9.0], 4: []})
    )
    whitened_df = whitening.whiten(vectors_df, whitening.fit(vectors_df, 2))
    assert collect_sorted_rows(whitened_df, "vec_id", "whitened") == [
        (1, pytest.approx([-1])),
        (2, pytest.approx([1])),
        (3, None),
        (4, None),
    ]


def test_incremental_refit_of_saved_whitener_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(7)
    first, second = (
        1e6 + n + rng.normal(size=(40 * n, 5)) * [5, 4, 3, 2, n] for n in (1, 3)
    )
    batches = [first.tolist(), [], [*second.tolist(), [1.0], None]]
    whitener = whitening.fit(
        filter_finite_vectors(make_embeddings_df(spark, {0: [1.0]}).limit(0)), 3
    )
    for batch_id, batch in enumerate(batches):
        whitening.save(spark, whitener, f"{tmp_path}/{batch_id}")
        loaded = whitening.load(spark, f"{tmp_path}/{batch_id}")
        np.testing.assert_equal(loaded, whitener)
        vectors_df = filter_finite_vectors(
            make_embeddings_df(spark, enumerate([[math.nan], *batch]))
        )
        whitener = whitening.refit(loaded, vectors_df, 3)

    all_vectors = np.vstack([first, second])
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(all_vectors.T, bias=True))
    count, origin, offset, _ = whitener.moments
    assert count == 160 and origin + offset == pytest.approx(
        all_vectors.mean(axis=0), abs=1e-8
    )
    assert whitener.eigenvalues == pytest.approx(eigenvalues[:1:-1], rel=1e-9)
    assert np.abs(whitener.components.T @ eigenvectors[:, :1:-1]) == pytest.approx(
        np.eye(3), abs=1e-8
    )
