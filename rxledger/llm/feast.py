"""Compute the leading eigenpairs of a covariance matrix with FEAST (Polizzi, 2009).

The contour integral of ``(zI - V)^-1`` around a real interval projects onto the eigenvectors whose
eigenvalues lie in it. Quadrature reduces the integral to a few complex shifted solves, and
Rayleigh-Ritz extracts the eigenpairs from a projected block of random vectors. By Sylvester's law
of inertia, the pivot signs of ``V - sI`` give the number of eigenvalues above ``s``. These counts
are used to choose the intervals and to verify that all eigenpairs in each have been found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUADRATURE_NODES = 12
_SWEEPS_PER_BLOCK = 10
_OVERSAMPLING_VECTORS = 8
# On a wider interval, the spectral filter would not be selective enough at the lower bound.
_MAX_RATIO = 3.0


class EigenvalueCounter:
    """Counts a symmetric matrix's eigenvalues, using tridiagonal form for numerical stability."""

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix
        self._diagonal = [float(matrix[0, 0])]
        self._squares = [0.0]
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            norm = float(np.linalg.norm(reflector))
            if norm:
                reflector /= norm
                reflector[0] += np.copysign(1, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix = submatrix - update - update.T
            self._diagonal.append(float(submatrix[0, 0]))
            self._squares.append(norm * norm)

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        count, pivot = 0, 1.0
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._squares):
            pivot = (diagonal - shift - off_diagonal_sq / pivot) or -1e-150
            count += pivot > 0
        return count


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order, and their unit eigenvectors as columns.

    Numerically zero eigenvalues are omitted, so fewer may be returned. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is
    positive.
    """
    size = len(covariance)
    trace = float(np.trace(covariance))
    values, vectors = np.empty(0), np.empty((size, 0))
    if not trace > 0:
        return values, vectors
    matrix = covariance / trace
    tolerance = (size + 16) * float(np.finfo(float).eps)
    for low, high, count in _slice_spectrum(EigenvalueCounter(matrix), k, tolerance):
        new_values, new_vectors = eigenpairs_between(
            matrix, low, high, count, tolerance
        )
        values = np.append(values, new_values)
        vectors = np.hstack([vectors, new_vectors])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return trace * values[:k], (vectors * signs)[:, :k]


def eigenpairs_between(
    matrix: np.ndarray, low: float, high: float, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's ``count`` eigenpairs, descending, with residuals within ``tolerance``.

    Many eigenvalues just outside the interval slow convergence; the block size is then doubled to
    include them. Raises ``ArithmeticError`` if the number of converged pairs never equals ``count``.
    """
    projector = contour_projector(matrix, low, high)
    rng = np.random.default_rng(0)
    block = np.empty((len(matrix), 0))
    while block.shape[1] < len(matrix):
        new_vectors = rng.standard_normal(
            (len(matrix), block.shape[1] or 2 * count + _OVERSAMPLING_VECTORS)
        )
        block = np.hstack([block, new_vectors])[:, : len(matrix)]
        for _ in range(_SWEEPS_PER_BLOCK):
            basis = np.linalg.qr(projector @ block)[0]
            values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ rotation
            residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
            converged = np.flatnonzero(
                (low < values) & (values < high) & (residuals <= tolerance)
            )
            if len(converged) == count:
                return values[converged[::-1]], block[:, converged[::-1]]
    raise ArithmeticError(
        f"found {len(converged)} of the {count} eigenvalues in ({low}, {high})"
    )


def contour_projector(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """Approximate the spectral projector of an interval by Gauss-Legendre quadrature.

    The contour is the circle through both endpoints. By symmetry, only its upper half is evaluated.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    offsets = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + nodes))
    identity = np.eye(len(matrix))
    centre = (low + high) / 2
    return sum(
        (
            weight
            / 2
            * offset
            * np.linalg.solve((centre + offset) * identity - matrix, identity)
        ).real
        for offset, weight in zip(offsets, weights)
    )


def _slice_spectrum(
    counter: EigenvalueCounter, k: int, tolerance: float
) -> Iterator[tuple[float, float, int]]:
    """Yield descending ``(low, high, count)`` intervals that cover the top ``k`` eigenvalues.

    The matrix must have trace 1. No eigenvalue lies within ``tolerance`` of an endpoint, so a
    cluster is never split.
    """
    high, num_covered = 1.5, 0
    k = min(k, counter.above(16 * tolerance))
    while num_covered < k:
        low, search_high = high / _MAX_RATIO, high
        while counter.above(low) > k and search_high - low > tolerance:
            middle = (low + search_high) / 2
            low, search_high = (
                (low, middle) if counter.above(middle) < k else (middle, search_high)
            )
        while counter.above(low - tolerance) != counter.above(low + tolerance):
            low -= 2 * tolerance
        if count := counter.above(low) - num_covered:
            yield low, high, count
        high, num_covered = low, num_covered + count
