"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of a shifted matrix has eigenvalue 1 for each eigenvalue above the shift,
and -1 for the rest. This gives a spectral projector that splits the space into two invariant subspaces,
which are then split recursively. Only QR factorizations and matrix products are required.
"""

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Six iterations are enough for any matrix that is nonsingular in double precision.
_MAX_STEPS = 8
_MAX_SHIFTS = 50


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular symmetric matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    # All singular values lie in [lower_bound, 1], and each iteration maps them as close to 1 as possible.
    lower_bound = _EPSILON
    for _ in range(_MAX_STEPS):
        a, b, c = _compute_halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)])).Q
        factor = _symmetrize(
            b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
        if lower_bound > 1 - 5 * _EPSILON:
            break
    return factor


def iter_eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (eigenvalue, unit eigenvector) pairs in descending order of eigenvalue.

    Each vector's largest-magnitude entry is positive. Subspaces are split lazily, as their pairs are requested.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = _symmetrize(matrix / scale)
    tolerance = 10 * math.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
    stack = [(matrix, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) > tolerance:
            above, below = _split_spectrum(block, tolerance)
            stack += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in (below, above)
            ]
            continue
        for idx in np.argsort(-diagonal, kind="stable"):
            vector = basis[:, idx]
            yield scale * diagonal[idx], vector * np.sign(
                vector[np.abs(vector).argmax()]
            )


def _split_spectrum(
    block: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift near the middle of the spectrum."""
    size = len(block)
    identity = np.eye(len(block))
    rng = np.random.default_rng(len(block))
    centred = block - np.trace(block) / size * identity
    # The spectrum extends at least this far on both sides of its mean.
    max_shift = np.linalg.norm(centred) / size
    # A shift that coincides with an eigenvalue leaves the subspaces coupled, so retry with a random shift.
    for shift in (
        np.median(np.diag(centred)),
        *rng.uniform(-max_shift, max_shift, _MAX_SHIFTS),
    ):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            approx_basis = np.linalg.qr(projector @ rng.normal(size=(size, rank))).Q
            above, below = np.hsplit(
                np.linalg.qr(projector @ approx_basis, mode="complete").Q, [rank]
            )
            if np.linalg.norm(below.T @ centred @ above) <= tolerance:
                return above, below
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def _compute_halley_weights(lower_bound: float) -> tuple[float, float, float]:
    bound_sq = lower_bound**2
    gamma = math.cbrt(4 * (1 - bound_sq) / bound_sq**2)
    root = math.sqrt(1 + gamma)
    a = root + math.sqrt(8 - 4 * gamma + 8 * (2 - bound_sq) / (bound_sq * root)) / 2
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
