"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``z z'`` to a diagonal matrix raises each eigenvalue to a root of the *secular equation*
``1 + sum(z[j]**2 / (d[j] - x)) = 0``, with exactly one root between adjacent poles (Bunch,
Nielsen and Sorensen, 1978). Eigenvectors are built from the ``z`` for which the computed roots are
exact, which keeps them orthogonal even for tightly clustered roots (Gu and Eisenstat, 1994).
"""

import math
from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps

# Matrix components below this relative tolerance are deflated (treated as zero).
TOLERANCE = 8 * EPSILON

# Convergence usually takes about five iterations. This limit is enough even for pure bisection.
MAX_ITERATIONS = 200


def _secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve the secular equation for all roots and return pole j minus root i at ``[i, j]``.

    Each root is computed as a shift from the nearer of its two poles, which preserves precision in
    the smallest gaps. Each iteration approximates the poles on each side by a single pole with the
    same slope and solves the resulting quadratic, falling back to bisection if the solution lies
    outside the current bracket.
    """
    size = len(poles)
    width = np.append(np.diff(poles), 4 * weights.sum())
    pole_diffs = poles - poles[:, None]
    is_upper = 1 + (weights / (pole_diffs - width[:, None] / 2)).sum(1) < 0
    pole_diffs = pole_diffs[np.arange(size) + is_upper]
    left, right = -width * is_upper, width * ~is_upper
    low = left / 2
    high = right / 2
    shift = (left + right) / 2
    is_left = np.tri(size, dtype=bool)

    for _ in range(MAX_ITERATIONS):
        gaps = pole_diffs - shift[:, None]
        terms = weights / gaps
        residual, slopes = 1 + terms.sum(1), terms / gaps
        is_unconverged = np.abs(residual) > TOLERANCE * (1 + np.abs(terms).sum(1))
        if not is_unconverged.any():
            break
        low = np.where(residual < 0, shift, low)
        high = np.where(residual > 0, shift, high)
        left_weight = slopes.sum(1, where=is_left) * (left - shift) ** 2
        right_weight = slopes.sum(1, where=~is_left) * (right - shift) ** 2
        a = residual - left_weight / (left - shift) - right_weight / (right - shift)
        b = a * (left + right) + left_weight + right_weight
        c = left_weight * right + right_weight * left
        sqrt_disc = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidate = np.where(
                b > 0, 2 * c / (b + sqrt_disc), (b - sqrt_disc) / 2 / a
            )
        candidate = np.where(
            (low < candidate) & (candidate < high), candidate, (low + high) / 2
        )
        shift = np.where(is_unconverged, candidate, shift)
    return gaps


def _deflate(poles: np.ndarray, z: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs to update. May rotate ``z`` and ``vectors`` in place.

    An eigenpair is deflated if its component of ``z`` is negligible. When two eigenvalues are
    equal, a Givens rotation zeroes the first one's component so that it can be deflated too.
    """
    active = np.flatnonzero(np.abs(z) * math.hypot(*z) > TOLERANCE)
    is_repeated = np.diff(poles[active], append=np.inf) <= TOLERANCE
    for i in np.flatnonzero(is_repeated):
        pair = active[i : i + 2]
        norm = math.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
        z[pair] = 0, norm
    return active[~is_repeated]


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending eigenvalues and column eigenvectors after adding a row's outer product."""
    z = row @ vectors
    scale = max(values[-1], z @ z)
    if not scale:
        return values, vectors
    poles = values / scale
    z = z / math.sqrt(scale)
    vectors = vectors.copy()
    active = _deflate(poles, z, vectors)
    if not len(active):
        return values, vectors

    poles = poles[active]
    z = z[active]
    values = values.copy()
    gaps = _secular_gaps(poles, z**2)
    pole_diffs = poles - poles[:, None] - np.eye(len(poles))
    rotation = np.copysign(np.sqrt((gaps / pole_diffs).prod(0)), z) / gaps
    vectors[:, active] = vectors[:, active] @ (
        rotation.T / np.linalg.norm(rotation, axis=1)
    )
    values[active] -= gaps.diagonal() * scale
    order = np.argsort(values)
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of vectors, and the eigenpairs of its centred scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> "Spectrum":
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with a batch of vectors.

        QR decomposition first reduces the centred rows to a triangular factor with the same scatter
        matrix, so a batch needs at most one update per dimension regardless of its row count.
        """
        mean = rows.mean(0)
        return self._joined(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Return this spectrum merged with another, using one rank-one update per eigenpair."""
        return self._joined(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _joined(self, n: int, mean: np.ndarray, centred_rows: np.ndarray) -> "Spectrum":
        """Apply a rank-one update per centred row, plus one for the difference in means."""
        n_total, mean_diff = self.n + n, mean - self.mean
        eigenpairs = self.values, self.vectors
        for row in (*centred_rows, math.sqrt(self.n * n / n_total) * mean_diff):
            eigenpairs = rank_one_update(*eigenpairs, row)
        return Spectrum(n_total, self.mean + mean_diff * (n / n_total), *eigenpairs)
