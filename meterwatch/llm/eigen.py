"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, counts of sign changes (Sturm) bisect
the eigenvalues asked for, and inverse iteration gives their vectors. Vectors of close
eigenvalues are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix' norm count as one cluster.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that lead there; reflection i acts from row i + 1 on."""
    a = np.array(matrix, float)
    reflections = []
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            below = a[i + 1 :, i:]
            below -= 2 * np.outer(v, v @ below)
            right = a[i:, i + 1 :]
            right -= 2 * np.outer(right @ v, v)
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every value in `at` the number of eigenvalues below it."""
    tiny = np.finfo(float).tiny / _EPS
    squares = np.concatenate([[0.0], off**2])
    pivot, below = np.ones_like(at), np.zeros(len(at), int)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues in falling order, to the last bits that bisection can tell apart."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += _EPS * np.abs(high) + np.finfo(float).tiny
    allowed = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the wanted one
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= allowed
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves the tridiagonal system by elimination with row exchanges; zero pivots become `least`."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # of the upper triangle: pivot and the two entries after it
    x = right.copy()
    current = [diagonal[0], off[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        following = [off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0.0]
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(current[0]) < least:
            current[0] = least
        factor = following[0] / current[0]
        rows[i] = current
        x[i + 1] -= factor * x[i]
        current = [following[1] - factor * current[1], following[2] - factor * current[2], 0.0]
    rows[-1, 0] = current[0] if abs(current[0]) >= least else least
    for i in range(n - 1, -1, -1):
        rest = sum(rows[i, k] * x[i + k] for k in (1, 2) if i + k < n)
        x[i] = (x[i] - rest) / rows[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues in falling order, and their unit vectors as columns."""
    n = len(matrix)
    count = min(count, n)
    if not count:
        return np.zeros(0), np.zeros((n, 0))
    scale = np.abs(matrix).max() or 1.0
    diagonal, off, reflections = tridiagonalise(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    random = np.random.default_rng(7)
    vectors = np.zeros((n, count))
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            cluster = k
        near = vectors[:, cluster:k]
        shifted = diagonal - (value - (k - cluster) * _EPS * norm)  # equal values must not repeat a solution
        x = random.standard_normal(n)
        for _ in range(5):
            x = _solve(shifted, off, x / np.linalg.norm(x), _EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for i in range(len(reflections) - 1, -1, -1):
        v = reflections[i]
        vectors[i + 1 :] -= 2 * np.outer(v, v @ vectors[i + 1 :])
    return values * scale, vectors
