"""Leading eigenvectors of a symmetric matrix whose size is the number of dimensions of a vector."""

from __future__ import annotations

import numpy as np

# Neighbouring eigenvalues closer than this share of the norm have vectors that inverse
# iteration alone leaves nearly parallel.
CLUSTER = 1e-3
INVERSE_STEPS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction: the diagonal, the off-diagonal and the basis ``q`` with matrix = q t q'."""
    a, n = np.array(matrix, dtype=np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        # a := h a h with h = 1 - 2 v v', as one update of rank two.
        p = a[k + 1 :, k + 1 :] @ v
        w = p - (v @ p) * v
        a[k + 1 :, k + 1 :] -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each ``x`` (its Sturm count)."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    d = np.ones_like(x)
    below = np.zeros(len(x), dtype=np.int64)
    for i, value in enumerate(diagonal):
        d = value - x - (off[i - 1] ** 2 / d if i else 0.0)
        d = np.where(np.abs(d) < tiny, -tiny, d)
        below += d < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, each bisected down to neighbouring doubles."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    high += np.finfo(float).eps * (1 + np.abs(high))
    place = n - np.arange(count)  # the k-th largest has this many eigenvalues up to itself
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, off, middle) >= place
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors as columns.

    A vector's sign makes its largest entry positive.  Vectors of a cluster of eigenvalues
    are made orthogonal to each other in every step of the inverse iteration.
    """
    n, scale = len(matrix), np.abs(matrix).max(initial=0.0)
    count = min(count, n)
    if count == 0 or scale == 0:
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, off, q = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(t).sum(axis=0).max()
    vectors = np.zeros((n, count))
    start = np.random.default_rng(0).standard_normal((n, count))  # any fixed vectors with all components
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * norm:
            first = k
        # A shift just beside the eigenvalue, another one for each of equal values, keeps the system solvable.
        shifted = t - (values[k] + (k - first + 1) * 4 * np.finfo(float).eps * norm) * np.eye(n)
        v = start[:, k]
        for _ in range(INVERSE_STEPS):
            v = np.linalg.solve(shifted, v)
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= vectors[:, first:k] @ (vectors[:, first:k].T @ v)
            v /= np.linalg.norm(v)
        vectors[:, k] = v
    vectors = q @ vectors
    return values * scale, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
