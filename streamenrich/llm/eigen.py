"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is made tridiagonal by Householder reflections. A Sturm count tells how many eigenvalues of a
tridiagonal matrix lie below a number, so bisection finds each of them apart from the others. Inverse
iteration then gives the vectors; those of close eigenvalues are made orthogonal again in every step.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues this close, as a part of the matrix's norm, are one cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal, and the orthogonal ``q`` with ``matrix = q @ t @ q.T``."""
    a, size = np.array(matrix, float), len(matrix)
    q = np.eye(size)
    for i in range(size - 2):
        v = a[i + 1:, i].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
        a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
        q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each point: the negative pivots there."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - points
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - points - e * e / pivot
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, in falling order, to the last bit that bisection can tell."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    wanted = len(diagonal) - np.arange(count)
    low, high = np.full(count, (diagonal - reach).min() - 1), np.full(count, (diagonal + reach).max() + 1)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(t - shift) x = right`` by elimination with row exchanges."""
    n = len(diagonal)
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) or 1.0
    rows, x = np.zeros((n, 3)), np.array(right, float)
    rows[:, 0] = diagonal - shift
    rows[:-1, 1] = off
    for i in range(n - 1):
        below = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(rows[i, 0]) < least:
            rows[i, 0] = least
        factor = below[0] / rows[i, 0]
        rows[i + 1, :2] = below[1:] - factor * rows[i, 1:]
        x[i + 1] -= factor * x[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in reversed(range(n)):
        known = rows[i, 1] * x[i + 1] if i + 1 < n else 0.0
        known += rows[i, 2] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - known) / rows[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues in falling order, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    vectors, random, cluster = np.zeros((len(diagonal), len(values))), np.random.default_rng(0), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * norm:
            cluster = k
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x))
            for _again in range(2):
                x -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values, q @ vectors
