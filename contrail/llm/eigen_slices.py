"""The largest eigenvalues of a covariance and their vectors, by contour integrals.

The eigenvalue axis is cut into intervals that each hold a few eigenvalues.  For an interval, the
integral of (z - V)^-1 around it is a projection onto the vectors that belong there.  A
quadrature needs the inverse only at a few complex points, so each costs one linear solve.  The
projected vectors span a small space, in which the eigenvectors are found exactly.

How many eigenvalues lie above a number is known beforehand from the signs of the pivots when V minus
that number is eliminated.  So an interval is done only when none of its vectors is missing.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on a half circle, eigenvalues sought in one interval, and rounds at most.
POINTS = 8
PER_SLICE = 8
ROUNDS = 40


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``bound``."""
    rest = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(initial=0), np.finfo(float).tiny)
    positive = 0
    while len(rest):
        k = int(np.argmax(np.abs(np.diag(rest))))
        if k:
            rest[[0, k]] = rest[[k, 0]]
            rest[:, [0, k]] = rest[:, [k, 0]]
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        positive += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0] / pivot, rest[0, 1:])
    return positive


def slices(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that hold the ``wanted`` largest eigenvalues, highest first.

    An interval with more than ``PER_SLICE`` eigenvalues is halved unless they are as good as equal.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-6)
    low, high = -1e-6 * top, top
    while high - low > 1e-10 * top and count_above(matrix, low) > wanted:
        middle = (low + high) / 2
        if count_above(matrix, middle) >= wanted:
            low = middle
        else:
            high = middle
    waiting, done = [(low, top, count_above(matrix, low))], []
    while waiting:
        low, high, inside = waiting.pop()
        if inside <= PER_SLICE or high - low <= 1e-10 * top:
            done.append((low, high, inside))
            continue
        middle = (low + high) / 2
        upper = count_above(matrix, middle) - count_above(matrix, high)
        waiting += [(low, middle, inside - upper), (middle, high, upper)]
    return [s for s in done if s[2]]


def _project(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """Damp what lies outside the interval: the contour integral over a circle through both its ends."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(vectors)
    for node, weight in zip(nodes, weights):
        direction = np.exp(0.5j * np.pi * (node + 1))
        shifted = (centre + radius * direction) * np.eye(len(matrix)) - matrix
        out += 0.5 * weight * (radius * direction * np.linalg.solve(shifted, vectors)).real
    return out


def _ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best approximations to eigenpairs in the space that ``vectors`` span."""
    basis, _ = np.linalg.qr(vectors)
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ inner


def eigenvectors_inside(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The eigenvectors of the ``inside`` eigenvalues between ``low`` and ``high``, as columns."""
    size = len(matrix)
    width = min(size, 2 * inside + 4)
    scale = np.abs(matrix).sum(axis=1).max()
    vectors = np.random.default_rng(0).standard_normal((size, width))
    best, least = None, np.inf
    for _ in range(ROUNDS):
        values, vectors = _ritz(matrix, _project(matrix, vectors, low, high))
        found = np.argsort(np.abs(values - (low + high) / 2), kind="stable")[:inside]
        error = np.abs(matrix @ vectors[:, found] - vectors[:, found] * values[found]).max() / scale
        complete = ((values[found] >= low - error * scale) & (values[found] <= high + error * scale)).all()
        if complete and error < least:
            best, least, stalled = vectors[:, found], error, False
        else:
            stalled = best is not None
        if least < 1e-15 or stalled and least < 1e-11:
            return best
    raise ArithmeticError(f"eigenvectors between {low} and {high} were not found to double precision")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order, with unit eigenvectors as columns.

    Values that are zero but for rounding are left out, so fewer may come back.
    """
    scale = float(np.abs(matrix).max(initial=0))
    wanted = min(wanted, len(matrix))
    if not wanted or not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    parts = [eigenvectors_inside(matrix, *s) for s in slices(matrix, wanted)]
    values, vectors = _ritz(matrix, np.concatenate(parts, axis=1))
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > len(matrix) * np.finfo(float).eps * values.max()]
    return values[order] * scale, vectors[:, order]
